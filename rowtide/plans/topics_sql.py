"""DuckDB SQL reference queries for the topic jobs."""

from rowtide.plans.common_sql import (
    MESSAGES_CTE,
    build_change_ctes,
    changed_fields_sql,
    json_whole,
    replica,
)

_IS_ORDER_LINES_TOPIC = "topic = 'shopdb.public.order_lines'"
_IS_INCLUDED_TABLE = "source_table IN ('public.order_lines', 'public.stock_levels')"
_IS_CHANGE = "op IN ('r', 'c', 'u', 'd') AND source.ts_ms IS NOT NULL"

TOPIC_TO_LANDING = f"""
WITH {MESSAGES_CTE}
SELECT partition_id AS PartitionId,
    strftime(enqueued_at, '%Y-%m-%dT%H:%M:%S.%f') || '0Z' AS EventEnqueuedUtcTime,
    op, ts_ms, source.lsn AS lsn, coalesce(after, before).id AS id
FROM messages WHERE {_IS_ORDER_LINES_TOPIC} AND record IS NOT NULL
"""

TOPIC_ROUTING = f"""
WITH {MESSAGES_CTE}
SELECT topic,
    CASE WHEN record_value IS NULL THEN 'tombstone'
        WHEN record IS NULL THEN 'unreadable'
        WHEN source_table IS NULL THEN 'heartbeat'
        WHEN source_table = 'public.capture_signals' THEN 'signal'
        WHEN {_IS_INCLUDED_TABLE} THEN 'included'
        ELSE 'excluded' END AS route,
    source_table, count(*) AS records
FROM messages GROUP BY ALL
"""

# Parse ``row_json`` before comparing results, since its formatting can vary.
REPLICATED_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT source_table, record_key, op, source.ts_ms AS source_ts_ms, partition_id, log_offset,
    record ->> '$.after' AS row_json
FROM messages WHERE {_IS_INCLUDED_TABLE} AND {_IS_CHANGE} AND record_key IS NOT NULL
QUALIFY op <> 'd' AND 1 = row_number() OVER (
    PARTITION BY source_table, record_key
    ORDER BY source.ts_ms DESC, source.lsn DESC NULLS LAST, op = 'd' DESC,
        partition_id DESC, log_offset DESC, topic DESC
)
"""

TOPIC_DECODE = f"""
WITH {MESSAGES_CTE}
SELECT partition_id, log_offset, op, ts_ms, source.ts_ms AS source_ts_ms, source.lsn AS lsn,
    source.txId AS tx_id, source.snapshot AS snapshot, before IS NOT NULL AS has_before,
    after IS NOT NULL AS has_after, unnest(coalesce(after, before))
FROM messages WHERE {_IS_ORDER_LINES_TOPIC} AND record IS NOT NULL
"""

TOPIC_DEAD_LETTERS = f"""
WITH {MESSAGES_CTE}
SELECT partition_id, log_offset,
    CASE WHEN record IS NULL THEN 'unreadable'
        WHEN (record ->> '$.op') IS NULL AND (record ->> '$.source') IS NULL THEN NULL
        WHEN coalesce(op, '') NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
        WHEN source.ts_ms IS NULL THEN 'no_time'
        WHEN coalesce(after, before).id IS NULL THEN 'no_key' END AS reason,
    record_key, record_value
FROM messages WHERE {_IS_ORDER_LINES_TOPIC} AND record_value IS NOT NULL AND reason IS NOT NULL
"""

TOPIC_COMPACTION = """
SELECT topic, partition_id, record_key, log_offset, enqueued_at, record_value,
    count(*) OVER same_key - 1 AS superseded
FROM (SELECT DISTINCT * FROM topic_records WHERE record_key IS NOT NULL)
WINDOW same_key AS (PARTITION BY topic, partition_id, record_key)
QUALIFY log_offset = max(log_offset) OVER same_key
"""

TOPIC_COMPACTION_LOSSES = f"""
WITH {MESSAGES_CTE},
marked AS (
    SELECT *, record_key IS NOT NULL
        AND log_offset = max(log_offset) OVER (PARTITION BY partition_id, record_key) AS survives
    FROM messages WHERE {_IS_ORDER_LINES_TOPIC}
),
{build_change_ctes("marked")}
SELECT id,
    CASE WHEN rebuilt.id IS NULL THEN 'missing' WHEN whole.id IS NULL THEN 'extra'
        ELSE 'different' END AS status,
    IF(status = 'different', {changed_fields_sql("rebuilt", "whole")}, NULL) AS fields
FROM {replica("survives")} rebuilt FULL JOIN {replica()} whole USING (id)
WHERE fields IS DISTINCT FROM ''
"""

TOPIC_OFFSET_GAPS = """
SELECT topic, partition_id, lag(log_offset) OVER log + 1 AS first_missing,
    log_offset - 1 AS last_missing, log_offset - first_missing AS missing,
    lag(enqueued_at) OVER log AS enqueued_before, enqueued_at AS enqueued_after
FROM (SELECT DISTINCT * FROM topic_records)
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY log_offset)
QUALIFY missing > 0
"""

HEARTBEAT_STALLS = f"""
WITH {MESSAGES_CTE},
beats AS (
    SELECT partition_id, ts_ms,
        lag(ts_ms) OVER (PARTITION BY partition_id ORDER BY ts_ms) AS last_ms
    FROM messages WHERE topic = 'heartbeat.shopdb' AND json_type(record, '$.ts_ms') LIKE '%BIGINT'
)
SELECT partition_id, epoch_ms(last_ms) AS last_beat, epoch_ms(ts_ms) AS next_beat,
    ts_ms - last_ms AS gap_ms, gap_ms // 5000 - 1 AS missed_beats
FROM beats WHERE gap_ms > 10000
"""

_STOCK_COLUMNS = ", ".join(
    f"IF(after IS NULL, {json_whole(f'before.{name}')}, {json_whole(f'after.{name}')}) AS {name}"
    for name in ("warehouse", "productno", "on_hand")
)

SILVER_COMPOSITE_KEY = f"""
WITH {MESSAGES_CTE},
stock AS (SELECT {_STOCK_COLUMNS}, op, source FROM messages WHERE source_table = 'public.stock_levels')
SELECT warehouse, productno, on_hand, op
FROM stock WHERE {_IS_CHANGE} AND warehouse IS NOT NULL AND productno IS NOT NULL
QUALIFY op <> 'd' AND 1 = row_number() OVER (
    PARTITION BY warehouse, productno
    ORDER BY source.ts_ms DESC, source.lsn DESC NULLS LAST, op = 'd' DESC,
        on_hand DESC NULLS LAST, op DESC
)
"""

GOLD_SALES_AND_STOCK = f"""
WITH {MESSAGES_CTE}, {build_change_ctes("(FROM messages WHERE source_table = 'public.order_lines')")}
SELECT productno, count(id) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
    count(warehouse) AS warehouses, coalesce(sum(on_hand), 0)::BIGINT AS on_hand
FROM (SELECT id, productno, quantity FROM {replica()} UNION ALL BY NAME ({SILVER_COMPOSITE_KEY}))
GROUP BY productno
"""
