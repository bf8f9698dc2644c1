"""DuckDB SQL reference queries for the change feed audits."""

from rowtide.plans.common_sql import (
    CHANGE_COLUMNS,
    CHANGE_CTES,
    OLDEST_FIRST,
    VALUE_FIELDS,
    changed_fields_sql,
    iso_to_epoch_ms,
)

_ARRIVAL_MS = iso_to_epoch_ms("EventEnqueuedUtcTime")

SEQUENCE_CONFLICTS = f"""
WITH {CHANGE_CTES}
SELECT id, source_ts_ms, count(*) AS changes, bool_or(op = 'd') AS has_delete,
    count(DISTINCT lsn) = count(*) AS settled_by_lsn
FROM (SELECT DISTINCT {CHANGE_COLUMNS} FROM keyed) GROUP BY ALL HAVING changes > 1
"""

LIFECYCLE_ANOMALIES = f"""
WITH {CHANGE_CTES},
timeline AS (
    SELECT *, lag(op, 1, 'd') OVER (PARTITION BY id ORDER BY {OLDEST_FIRST}) <> 'd' AS live
    FROM (SELECT DISTINCT {CHANGE_COLUMNS} FROM keyed)
)
SELECT id,
    CASE op WHEN 'c' THEN 'insert_over_row' WHEN 'u' THEN 'update_without_row'
        ELSE 'delete_without_row' END AS anomaly,
    count(*) AS occurrences, epoch_ms(min(source_ts_ms)) AS first_at
FROM timeline WHERE op <> 'r' AND live = (op = 'c') GROUP BY ALL
"""

BEFORE_IMAGE_GAPS = f"""
WITH {CHANGE_CTES},
timeline AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {OLDEST_FIRST}) AS place,
        rank() OVER (PARTITION BY id ORDER BY source_ts_ms, lsn NULLS FIRST) - 1 AS earlier
    FROM keyed
)
SELECT DISTINCT checked.id, checked.source_ts_ms, checked.lsn,
    {changed_fields_sql("checked.before", "delivered")} AS fields
FROM timeline checked
JOIN timeline delivered ON delivered.id = checked.id AND delivered.place = checked.earlier
WHERE checked.op IN ('u', 'd') AND delivered.op <> 'd' AND fields <> ''
    AND ({" OR ".join(f"checked.before.{name} IS NOT NULL" for name in VALUE_FIELDS)})
"""

KEY_CHANGE_LINEAGE = """
WITH RECURSIVE renames AS (
    SELECT source.lsn AS lsn, source.txId AS tx_id,
        min(before.id) FILTER (op = 'd') AS old_id, min(after.id) FILTER (op = 'c') AS new_id
    FROM change_envelopes WHERE source.lsn IS NOT NULL AND source.txId IS NOT NULL
    GROUP BY ALL
    HAVING old_id <> new_id AND count(DISTINCT before.id) FILTER (op = 'd') = 1
        AND count(DISTINCT after.id) FILTER (op = 'c') = 1
),
links AS (SELECT old_id AS a, new_id AS b FROM renames UNION SELECT new_id, old_id FROM renames),
reach(id, other) AS (SELECT a, a FROM links UNION SELECT id, b FROM reach JOIN links ON a = other),
members AS (SELECT id, min(other) AS lineage_id, count(*) AS lineage_size FROM reach GROUP BY id),
latest AS (
    SELECT lineage_id, first(new_id ORDER BY lsn DESC, tx_id DESC) AS latest_id
    FROM members JOIN renames ON new_id = id GROUP BY lineage_id
)
SELECT id, lineage_id, lineage_size, latest_id FROM members JOIN latest USING (lineage_id)
"""

CAPTURE_LAG_REPORT = f"""
WITH lags AS (
    SELECT epoch_ms(source.ts_ms)::DATE AS day, unnest(['capture', 'queue', 'landing']) AS stage,
        unnest([ts_ms - source.ts_ms, {_ARRIVAL_MS} - ts_ms,
            {iso_to_epoch_ms("EventProcessedUtcTime")} - {_ARRIVAL_MS}]) AS lag_ms
    FROM change_envelopes WHERE source.ts_ms IS NOT NULL
)
SELECT day, stage, records, sorted[(50 * records + 99) // 100] AS p50_ms,
    sorted[(95 * records + 99) // 100] AS p95_ms, sorted[(99 * records + 99) // 100] AS p99_ms,
    sorted[records] AS max_ms
FROM (
    SELECT day, stage, count(*) AS records, list(lag_ms ORDER BY lag_ms) AS sorted
    FROM lags WHERE lag_ms IS NOT NULL GROUP BY ALL
)
"""

REPLICATION_BACKLOG = f"""
WITH {CHANGE_CTES},
changes AS (
    SELECT source_ts_ms, greatest(source_ts_ms, min({_ARRIVAL_MS})) AS delivered_ms
    FROM keyed WHERE {_ARRIVAL_MS} IS NOT NULL GROUP BY {CHANGE_COLUMNS}
),
moments AS (
    SELECT unnest([source_ts_ms, delivered_ms]) AS at_ms, unnest([1, -1]) AS step FROM changes
)
SELECT date_trunc('hour', epoch_ms(at_ms)) AS hour_start, count(*) FILTER (step = 1) AS committed,
    count(*) FILTER (step = -1) AS delivered,
    (sum(sum(step)) OVER (ORDER BY hour_start))::BIGINT AS backlog
FROM moments GROUP BY hour_start
"""

OUT_OF_ORDER_REPORT = f"""
WITH {CHANGE_CTES},
seen AS (
    SELECT arrived_ms, max(source_ts_ms) OVER earlier - source_ts_ms AS behind,
        max(source_ts_ms) FILTER (op = 'd') OVER earlier > source_ts_ms AS after_delete
    FROM (SELECT *, {_ARRIVAL_MS} AS arrived_ms FROM keyed) WHERE arrived_ms IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY id ORDER BY arrived_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT epoch_ms(arrived_ms)::DATE AS day, count(*) AS deliveries,
    count(*) FILTER (behind > 0) AS overtaken, count(*) FILTER (after_delete) AS behind_delete,
    max(behind) FILTER (behind > 0) AS max_behind_ms
FROM seen GROUP BY day
"""

REDELIVERY_AUDIT = f"""
WITH {CHANGE_CTES}
SELECT id, op, source_ts_ms, lsn, count(*) AS deliveries,
    epoch_ms(min({_ARRIVAL_MS})) AS first_arrival, epoch_ms(max({_ARRIVAL_MS})) AS last_arrival
FROM keyed GROUP BY {CHANGE_COLUMNS} HAVING deliveries > 1
"""

SOURCE_TRANSACTION_SUMMARY = f"""
WITH {CHANGE_CTES},
changes AS (
    SELECT source.txId AS tx_id, {CHANGE_COLUMNS}, min({_ARRIVAL_MS}) AS arrived_ms FROM keyed GROUP BY ALL
)
SELECT tx_id, count(*) FILTER (op = 'r') AS reads, count(*) FILTER (op = 'c') AS inserts,
    count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    count(DISTINCT id) AS ids, epoch_ms(max(source_ts_ms)) AS committed_at,
    max(arrived_ms) - min(arrived_ms) AS spread_ms
FROM changes WHERE tx_id IS NOT NULL GROUP BY tx_id
"""
