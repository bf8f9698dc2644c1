"""DuckDB SQL reference queries for the end-to-end pipeline jobs."""

from rowtide.plans.common_sql import (
    SILVER_ROW_COLUMNS,
    GOLD_COLUMNS,
    LANDING_CTES,
    MESSAGES_CTE,
    NEWEST_FIRST,
    ROW_COLUMNS,
    SILVER_CTES,
    build_change_ctes,
    json_real,
    replica,
)

_GOLD_QUERY = f"SELECT {GOLD_COLUMNS} FROM {replica()} GROUP BY productno"
_ORDER_LINE_MESSAGES = "(FROM messages WHERE source_table = 'public.order_lines')"
_ARRIVED_BEFORE_RESTART = "EventEnqueuedUtcTime < '2024-04-01'"

MEDALLION_CONTINUOUS = (
    f"WITH {LANDING_CTES}, {build_change_ctes('landed')} {_GOLD_QUERY}"
)

MEDALLION_FROM_TOPIC = (
    f"WITH {MESSAGES_CTE}, {build_change_ctes(_ORDER_LINE_MESSAGES)} {_GOLD_QUERY}"
)

MEDALLION_RESTART = f"""
WITH {SILVER_CTES}
SELECT 1 AS run, {GOLD_COLUMNS} FROM {replica(_ARRIVED_BEFORE_RESTART)} GROUP BY productno
UNION ALL
SELECT 2, {GOLD_COLUMNS} FROM silver GROUP BY productno
"""

MEDALLION_FULL_REFRESH = f"""
WITH {SILVER_CTES}, early AS {replica(_ARRIVED_BEFORE_RESTART)}
SELECT 'bronze' AS layer, true AS rebuilt, count(*) FILTER ({_ARRIVED_BEFORE_RESTART}) AS rows_before,
    count(*) AS rows_after
FROM records
UNION ALL
SELECT 'silver', true, (SELECT count(*) FROM early), (SELECT count(*) FROM silver)
UNION ALL
SELECT 'gold', false, count(DISTINCT productno), count(DISTINCT productno) FROM early
"""

SILVER_PREVIEW = f"WITH {SILVER_CTES} SELECT {SILVER_ROW_COLUMNS}, op FROM (FROM silver ORDER BY id LIMIT 100)"

GOLD_PREVIEW = f"WITH {SILVER_CTES} {_GOLD_QUERY} ORDER BY productno LIMIT 100"

MEDALLION_INFERRED_SCHEMA = f"""
WITH {LANDING_CTES}, {build_change_ctes("landed")}
SELECT {SILVER_ROW_COLUMNS}, op, discount, channel, giftwrap
FROM (
    SELECT *, {json_real("after.discount")} AS discount, record ->> '$.after.channel' AS channel,
        try_cast(record ->> '$.after.giftwrap' AS BOOLEAN) AS giftwrap
    FROM valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY {NEWEST_FIRST},
            discount DESC NULLS LAST, channel DESC NULLS LAST, giftwrap DESC NULLS LAST
    )
)
WHERE op <> 'd'
"""

MEDALLION_LIVE_CATALOG = f"""
WITH {SILVER_CTES},
bronze AS (SELECT 1 AS run, * FROM records WHERE {_ARRIVED_BEFORE_RESTART} UNION ALL SELECT 2, * FROM records),
lines AS (SELECT 1 AS run, * FROM {replica(_ARRIVED_BEFORE_RESTART)} UNION ALL SELECT 2, * FROM silver)
SELECT run, 'bronze' AS layer, country, count(*) AS row_count,
    sum(quantity)::BIGINT AS total_quantity, true AS is_partitioned
FROM bronze GROUP BY run, country
UNION ALL
SELECT run, 'silver', country, count(*), sum(quantity)::BIGINT, true
FROM lines GROUP BY run, country
UNION ALL
SELECT run, 'gold', NULL, count(DISTINCT productno), sum(quantity)::BIGINT, false
FROM lines GROUP BY run
"""

_NOT_TRUNCATED = """NOT EXISTS (
    FROM records AS emptied
    WHERE emptied.op = 't' AND emptied.source.schema = 'public'
        AND emptied.source.table = 'order_lines'
        AND (emptied.source_ts_ms > valid.source_ts_ms OR emptied.source_ts_ms = valid.source_ts_ms
            AND (valid.lsn IS NULL OR emptied.lsn >= valid.lsn))
)"""

SILVER_TRUNCATE = f"""
WITH {build_change_ctes("truncate_envelopes")}, silver AS {replica(_NOT_TRUNCATED)}
SELECT 'silver' AS layer, {SILVER_ROW_COLUMNS}, op FROM silver
UNION ALL BY NAME
SELECT 'gold' AS layer, {GOLD_COLUMNS} FROM silver GROUP BY productno
"""

MEDALLION_LOAD_ROLLBACK = f"""
WITH {SILVER_CTES}, repaired AS {replica("NOT starts_with(EventEnqueuedUtcTime, '2024-04-04')")}
SELECT IF(id IN (SELECT id FROM silver), 'reverted', 'restored') AS action, {SILVER_ROW_COLUMNS}, op
FROM (SELECT {ROW_COLUMNS}, op FROM repaired EXCEPT SELECT {ROW_COLUMNS}, op FROM silver)
UNION ALL
SELECT 'removed', {SILVER_ROW_COLUMNS}, op FROM silver ANTI JOIN repaired USING (id)
"""

MEDALLION_CUSTOMER_ERASURE = f"""
WITH {SILVER_CTES},
erased AS (
    SELECT id FROM records WHERE customerno = 40000
    EXCEPT SELECT id FROM silver WHERE customerno <> 40000
),
bronze AS (
    SELECT productno, count(*) AS bronze_rows FROM records ANTI JOIN erased USING (id)
    WHERE customerno IS DISTINCT FROM 40000 GROUP BY productno
),
gold AS (
    SELECT count(*) AS lines, {GOLD_COLUMNS} FROM silver ANTI JOIN erased USING (id)
    GROUP BY productno
)
SELECT bronze.*, coalesce(lines, 0) AS silver_rows, total_quantity_sold, total_sales_value
FROM bronze LEFT JOIN gold USING (productno)
"""
