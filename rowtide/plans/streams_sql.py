"""DuckDB SQL reference queries for the final tables of the streaming jobs."""

from rowtide.plans.common_sql import (
    ROUNDED_TOTAL_VALUE,
    CHANGE_COLUMNS,
    CHANGE_CTES,
    OLDEST_FIRST,
    REQUIRED_FIELDS,
    SILVER_CTES,
    build_change_ctes,
)

STREAM_DEDUP_DELIVERIES = (
    f"WITH {CHANGE_CTES} SELECT DISTINCT {CHANGE_COLUMNS} FROM keyed"
)

STREAM_HOURLY_CHANGES = """
SELECT date_trunc('hour', epoch_ms(source.ts_ms)) AS hour_start,
    count(*) FILTER (op = 'r') AS reads, count(*) FILTER (op = 'c') AS inserts,
    count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    count(*) - reads - inserts - updates - deletes AS other
FROM change_envelopes WHERE source.ts_ms IS NOT NULL GROUP BY hour_start
"""

STREAM_QUALITY_ALERTS = "\nUNION ALL\n".join(
    f"""SELECT epoch_ms(source.ts_ms)::DATE AS day, 'valid_{name}' AS rule, count(*) AS checked,
        count(*) - count(after.{name}) AS failed
    FROM change_envelopes WHERE op IN ('r', 'c', 'u') AND source.ts_ms IS NOT NULL
    GROUP BY day HAVING failed >= 2 AND failed > 0.05 * checked"""
    for name in REQUIRED_FIELDS
)

STREAM_SLIDING_DEMAND = f"""
WITH {build_change_ctes("change_envelopes", row="after")},
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, epoch_ms(source_ts_ms))
        - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT {CHANGE_COLUMNS} FROM valid WHERE op = 'c')
)
SELECT window_start, country, count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
    {ROUNDED_TOTAL_VALUE} AS sales_value
FROM windowed GROUP BY window_start, country
"""

STREAM_ORDER_TOTALS = f"""
WITH {SILVER_CTES}
SELECT transactionno, count(*) AS line_count, count(DISTINCT productno) AS products,
    {ROUNDED_TOTAL_VALUE} AS order_value, max(price) AS max_price
FROM silver GROUP BY transactionno
"""

STREAM_PRICE_HISTORY = f"""
WITH {CHANGE_CTES},
timeline AS (
    SELECT *, row_number() OVER line AS place, lead(source_ts_ms) OVER line AS next_ms,
        lag(op, 1, 'd') OVER line = 'd' OR lag(productno) OVER line <> productno
            OR lag(price) OVER line <> price AS opens
    FROM (SELECT DISTINCT {CHANGE_COLUMNS} FROM valid)
    WINDOW line AS (PARTITION BY id ORDER BY {OLDEST_FIRST})
),
runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY place) AS period_no
    FROM timeline WHERE op <> 'd'
)
SELECT id, period_no, productno, price, epoch_ms(min(source_ts_ms)) AS valid_from,
    epoch_ms(last(next_ms ORDER BY place)) AS valid_to
FROM runs GROUP BY ALL
"""

STREAM_EDIT_SESSIONS = """
WITH edited AS (
    SELECT DISTINCT after.transactionno, after.id, source.ts_ms AS at_ms, source.lsn
    FROM change_envelopes
    WHERE op IN ('c', 'u') AND after.transactionno IS NOT NULL AND after.id IS NOT NULL
        AND source.ts_ms IS NOT NULL
),
paused AS (
    SELECT *, at_ms - lag(at_ms) OVER (PARTITION BY transactionno ORDER BY at_ms) AS pause
    FROM edited
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000)
        OVER (PARTITION BY transactionno ORDER BY at_ms) AS n
    FROM paused
)
SELECT transactionno, epoch_ms(min(at_ms)) AS first_edit, epoch_ms(max(at_ms)) AS last_edit,
    count(*) AS edits, count(DISTINCT id) AS lines
FROM numbered GROUP BY transactionno, n
"""

STREAM_QUICK_DELETES = f"""
WITH {CHANGE_CTES}
SELECT DISTINCT id, epoch_ms(made.source_ts_ms) AS inserted_at,
    epoch_ms(gone.source_ts_ms) AS deleted_at, gone.source_ts_ms - made.source_ts_ms AS lifetime_ms
FROM keyed made JOIN keyed gone USING (id)
WHERE made.op = 'c' AND gone.op = 'd' AND lifetime_ms BETWEEN 0 AND 86400000
"""
