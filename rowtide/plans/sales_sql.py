"""DuckDB SQL reference queries for the sales reports."""

from rowtide.plans.common_sql import (
    ROUNDED_TOTAL_VALUE,
    CHANGE_CTES,
    GOLD_COLUMNS,
    OLDEST_FIRST,
    ORDER_DAY,
    SILVER_CTES,
    LINE_VALUE,
    replica,
)

GOLD_SALES_REPORT = (
    f"WITH {SILVER_CTES} SELECT {GOLD_COLUMNS} FROM silver GROUP BY productno"
)

GOLD_INCREMENTAL = f"""
WITH {SILVER_CTES} SELECT {GOLD_COLUMNS}, count(*) AS line_count FROM silver GROUP BY productno
"""

GOLD_DAILY_HISTORY = f"""
WITH {CHANGE_CTES},
periods AS (
    SELECT productno, quantity, round({LINE_VALUE}, 2) AS value, source_ts_ms AS from_ms,
        lead(source_ts_ms) OVER (PARTITION BY id ORDER BY {OLDEST_FIRST}) AS to_ms
    FROM valid QUALIFY op <> 'd'
),
steps AS (
    SELECT productno, epoch_ms(at_ms)::DATE AS day, sum(step) AS lines,
        sum(step * quantity) AS units, sum(step * value) AS money
    FROM (SELECT *, unnest([from_ms, to_ms]) AS at_ms, unnest([1, -1]) AS step FROM periods)
    WHERE at_ms IS NOT NULL GROUP BY ALL HAVING lines <> 0 OR units <> 0 OR money <> 0
)
SELECT productno, day, (sum(lines) OVER so_far)::BIGINT AS line_count,
    (sum(units) OVER so_far)::BIGINT AS total_quantity_sold,
    (sum(money) OVER so_far)::DOUBLE AS total_sales_value
FROM steps WINDOW so_far AS (PARTITION BY productno ORDER BY day)
"""

_COMMITTED_BEFORE_CUTOFF = "source_ts_ms < epoch_ms(TIMESTAMP '2024-04-24')"
_TOTALS_SELECT = (
    f"SELECT productno, sum(quantity)::BIGINT AS units, {ROUNDED_TOTAL_VALUE} AS value"
)

GOLD_RESTATEMENTS = f"""
WITH {CHANGE_CTES},
reported AS (
    {_TOTALS_SELECT} FROM {replica(f"{_COMMITTED_BEFORE_CUTOFF} AND EventEnqueuedUtcTime < '2024-04-24'")} GROUP BY ALL
),
restated AS ({_TOTALS_SELECT} FROM {replica(_COMMITTED_BEFORE_CUTOFF)} GROUP BY ALL)
SELECT productno, coalesce(reported.units, 0) AS reported_quantity,
    coalesce(restated.units, 0) AS restated_quantity, coalesce(reported.value, 0) AS reported_value,
    coalesce(restated.value, 0) AS restated_value
FROM reported FULL JOIN restated USING (productno)
WHERE reported_quantity <> restated_quantity OR reported_value <> restated_value
"""

GOLD_COUNTRY_MONTH_ROLLUP = f"""
WITH {SILVER_CTES},
dated AS (SELECT *, coalesce(strftime({ORDER_DAY}, '%Y-%m'), 'unknown') AS month FROM silver)
SELECT CASE grouping(country, month) WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'total' END
        AS level,
    country, month, count(*) AS line_count, count(DISTINCT transactionno) AS orders,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
    coalesce({ROUNDED_TOTAL_VALUE}, 0) AS total_sales_value
FROM dated GROUP BY ROLLUP (country, month)
"""

GOLD_TOP_PRODUCTS_BY_COUNTRY = f"""
WITH {SILVER_CTES},
products AS (
    SELECT country, productno, arg_max(productname, id) AS productname,
        sum(quantity)::BIGINT AS total_quantity_sold, {ROUNDED_TOTAL_VALUE} AS total_sales_value
    FROM silver GROUP BY country, productno
)
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY total_sales_value DESC, productno))::INT
        AS rank,
    * EXCLUDE (country)
FROM products QUALIFY rank <= 10
"""

GOLD_PRODUCT_ABC = f"""
WITH {SILVER_CTES},
ranked AS (
    SELECT *, row_number() OVER best_first AS rank, sum(value) OVER best_first AS reached,
        sum(value) OVER () AS overall
    FROM (SELECT productno, round(sum({LINE_VALUE}), 2) AS value FROM silver GROUP BY productno)
    WHERE value > 0 WINDOW best_first AS (ORDER BY value DESC, productno)
)
SELECT productno, value::DOUBLE AS total_sales_value, rank, reached / overall AS cumulative_share,
    CASE WHEN reached - value < 0.8 * overall THEN 'A'
        WHEN reached - value < 0.95 * overall THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
"""

GOLD_PRODUCT_DAILY_TREND = f"""
WITH {SILVER_CTES},
days AS (
    SELECT productno, {ORDER_DAY} AS day, sum(quantity)::BIGINT AS units, {ROUNDED_TOTAL_VALUE} AS sales_value
    FROM silver WHERE day IS NOT NULL GROUP BY ALL
)
SELECT today.productno, today.day, today.units AS quantity, today.sales_value,
    (sum(past.units) FILTER (today.day - past.day < 7))::BIGINT AS quantity_7d,
    sum(past.units)::BIGINT AS quantity_to_date
FROM days today JOIN days past ON past.productno = today.productno AND past.day <= today.day
GROUP BY ALL
"""

GOLD_CUSTOMER_VALUE = f"""
WITH {SILVER_CTES},
customers AS (
    SELECT customerno::VARCHAR AS customerno, count(DISTINCT transactionno) AS orders,
        {ROUNDED_TOTAL_VALUE} AS net_value, min({ORDER_DAY}) AS first_order, max({ORDER_DAY}) AS last_order
    FROM silver WHERE customerno IS NOT NULL GROUP BY ALL
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY net_value) - 1) // count(*) OVER ())::INT AS value_quintile
FROM customers
"""
