"""DuckDB SQL reference queries for the data quality jobs."""

from rowtide.plans.common_sql import (
    BRONZE_COLUMNS,
    ROUNDED_TOTAL_VALUE,
    CHANGE_COLUMNS,
    CHANGE_CTES,
    REQUIRED_NOT_NULL,
    ROW_FIELDS,
    REQUIRED_FIELDS,
    SILVER_CTES,
    latest_changes_sql,
)

_RULE_PRECONDITIONS = {
    name: "true" if name == "id" else "op IS DISTINCT FROM 'd'"
    for name in REQUIRED_FIELDS
}

_RULE_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT 'valid_{name}' AS rule, count(*) AS checked, count(*) - count({name}) AS failed
    FROM records WHERE {precondition}"""
    for name, precondition in _RULE_PRECONDITIONS.items()
)

EXPECTATION_METRICS = f"""
WITH {CHANGE_CTES}
SELECT *, failed / nullif(checked, 0) AS failure_rate FROM ({_RULE_COUNTS})
"""

_FAILED_RULES = ", ".join(
    f"IF({precondition} AND {name} IS NULL, 'valid_{name}', NULL)"
    for name, precondition in _RULE_PRECONDITIONS.items()
)

EXPECTATION_QUARANTINE = f"""
WITH {CHANGE_CTES}
SELECT {BRONZE_COLUMNS}, concat_ws(',', {_FAILED_RULES},
    IF(op IN ('r', 'c', 'u', 'd'), NULL, 'known_op'),
    IF(source_ts_ms IS NULL, 'has_time', NULL)) AS failed_rules
FROM records WHERE failed_rules <> ''
"""

LAYER_ROW_BALANCE = f"""
WITH {SILVER_CTES},
sizes AS (
    SELECT (SELECT count(*) FROM records) AS landed, count(*) AS passed,
        count(DISTINCT row({CHANGE_COLUMNS})) AS changes, count(DISTINCT id) AS ids,
        (SELECT count(*) FROM silver) AS standing
    FROM valid
)
SELECT unnest(['rejected', 'repeated', 'superseded', 'deleted', 'current']) AS fate,
    unnest([landed - passed, passed - changes, changes - ids, ids - standing, standing]) AS records
FROM sizes
"""

SILVER_STALE_ROWS = f"""
WITH {CHANGE_CTES},
dropped AS (FROM {latest_changes_sql(changes="keyed")} WHERE op <> 'd' AND NOT ({REQUIRED_NOT_NULL}))
SELECT id::VARCHAR AS id, IF(applied.op <> 'd', 'stale', 'missing') AS status,
    epoch_ms(dropped.source_ts_ms) AS dropped_at, epoch_ms(applied.source_ts_ms) AS applied_at
FROM dropped LEFT JOIN {latest_changes_sql()} applied USING (id)
"""

LOST_DELETE_IMPACT = f"""
WITH {SILVER_CTES}
SELECT productno, count(*) AS ghost_rows, sum(quantity)::BIGINT AS excess_quantity,
    {ROUNDED_TOTAL_VALUE} AS excess_value
FROM {latest_changes_sql("op <> 'd'")} WHERE id NOT IN (SELECT id FROM silver) GROUP BY productno
"""


def _column_profile_sql(name: str) -> str:
    if name in ("date", "productname", "country"):
        string_stats = f"count(*) FILTER (trim({name}, ' ') = ''), max(length({name}))"
        numeric_stats = "NULL, NULL, NULL"
    else:
        string_stats = "NULL, NULL"
        numeric_stats = (
            f"min({name})::DOUBLE, max({name})::DOUBLE, count(*) FILTER ({name} <= 0)"
        )
    counts = f"count(*) - count({name}), count(DISTINCT {name})"
    return f"SELECT '{name}', {counts}, {string_stats}, {numeric_stats} FROM silver"


SILVER_COLUMN_PROFILE = f"""
WITH {SILVER_CTES}
FROM ({" UNION ALL ".join(map(_column_profile_sql, ROW_FIELDS))}) AS profile(
    column_name, null_count, distinct_count, blank_count, max_length,
    min_value, max_value, non_positive
)
"""

SILVER_PRICE_OUTLIERS = f"""
WITH {SILVER_CTES},
usual AS (
    SELECT productno, price AS usual_price FROM silver WHERE price > 0
    GROUP BY productno, price HAVING count(*) > 1
    QUALIFY row_number() OVER (PARTITION BY productno ORDER BY count(*) DESC, price) = 1
)
SELECT id, productno, quantity, price, usual_price,
    round((price::DECIMAL(17, 6) - usual_price::DECIMAL(17, 6)) * quantity::DECIMAL(19, 0), 2)
        ::DOUBLE AS excess_value
FROM silver JOIN usual USING (productno)
WHERE price >= 10 * usual_price OR 10 * price <= usual_price
"""
