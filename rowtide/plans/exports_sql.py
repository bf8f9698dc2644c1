"""DuckDB reference queries for the export jobs."""

from rowtide.plans.common_sql import (
    ROUNDED_TOTAL_VALUE,
    CHANGE_CTES,
    REQUIRED_NOT_NULL,
    SILVER_ROW_COLUMNS,
    SILVER_CTES,
    changed_fields_sql,
    latest_changes_sql,
    replica,
)

_SILVER_AT_EXPORT = replica("source_ts_ms < epoch_ms(TIMESTAMP '2024-05-20')")

DUMP_BOOTSTRAP_CATCHUP = f"""
WITH {CHANGE_CTES}, since AS {latest_changes_sql("source_ts_ms >= epoch_ms(TIMESTAMP '2024-04-01')")}
SELECT {SILVER_ROW_COLUMNS}, op FROM since WHERE op <> 'd'
UNION ALL
SELECT {SILVER_ROW_COLUMNS}, 'r' FROM source_dump_prior ANTI JOIN since USING (id) WHERE {REQUIRED_NOT_NULL}
"""

SILVER_RESYNC_FROM_EXPORT = f"""
WITH {SILVER_CTES},
changed_since AS (SELECT id FROM valid WHERE source_ts_ms >= epoch_ms(TIMESTAMP '2024-05-20')),
incomplete AS (SELECT id FROM source_dump WHERE NOT ({REQUIRED_NOT_NULL}))
SELECT id,
    CASE WHEN silver.id IS NULL THEN 'missing' WHEN exported.id IS NULL THEN 'extra'
        ELSE 'different' END AS status,
    IF(status = 'different', {changed_fields_sql("silver", "exported")}, NULL) AS fields
FROM silver FULL JOIN source_dump exported USING (id)
WHERE fields IS DISTINCT FROM '' AND id NOT IN (FROM changed_since UNION ALL FROM incomplete)
"""

DUMP_DIFF_CHANGES = f"""
SELECT now.*, 'u' AS op, {changed_fields_sql("was", "now")} AS changed_fields
FROM source_dump_prior was JOIN source_dump now USING (id) WHERE changed_fields <> ''
UNION ALL
SELECT *, 'c', NULL FROM source_dump ANTI JOIN source_dump_prior USING (id)
UNION ALL
SELECT *, 'd', NULL FROM source_dump_prior ANTI JOIN source_dump USING (id)
"""

REPLICA_RECONCILIATION = f"""
WITH {CHANGE_CTES}, silver AS {_SILVER_AT_EXPORT},
exported AS (SELECT *, {REQUIRED_NOT_NULL} AS source_valid FROM source_dump)
SELECT id,
    CASE WHEN silver.id IS NULL THEN 'missing' WHEN exported.id IS NULL THEN 'extra'
        ELSE 'different' END AS status,
    IF(status = 'different', {changed_fields_sql("silver", "exported")}, NULL) AS fields, source_valid
FROM silver FULL JOIN exported USING (id) WHERE fields IS DISTINCT FROM ''
"""

_TOTALS_SELECT = (
    f"SELECT productno, sum(quantity)::BIGINT AS units, {ROUNDED_TOTAL_VALUE} AS value"
)

GOLD_RECONCILIATION = f"""
WITH {CHANGE_CTES},
gold AS ({_TOTALS_SELECT} FROM {_SILVER_AT_EXPORT} GROUP BY productno),
exported AS (
    {_TOTALS_SELECT} FROM source_dump
    WHERE productno IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL GROUP BY productno
)
SELECT productno, coalesce(gold.units, 0) AS gold_quantity,
    coalesce(exported.units, 0) AS source_quantity, coalesce(gold.value, 0) AS gold_value,
    coalesce(exported.value, 0) AS source_value,
    gold_quantity = source_quantity AND gold_value = source_value AS agrees
FROM gold FULL JOIN exported USING (productno)
"""
