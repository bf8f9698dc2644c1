"""DuckDB SQL reference queries for the replica jobs."""

from rowtide.plans.common_sql import (
    CHANGE_COLUMNS,
    CHANGE_CTES,
    REQUIRED_NOT_NULL,
    SILVER_ROW_COLUMNS,
    OLDEST_FIRST,
    ROW_COLUMNS,
    SILVER_CTES,
    VALUE_FIELDS,
    build_change_ctes,
    changed_fields_sql,
    latest_changes_sql,
    replica,
)

SILVER_APPLY_CHANGES = f"WITH {SILVER_CTES} SELECT {SILVER_ROW_COLUMNS}, op FROM silver"

SILVER_MERGE_STREAM = SILVER_APPLY_CHANGES

SILVER_AS_WRITTEN = f"""
WITH {build_change_ctes("change_envelopes", row="after")}
SELECT {SILVER_ROW_COLUMNS}, op FROM {latest_changes_sql(f"source_ts_ms IS NOT NULL AND {REQUIRED_NOT_NULL}", "records")}
WHERE op IS DISTINCT FROM 'd'
"""

SILVER_SNAPSHOT_THEN_CHANGES = f"""
WITH {SILVER_CTES}, snapshot AS {replica("op = 'r'")}
SELECT id::VARCHAR AS id,
    CASE WHEN snapshot.id IS NULL THEN 'inserted' WHEN silver.id IS NULL THEN 'deleted'
        WHEN {changed_fields_sql("snapshot", "silver")} = '' THEN 'unchanged' ELSE 'updated' END AS fate,
    snapshot.quantity AS snapshot_quantity, silver.quantity AS final_quantity
FROM snapshot FULL JOIN silver USING (id)
"""

SILVER_LATE_BACKFILL = f"""
WITH {SILVER_CTES}, live AS {replica("source_ts_ms >= epoch_ms(TIMESTAMP '2024-03-01')")}
SELECT {SILVER_ROW_COLUMNS}, op, silver.id NOT IN (SELECT id FROM live) AS backfilled FROM silver
"""

SILVER_TOMBSTONE_PURGE = f"""
WITH {CHANGE_CTES}
SELECT id::VARCHAR AS id, epoch_ms(source_ts_ms) AS deleted_at,
    deleted_at + INTERVAL 30 DAY < (SELECT epoch_ms(max(source_ts_ms)) FROM valid) AS purged
FROM {latest_changes_sql()} WHERE op = 'd'
"""

CHANGELOG_COMPACTION = f"""
WITH {CHANGE_CTES}, latest AS {latest_changes_sql()}
SELECT {CHANGE_COLUMNS} FROM latest WHERE op <> 'd'
UNION ALL BY NAME
SELECT id, op, source_ts_ms, lsn FROM latest WHERE op = 'd'
"""

SILVER_SOFT_DELETES = f"""
WITH {CHANGE_CTES},
fates AS (
    SELECT id, op = 'd' AS is_deleted, IF(op = 'd', epoch_ms(source_ts_ms), NULL) AS deleted_at
    FROM {latest_changes_sql()}
)
SELECT {SILVER_ROW_COLUMNS}, is_deleted, deleted_at
FROM fates LEFT JOIN {latest_changes_sql("op <> 'd'")} USING (id)
"""

SILVER_HISTORY = f"""
WITH {CHANGE_CTES}, changes AS (SELECT DISTINCT {CHANGE_COLUMNS} FROM valid),
timeline AS (
    SELECT *, count(*) FILTER (op <> 'd') OVER line AS version,
        epoch_ms(source_ts_ms) AS valid_from, epoch_ms(lead(source_ts_ms) OVER line) AS valid_to
    FROM changes WINDOW line AS (PARTITION BY id ORDER BY {OLDEST_FIRST})
)
SELECT {SILVER_ROW_COLUMNS}, op, version, valid_from, valid_to, valid_to IS NULL AS is_current
FROM timeline WHERE op <> 'd'
"""

SILVER_AS_OF = f"""
WITH {CHANGE_CTES}
SELECT {SILVER_ROW_COLUMNS}, op, epoch_ms(source_ts_ms) AS changed_at
FROM {replica("source_ts_ms <= epoch_ms(TIMESTAMP '2024-03-15 12:00')")}
"""

SILVER_CHANGE_FEED = f"""
WITH {CHANGE_CTES},
ranked AS (
    SELECT {ROW_COLUMNS}, op, left(EventEnqueuedUtcTime, 10) AS arrived,
        dense_rank() OVER (ORDER BY id, {OLDEST_FIRST}) AS place
    FROM valid
),
visible AS (SELECT DISTINCT place, {ROW_COLUMNS} FROM ranked WHERE op <> 'd'),
loads AS (
    SELECT DISTINCT id, arrived, max(place) OVER (PARTITION BY id ORDER BY arrived) AS winner
    FROM ranked
),
steps AS (
    SELECT arrived, winner, lag(winner) OVER (PARTITION BY id ORDER BY arrived) AS former FROM loads
),
moves AS (
    SELECT arrived AS load_day, was.place AS old_place, now.place AS new_place
    FROM steps LEFT JOIN visible was ON was.place = former
    LEFT JOIN visible now ON now.place = winner
    WHERE {changed_fields_sql("was", "now")} <> ''
)
SELECT load_day, IF(new_place IS NULL, 'delete', 'update_before') AS change_type, {SILVER_ROW_COLUMNS}
FROM moves JOIN visible ON place = old_place
UNION ALL
SELECT load_day, IF(old_place IS NULL, 'insert', 'update_after'), {SILVER_ROW_COLUMNS}
FROM moves JOIN visible ON place = new_place
"""


def _format_as_string(table_alias: str, name: str) -> str:
    return (
        f"printf('%.2f', {table_alias}.price)"
        if name == "price"
        else f"{table_alias}.{name}::VARCHAR"
    )


_FIELD_CHANGES = "\nUNION ALL\n".join(
    f"""SELECT now.id, now.change_no, '{name}' AS field, epoch_ms(now.source_ts_ms) AS changed_at,
        {_format_as_string("was", name)} AS old_value, {_format_as_string("now", name)} AS new_value
    FROM written was JOIN written now ON now.id = was.id AND now.change_no = was.change_no + 1
    WHERE was.{name} IS DISTINCT FROM now.{name}"""
    for name in VALUE_FIELDS
)

COLUMN_CHANGE_AUDIT = f"""
WITH {CHANGE_CTES},
written AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {OLDEST_FIRST}) AS change_no
    FROM (SELECT DISTINCT {CHANGE_COLUMNS} FROM valid) QUALIFY op <> 'd'
)
{_FIELD_CHANGES}
"""

_LAST_NON_NULL_VALUES = ", ".join(
    f"last({name} ORDER BY source_ts_ms, lsn NULLS FIRST, {name}) FILTER ({name} IS NOT NULL) "
    f"AS {name}"
    for name in (*VALUE_FIELDS, "op")
)
_FORWARD_FILLED_FIELDS = ", ".join(
    f"IF(min(age) FILTER (living.{name} IS NOT NULL) > 1, '{name}', NULL)"
    for name in VALUE_FIELDS
)

SILVER_PARTIAL_UPDATES = f"""
WITH {CHANGE_CTES},
living AS (
    SELECT *, rank() OVER newest_first AS age FROM keyed
    WINDOW newest_first AS (PARTITION BY id ORDER BY source_ts_ms DESC, lsn DESC NULLS LAST)
    QUALIFY NOT bool_or(op = 'd') OVER newest_first
)
SELECT {SILVER_ROW_COLUMNS}, op, carried_fields
FROM (
    SELECT id, {_LAST_NON_NULL_VALUES}, concat_ws(',', {_FORWARD_FILLED_FIELDS}) AS carried_fields FROM living GROUP BY id
)
"""
