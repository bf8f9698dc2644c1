"""DuckDB SQL reference queries for the bronze jobs."""

from rowtide.plans.common_sql import (
    BRONZE_COLUMNS,
    CHANGE_CTES,
    LANDING_CTES,
    build_change_ctes,
    json_real,
)

BRONZE_INGEST_JSON = f"WITH {LANDING_CTES}, {build_change_ctes('landed')} SELECT {BRONZE_COLUMNS} FROM records"

BRONZE_BACKFILL = f"WITH {LANDING_CTES}, {build_change_ctes('landed')} SELECT {BRONZE_COLUMNS}, path FROM records"

BRONZE_INGEST_PARQUET = f"WITH {CHANGE_CTES} SELECT {BRONZE_COLUMNS} FROM records"

BRONZE_CLEAN_STREAM = f"WITH {CHANGE_CTES} SELECT {BRONZE_COLUMNS} FROM valid"

BRONZE_PARTITION_COUNTS = f"""
WITH {CHANGE_CTES}
SELECT country, count(*) AS row_count, count(*) FILTER (op = 'd') AS deletes,
    epoch_ms(min(source_ts_ms)) AS first_operation, epoch_ms(max(source_ts_ms)) AS last_operation
FROM records GROUP BY country
"""

BRONZE_SCHEMA_EVOLUTION = f"""
WITH {LANDING_CTES}
SELECT after.id::VARCHAR AS id, op, epoch_ms(source.ts_ms) AS operation_date,
    {json_real("after.discount")} AS discount, record ->> '$.after.channel' AS channel,
    try_cast(record ->> '$.after.giftwrap' AS BOOLEAN) AS giftwrap
FROM landed WHERE after IS NOT NULL
"""
