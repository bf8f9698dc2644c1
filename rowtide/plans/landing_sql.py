"""DuckDB SQL reference queries for the landing zone audits."""

from rowtide.plans.common_sql import LANDING_CTES, json_real, json_text, json_whole

LANDING_INVENTORY = rf"""
WITH {LANDING_CTES},
counted AS (
    SELECT path, count(record) AS good, count(*) - count(record) AS bad FROM entries GROUP BY path
)
SELECT path, modified_at, strlen(content) AS size_bytes,
    CASE WHEN is_array THEN 'array' WHEN regexp_matches(content, '\S') THEN 'lines'
        ELSE 'empty' END AS layout,
    coalesce(good, 0) AS records,
    IF(is_array AND NOT json_valid(content), 1, coalesce(bad, 0)) AS bad_records,
    count(*) OVER (PARTITION BY content) AS copies
FROM files LEFT JOIN counted USING (path)
"""

LANDING_QUARANTINE = f"""
WITH {LANDING_CTES}
SELECT path, 0::BIGINT AS position, 'broken_array' AS reason, content AS raw_text
FROM files WHERE is_array AND NOT json_valid(content)
UNION ALL
SELECT path, place, IF(is_array, 'bad_element', 'bad_line'), IF(is_array, NULL, text)
FROM entries WHERE record IS NULL
"""

SCHEMA_DRIFT_REPORT = rf"""
WITH {LANDING_CTES},
levels AS (
    SELECT modified_at, unnest(['', 'before.', 'after.', 'source.']) AS prefix,
        unnest(json_extract(record, ['$', '$.before', '$.after', '$.source'])) AS part
    FROM landed
),
fields AS (
    SELECT *, unnest(json_keys(part)) AS name FROM levels WHERE json_type(part) = 'OBJECT'
),
found AS (
    SELECT prefix || name AS field_path,
        CASE json_type(part, '$."' || name || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'decimal' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' END AS kind,
        count(*) AS records, min(modified_at) AS first_seen
    FROM fields GROUP BY ALL
),
declared AS (
    SELECT *, CASE
        WHEN field_path IN ('before', 'after', 'source') THEN ['object']
        WHEN field_path IN ('before.price', 'after.price') THEN ['integer', 'decimal']
        WHEN field_path SIMILAR TO 'ts_ms|PartitionId|source\.(ts_ms|txId|lsn|xmin)'
            OR field_path SIMILAR TO
                '(before|after)\.(id|(transaction|product|customer)no|quantity)'
            THEN ['integer']
        WHEN field_path SIMILAR TO 'op|transaction|Event(Processed|Enqueued)UtcTime'
            OR field_path SIMILAR TO '(before|after)\.(date|productname|country)'
            OR field_path SIMILAR TO 'source\.(version|connector|name|snapshot|db|schema|table)'
            THEN ['string'] END AS fitting
    FROM found
)
SELECT field_path, kind AS json_type, records, first_seen,
    CASE WHEN fitting IS NULL THEN 'new' WHEN list_contains(fitting, kind) THEN 'ok'
        ELSE 'mismatch' END AS status
FROM declared WHERE kind IS NOT NULL
"""

_NUMERIC_FIELD_VALUES = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS field, record ->> '$.after.{name}' AS raw,
        {json_text(f"after.{name}")} AS text,
        {(json_real if name == "price" else json_whole)(f"after.{name}")} IS NOT NULL AS fits
    FROM landed WHERE after IS NOT NULL"""
    for name in ("id", "transactionno", "productno", "price", "quantity", "customerno")
)

SCHEMA_CONFORM_LOSSES = f"""
WITH {LANDING_CTES}
SELECT field, count(*) FILTER (raw IS NULL) AS missing,
    count(*) FILTER (fits AND text IS NULL) AS native,
    count(text) FILTER (fits) AS converted,
    count(raw) FILTER (NOT fits) AS lost,
    min(text) FILTER (NOT fits) AS lost_example
FROM ({_NUMERIC_FIELD_VALUES}) GROUP BY field
"""
