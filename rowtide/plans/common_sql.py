"""Shared SQL fragments for the DuckDB reference queries used to test the jobs.

The queries read the archive's tables through views of the same names. They are written for clarity,
with plain windows and self-joins, and share no code with the jobs.
"""

VALUE_FIELDS = (
    "transactionno",
    "date",
    "productno",
    "productname",
    "price",
    "quantity",
    "customerno",
    "country",
)
ROW_FIELDS = ("id", *VALUE_FIELDS)
REQUIRED_FIELDS = tuple(name for name in ROW_FIELDS if name != "customerno")

ROW_COLUMNS = ", ".join(ROW_FIELDS)
CHANGE_COLUMNS = f"{ROW_COLUMNS}, op, source_ts_ms, lsn"
SILVER_ROW_COLUMNS = """id::VARCHAR AS id, transactionno, date, productno, productname, price,
    customerno::VARCHAR AS customerno, quantity, country"""
BRONZE_COLUMNS = f"{SILVER_ROW_COLUMNS}, op, epoch_ms(source_ts_ms) AS operation_date, EventEnqueuedUtcTime"

REQUIRED_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS)
LINE_VALUE = "price::DECIMAL(18, 6) * quantity::DECIMAL(19, 0)"
ROUNDED_TOTAL_VALUE = f"round(sum({LINE_VALUE}), 2)::DOUBLE"
ORDER_DAY = r"""CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}')
    THEN try_strptime(date, '%m/%d/%Y')::DATE END"""

_SORT_KEYS = ("source_ts_ms", "lsn", "op IS NOT DISTINCT FROM 'd'", *VALUE_FIELDS, "op")
OLDEST_FIRST = ", ".join(f"{key} NULLS FIRST" for key in _SORT_KEYS)
NEWEST_FIRST = ", ".join(f"{key} DESC NULLS LAST" for key in _SORT_KEYS)


def iso_to_epoch_ms(column: str) -> str:
    """Return SQL that converts an ISO-8601 string column to epoch milliseconds."""
    return f"epoch_ms(try_cast(left({column}, 23) AS TIMESTAMP))"


def build_change_ctes(envelopes: str, row: str = "coalesce(after, before)") -> str:
    """Build CTEs for the flattened ``records``, the ``keyed`` changes and the ``valid`` changes."""
    return f"""
records AS (
    SELECT unnest({row}), source.ts_ms AS source_ts_ms, source.lsn AS lsn, * FROM {envelopes}
),
keyed AS (
    FROM records WHERE op IN ('r', 'c', 'u', 'd') AND source_ts_ms IS NOT NULL AND id IS NOT NULL
),
valid AS (FROM keyed WHERE op = 'd' OR ({REQUIRED_NOT_NULL}))"""


def latest_changes_sql(condition: str = "true", changes: str = "valid") -> str:
    """Return a subquery for each id's latest change among those matching ``condition``."""
    return f"""(
    FROM {changes} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
)"""


def replica(condition: str = "true") -> str:
    """Return a subquery that builds the silver table from valid changes matching ``condition``."""
    return f"(FROM {latest_changes_sql(condition)} WHERE op <> 'd')"


def changed_fields_sql(old: str, new: str) -> str:
    """Return SQL for a comma-separated list of the fields that differ between two rows."""
    field_exprs = (
        f"IF({old}.{name} IS DISTINCT FROM {new}.{name}, '{name}', NULL)"
        for name in ROW_FIELDS
    )
    return f"concat_ws(',', {', '.join(field_exprs)})"


CHANGE_CTES = build_change_ctes("change_envelopes")
SILVER_CTES = f"{CHANGE_CTES},\nsilver AS {replica()}"
GOLD_COLUMNS = f"""productno, sum(quantity)::BIGINT AS total_quantity_sold,
    sum({LINE_VALUE})::DOUBLE AS total_sales_value"""


def json_text(path: str) -> str:
    """Return SQL that extracts the string at ``path`` from the JSON column ``record``."""
    return f"IF(json_type(record, '$.{path}') = 'VARCHAR', record ->> '$.{path}', NULL)"


def json_whole(path: str) -> str:
    """Return SQL that extracts the integer at ``path`` from ``record``, even if it is quoted."""
    return rf"try_cast(regexp_extract(record ->> '$.{path}', '^[+-]?\d+$') AS BIGINT)"


def json_real(path: str) -> str:
    """Return SQL that extracts the double at ``path`` from ``record``, even if it is quoted."""
    return rf"try_cast(regexp_extract(record ->> '$.{path}', '^[-+.\deE]+$') AS DOUBLE)"


def _json_row_sql(row_image: str) -> str:
    extractors = dict.fromkeys(("date", "productname", "country"), json_text) | {
        "price": json_real
    }
    fields = (
        f"'{name}': {extractors.get(name, json_whole)(f'{row_image}.{name}')}"
        for name in ROW_FIELDS
    )
    return f"IF(json_type(record, '$.{row_image}') = 'OBJECT', {{{', '.join(fields)}}}, NULL)"


_ENVELOPE_COLUMNS = f"""{_json_row_sql("before")} AS before, {_json_row_sql("after")} AS after,
    {json_text("op")} AS op, {json_whole("ts_ms")} AS ts_ms,
    {json_text("EventEnqueuedUtcTime")} AS EventEnqueuedUtcTime,
    {json_text("source.schema")} || '.' || {json_text("source.table")} AS source_table,
    {{'ts_ms': {json_whole("source.ts_ms")}, 'lsn': {json_whole("source.lsn")},
      'txId': {json_whole("source.txId")}, 'snapshot': {json_text("source.snapshot")}}} AS source"""


def _json_object_or_null(column: str) -> str:
    return rf"IF(json_valid({column}) AND regexp_matches({column}, '^\s*\{{'), {column}, NULL)"


# CTEs that split landing files into ``entries`` and parse the JSON objects into ``landed`` records.
LANDING_CTES = rf"""
files AS (SELECT *, regexp_matches(content, '^\s*\[') AS is_array FROM landing_files),
pieces AS (
    SELECT path, modified_at, is_array, unnest(parts) AS text,
        generate_subscripts(parts, 1) AS place
    FROM (
        SELECT *, IF(is_array,
            json_extract(IF(json_valid(content), content, '[]'), '$[*]')::VARCHAR[],
            regexp_split_to_array(content, '\r?\n')) AS parts
        FROM files
    )
),
entries AS (
    SELECT *, {_json_object_or_null("text")} AS record
    FROM pieces WHERE is_array OR regexp_matches(text, '\S')
),
landed AS (SELECT path, modified_at, record, {_ENVELOPE_COLUMNS} FROM entries WHERE record IS NOT NULL)"""

# Deduplicated, parsed topic records; ``record`` is null unless the value is a JSON object.
MESSAGES_CTE = f"""
messages AS (
    SELECT *, {_ENVELOPE_COLUMNS}
    FROM (SELECT DISTINCT *, {_json_object_or_null("record_value")} AS record FROM topic_records)
)"""
