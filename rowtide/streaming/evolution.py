"""Schema evolution: add columns to bronze and silver as they appear in the source table.

The evolved schema is stored in a table's commits, so it survives restarts and every change is
recorded. Older files are never rewritten: on read, missing columns are null and types are widened.

Bronze also stores every undeclared field as a string in one map column. Silver populates its evolved
columns from that map regardless of a load's schema. The map also retains fields over the column limit.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    map_filter,
    map_keys,
    size,
    transform_values,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from rowtide.functions import json_values
from rowtide.layers import bronze
from rowtide.schemas import PRUNED_ENVELOPE, REAL, ROW, ROW_FIELDS, TEXT, WHOLE
from rowtide.session import cached
from rowtide.sources.landing import LandingZone
from rowtide.storage.replica import MERGED_IN_COLUMN, Replica
from rowtide.storage.table import Table
from rowtide.storage.versions import Batch
from rowtide.streaming import runner

MAX_LEARNED_COLUMNS = 200

EXTRA_FIELDS = StructField("extra_fields", MapType(TEXT, TEXT))

_HAS_AFTER = StructField("has_after", BooleanType())
_SOURCE_FIELD = "source_field"
_DISCOVERED_COLUMN = "_found"
_COLUMN_TYPES = {
    "integer": WHOLE,
    "decimal": REAL,
    "boolean": BooleanType(),
    "string": TEXT,
    "object": TEXT,
    "array": TEXT,
}


def common_type(left: DataType, right: DataType) -> DataType:
    """Return the narrowest common type: mixed numerics widen to double, other mismatches to string."""
    if left == right:
        return left
    return REAL if {left, right} == {WHOLE, REAL} else TEXT


def get_evolved_columns(schema: StructType) -> dict[str, StructField]:
    """Return the columns added by schema evolution, keyed by source field name."""
    return {f.metadata[_SOURCE_FIELD]: f for f in schema if _SOURCE_FIELD in f.metadata}


def evolve_schema(
    schema: StructType,
    discovered_fields: Iterable[tuple[str, str]],
    reserved: Iterable[str] = (),
) -> StructType:
    """Merge (field name, JSON type) pairs into a schema, up to ``MAX_LEARNED_COLUMNS`` evolved columns."""
    declared = [field for field in schema if _SOURCE_FIELD not in field.metadata]
    evolved = get_evolved_columns(schema)
    used_names = {name.lower() for name in (*schema.names, *reserved)}
    for source_field, json_type in discovered_fields:
        data_type = _COLUMN_TYPES[json_type]
        if existing := evolved.get(source_field):
            name, data_type = existing.name, common_type(existing.dataType, data_type)
        elif len(evolved) < MAX_LEARNED_COLUMNS:
            # Leading underscores are reserved for internal columns.
            name = (
                re.sub(r"\W", "_", source_field, flags=re.ASCII).lstrip("_") or "field"
            )
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
        else:
            continue
        evolved[source_field] = StructField(
            name, data_type, True, {_SOURCE_FIELD: source_field}
        )
    return StructType([*declared, *(evolved[name] for name in sorted(evolved))])


def with_evolved_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's evolved columns to bronze rows, populated from ``extra_fields``."""
    extra_fields = col(EXTRA_FIELDS.name)
    evolved = get_evolved_columns(schema).items()
    return df.withColumns(
        {f.name: extra_fields[name].try_cast(f.dataType) for name, f in evolved}
    )


def get_evolved_field(schema: StructType, source_field: str, data_type: str) -> Column:
    """Return a source field's evolved column cast to ``data_type``, or null if the schema lacks it."""
    field = get_evolved_columns(schema).get(source_field)
    return (
        (col(field.name) if field else lit(None))
        .try_cast(data_type)
        .alias(source_field)
    )


def start_learning(
    zone: LandingZone, table: Table, interval: str | None = None, **flattening
) -> StreamingQuery:
    """Stream a JSON landing zone into bronze, adding a column for each undeclared field.

    Each commit's ``rescued`` metric counts the rows with a field that has no column. Extra keyword
    arguments are passed to ``bronze.bronze_rows``.
    """
    if zone.file_format != "json":
        raise ValueError("A schema can be learned only from JSON files.")
    if EXTRA_FIELDS.name not in (declared := table.current().schema()).names:
        table.alter(StructType([*declared, _HAS_AFTER, EXTRA_FIELDS]))

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.current().includes(batch):
            return
        with cached(batch_df):
            # Parsing needs many tasks but reading the cache does not, and each task adds reporting overhead.
            batch_df = batch_df.coalesce(
                batch_df.sparkSession.sparkContext.defaultParallelism
            )
            current_schema = table.current().schema()
            reserved = [*batch_df.columns, table.label_column, "excluded", "sign"]
            schema = evolve_schema(
                current_schema, _discover_fields(batch_df, current_schema), reserved
            )
            if schema != current_schema:
                table.alter(schema)
            known_fields = lit(list(get_evolved_columns(schema))).cast("array<string>")
            is_rescued = (
                size(array_except(map_keys(EXTRA_FIELDS.name), known_fields)) > 0
            )
            batch_df = with_evolved_columns(batch_df, schema).withColumn(
                "_rescued", is_rescued
            )
            bronze.load(table, batch_df, batch, {"rescued": "count_if(_rescued)"})

    stream_df = _stream_with_extra_fields(zone, table, **flattening)
    return runner.start(stream_df, table.checkpoint("landing"), load_batch, interval)


def propagate_schema(source: Table, replica: Replica) -> StructType:
    """Merge bronze's evolved columns into silver and return silver's change schema."""
    current_schema = replica.table.current().schema()
    evolved = get_evolved_columns(current_schema)
    for name, field in get_evolved_columns(source.current().schema()).items():
        data_type = common_type(field.dataType, evolved.get(name, field).dataType)
        evolved[name] = StructField(field.name, data_type, True, field.metadata)
    declared = [
        f
        for f in current_schema
        if _SOURCE_FIELD not in f.metadata and f.name != MERGED_IN_COLUMN
    ]
    schema = StructType(
        [
            *declared,
            *(evolved[n] for n in sorted(evolved)),
            current_schema[MERGED_IN_COLUMN],
        ]
    )
    if schema != current_schema:
        replica.table.alter(schema)
    return replica.schema()


def get_schema_changes(table: Table) -> DataFrame:
    """Return one row per column addition or type widening, numbered by schema revision."""
    version = table.current()
    schemas = [
        {
            f.name: f.dataType.simpleString()
            for f in get_evolved_columns(version.schema(index)).values()
        }
        for index in range(len(version.schemas))
    ]
    transitions = (pair for pair in zip(schemas, schemas[1:]) if pair[0] != pair[1])
    changes = [
        (schema_number, name, old.get(name), new_type)
        for schema_number, (old, new) in enumerate(transitions, start=1)
        for name, new_type in new.items()
        if old.get(name) != new_type
    ]
    output_schema = (
        "schema_number int, column_name string, old_type string, new_type string"
    )
    return table.spark.createDataFrame(changes, output_schema)


def _stream_with_extra_fields(
    zone: LandingZone, table: Table, after_only: bool = False, **flattening
) -> DataFrame:
    """Return a stream of bronze rows with their undeclared fields, parsing each record once."""
    image_fields = {
        name: StructField(name, VariantType()) for name in ("before", "after")
    }
    envelope_fields = [image_fields.get(field.name, field) for field in PRUNED_ENVELOPE]
    records = zone.envelopes(
        table.spark, stream=True, schema=StructType(envelope_fields)
    )
    has_after = json_values.is_object("after")
    row_image = when(has_after | lit(after_only), col("after")).otherwise(col("before"))
    records = records.withColumns({_HAS_AFTER.name: has_after, "row": row_image})
    extra_fields = map_filter(
        json_values.fields_at("row"),
        lambda name, value: ~name.isin(*ROW_FIELDS) & json_values.is_present(value),
    )
    records = records.withColumns(
        {"after": json_values.cast_variant(col("row"), ROW), "extra": extra_fields}
    )
    string_values = transform_values("extra", lambda _, value: value.try_cast("string"))
    json_types = transform_values("extra", lambda _, value: _infer_json_type(value))
    extra_cols = (
        _HAS_AFTER.name,
        string_values.alias(EXTRA_FIELDS.name),
        json_types.alias(_DISCOVERED_COLUMN),
    )
    return bronze.bronze_rows(records, *extra_cols, after_only=True, **flattening)


def _infer_json_type(value: Column) -> Column:
    json_type = json_values.json_type(value)
    overflows_bigint = value.try_cast("bigint").isNull() & (json_type == "integer")
    return when(overflows_bigint, "string").otherwise(json_type)


def _discover_fields(df: DataFrame, schema: StructType) -> list[tuple[str, str]]:
    """Return (name, JSON type) pairs for up to ``MAX_LEARNED_COLUMNS`` undeclared fields in a batch.

    Fields that already have a column come first, then the rest, each by descending frequency.
    """
    grouped = df.select(explode(_DISCOVERED_COLUMN).alias("name", "type")).groupBy(
        "name"
    )
    field_stats = grouped.agg(
        collect_set("type").alias("types"), count("*").alias("rows")
    )
    ranked = field_stats.orderBy(
        ~col("name").isin(*get_evolved_columns(schema)), desc("rows"), "name"
    )
    return [
        (row.name, json_type)
        for row in ranked.take(MAX_LEARNED_COLUMNS)
        for json_type in row.types
    ]
