"""Bronze layer: raw landed records, each flattened to one row and otherwise unmodified."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    input_file_name,
    lit,
    timestamp_millis,
    to_utc_timestamp,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowtide.functions.clock import epoch_ms_to_timestamp
from rowtide.layers.exclusions import Exclusions
from rowtide.operators.tally import MetricExpressions
from rowtide.schemas import (
    BRONZE,
    PRUNED_ENVELOPE,
    ROW_FIELDS,
    TEXT,
    WHOLE,
    build_commented_schema,
)
from rowtide.session import truncate_lineage
from rowtide.sources import landing
from rowtide.sources.landing import LandingZone
from rowtide.storage.table import Table
from rowtide.storage.versions import Batch, Commit, Version

# The declared bronze columns, followed by each record's source log position and landing file path.
STORED = StructType(
    [
        *BRONZE,
        *build_commented_schema(
            source_ts_ms=WHOLE, lsn=WHOLE, source_table=TEXT, path=TEXT
        ),
    ]
)

MAX_SMALL_LOADS = 32

_LOG = logging.getLogger(__name__)
_PROPERTIES = {
    "quality": "bronze",
    "comment": "Every change of an order line as it landed, repeats and faults included",
}
_CLEANED_PROPERTIES = {
    "quality": "silver",
    "comment": "The landed changes that meet all quality rules, repeats included",
}


def bronze_table(spark: SparkSession, path: str, **layout) -> Table:
    """Return the append-only bronze table at ``path``, partitioned by country."""
    return Table(
        spark, path, STORED, partition_by="country", properties=_PROPERTIES, **layout
    )


def cleaned_table(spark: SparkSession, path: str, **layout) -> Table:
    """Return the internal table of bronze rows that pass the data quality checks."""
    properties = _CLEANED_PROPERTIES
    return Table(
        spark, path, STORED, partition_by="country", properties=properties, **layout
    )


def row_field(name: str, after_only: bool = False) -> Column:
    """Select a field from the ``after`` image, falling back to ``before`` if ``after`` is null.

    Deletes have no ``after`` image, so with ``after_only`` they lose their key and never reach
    silver. Selecting per field instead of per struct enables Parquet nested column pruning.
    """
    if after_only:
        return col(f"after.{name}")
    return expr(f"IF(after IS NULL, before.{name}, after.{name}) AS {name}")


def flatten(
    envelopes_df: DataFrame, *extra: Column | str, after_only: bool = False
) -> DataFrame:
    """Flatten CDC envelopes to row fields, ``op``, ``source_ts_ms``, ``lsn`` and any ``extra``."""
    return envelopes_df.select(
        *(row_field(name, after_only) for name in ROW_FIELDS),
        "op",
        col("source.ts_ms").alias("source_ts_ms"),
        col("source.lsn").alias("lsn"),
        *extra,
    )


def cast_keys_to_string(rows: DataFrame) -> DataFrame:
    """Cast ``id`` and ``customerno`` to strings to match the layer schemas."""
    key_cols = [name for name in ("id", "customerno") if name in rows.columns]
    return rows.withColumns({name: col(name).cast("string") for name in key_cols})


def bronze_rows(
    envelopes_df: DataFrame,
    *extra: Column | str,
    after_only: bool = False,
    clock_zone: str = "UTC",
) -> DataFrame:
    """Convert batch or streaming CDC envelopes to bronze rows, preserving ``path`` and ``fault``.

    Set ``clock_zone`` if the source's epoch commit timestamps are in local time instead of UTC.
    """
    passthrough_cols = [
        name for name in ("path", "fault") if name in envelopes_df.columns
    ]
    commit_ts = to_utc_timestamp(timestamp_millis("source.ts_ms"), clock_zone)
    source_table = concat("source.schema", lit("."), "source.table").alias(
        "source_table"
    )
    extra_cols = (
        commit_ts.alias("operation_date"),
        "EventEnqueuedUtcTime",
        source_table,
        *passthrough_cols,
        *extra,
    )
    return cast_keys_to_string(
        flatten(envelopes_df, *extra_cols, after_only=after_only)
    )


def to_bronze_schema(rows: DataFrame, *extra: str) -> DataFrame:
    """Select the 12 bronze columns, converting ``operation_date`` to a UTC ``timestamp_ntz``."""
    utc_df = rows.withColumn(
        "operation_date", epoch_ms_to_timestamp(unix_millis("operation_date"))
    )
    return utc_df.select(*BRONZE.names, *extra)


def load(
    table: Table,
    rows: DataFrame,
    batch: Batch | None = None,
    measures: MetricExpressions | None = None,
) -> Version:
    """Append rows to bronze. Faulty and excluded records are dropped and counted in the commit."""
    drop_conditions = {"excluded": "excluded"}
    if "fault" in rows.columns:
        drop_conditions |= {fault: f"fault <=> '{fault}'" for fault in landing.FAULTS}
    drop_predicate = " OR ".join(drop_conditions.values())
    metric_conditions = {"read": "true", "dropped": drop_predicate, **drop_conditions}
    measures = {
        name: f"count_if({condition})" for name, condition in metric_conditions.items()
    } | dict(measures or {})
    flagged_df = Exclusions(table).marked(rows)
    return table.append(
        flagged_df, batch, measures=measures, keep=f"NOT ({drop_predicate})"
    )


def count_hidden_files(table: Table, landing_zone: LandingZone) -> int:
    """Count landing files skipped as hidden, logging and committing the count if nonzero."""
    hidden_count = (
        0
        if landing_zone.escaped
        else landing_zone.listing(table.spark, only_hidden=True).count()
    )
    if hidden_count:
        _LOG.warning(
            "%d files in %s have hidden names and are not loaded.",
            hidden_count,
            landing_zone.folder,
        )
        table.commit(
            Commit("inspect", table.current(), counts={"hidden_files": hidden_count})
        )
    return hidden_count


def backfill(table: Table, landing_zone: LandingZone, **flatten_options) -> Version:
    """Load an entire landing directory in one commit, skipping files already in bronze.

    Files are identified by their relative path. ``flatten_options`` are passed to ``bronze_rows``.
    """
    new_paths_df = None
    if table.current().parts:
        # Compare paths only, so a rerun does not shuffle or parse previously loaded records.
        loaded_paths_df = table.read().select("path").distinct()
        new_paths_df = truncate_lineage(
            landing_zone.paths(table.spark).join(loaded_paths_df, "path", "left_anti")
        )
    count_hidden_files(table, landing_zone)
    envelopes_df = landing_zone.envelopes(
        table.spark, schema=PRUNED_ENVELOPE, only=new_paths_df
    )
    return load(table, bronze_rows(envelopes_df, **flatten_options))


def partition_counts(rows: DataFrame) -> DataFrame:
    """Return the row count, delete count and operation time range for each country partition."""
    operation_time = epoch_ms_to_timestamp(unix_millis("operation_date"))
    return rows.groupBy("country").agg(
        count("*").alias("row_count"),
        count_if(col("op") == "d").alias("deletes"),
        F.min(operation_time).alias("first_operation"),
        F.max(operation_time).alias("last_operation"),
    )


def compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare file counts, row counts and checksums per country between two table versions."""

    def get_file_stats(rows: DataFrame, side: str) -> DataFrame:
        checksum = F.sum(xxhash64(*rows.columns).cast("decimal(38,0)")).alias(
            "checksum"
        )
        grouped_by_file = rows.withColumn("file", input_file_name()).groupBy(
            "country", "file"
        )
        return grouped_by_file.agg(count("*").alias("rows"), checksum).withColumn(
            "side", lit(side)
        )

    def sum_for_side(name: str, side: str) -> Column:
        return F.sum(when(col("side") == side, col(name)).otherwise(0))

    sides = ("before", "after")
    return (
        get_file_stats(before, "before")
        .union(get_file_stats(after, "after"))
        .groupBy("country")
        .agg(
            *(count_if(col("side") == side).alias(f"files_{side}") for side in sides),
            *(sum_for_side("rows", side).alias(f"rows_{side}") for side in sides),
            (
                sum_for_side("checksum", "before") == sum_for_side("checksum", "after")
            ).alias("rows_unchanged"),
        )
    )
