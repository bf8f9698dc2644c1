"""Silver: the replica of the source's order-line table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rowtide.functions.columns import all_not_null
from rowtide.layers import bronze, quality
from rowtide.operators.changes import ChangeOrder, apply_changes
from rowtide.operators.diff import diff_tables
from rowtide.operators.expectations import QualityGate
from rowtide.schemas import (
    ROW,
    SILVER,
    TEXT,
    VALUE_FIELDS,
    WHOLE,
    build_commented_schema,
)
from rowtide.storage.buckets import KEYS_PER_BUCKET, range_bucket_expr
from rowtide.storage.replica import Replica
from rowtide.storage.versions import Batch, Version

ORDER = ChangeOrder(
    keys=("id",), sequence_by=("source_ts_ms", "lsn"), delete_when="op = 'd'"
)

# Schema used to sequence changes. Keys are numeric so that sorting and ranges use numeric order.
CHANGE_SCHEMA = build_commented_schema(
    **{field.name: field.dataType for field in ROW},
    op=TEXT,
    source_ts_ms=WHOLE,
    lsn=WHOLE,
)

PROPERTIES = {
    "quality": "silver",
    "comment": "The source's order lines as they stand now, one row per id",
}


def silver_replica(
    spark: SparkSession, path: str, bucket_width: int = KEYS_PER_BUCKET, **layout
) -> Replica:
    """Return the silver table at ``path``, range-bucketed by id and then partitioned by country.

    Files are written with the declared types so the catalog can register them in place.
    """
    layout |= {"partition_by": "country", "sort_by": "id", "properties": PROPERTIES}
    declared_types = {"id": TEXT, "customerno": TEXT}
    return Replica(
        spark,
        path,
        CHANGE_SCHEMA,
        ORDER,
        range_bucket_expr("id", bucket_width),
        declared_types,
        **layout,
    )


def keyed_changes(envelopes: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten the envelopes and keep records with a known op, a commit time and an id."""
    return quality.KEYED_CHANGE_GATE.keep(bronze.flatten(envelopes, *extra_cols))


def valid_changes(envelopes: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten the envelopes and keep records that pass the quality gate."""
    return quality.VALID_CHANGE_GATE.keep(bronze.flatten(envelopes, *extra_cols))


def current_rows(envelopes: DataFrame) -> DataFrame:
    """Compute the current table state from a full change log, without writing it."""
    return apply_changes(valid_changes(envelopes), ORDER)


def to_silver_schema(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Cast keys to strings and select silver's ten analyst-facing columns plus ``extra_cols``."""
    return bronze.cast_keys_to_string(df).select(*SILVER.names, *extra_cols)


def merge(
    replica: Replica,
    changes: DataFrame,
    batch: Batch | None = None,
    gate: QualityGate = quality.VALID_CHANGE_GATE,
    truncated_table: str | None = None,
) -> Version:
    """Merge flattened or bronze rows that pass ``gate``, counting rejected rows in the commit.

    If ``truncated_table`` is set, its truncate events in the bronze rows discard all earlier changes.
    """
    truncate_condition = "false"
    if truncated_table:
        truncate_condition = f"op = 't' AND source_ts_ms IS NOT NULL AND source_table = {truncated_table!r}"
    return replica.merge(changes, batch, gate, truncate_condition)


def seed(replica: Replica, export: DataFrame, exported_ms: int) -> Version:
    """Merge a full export of everything committed before ``exported_ms`` as snapshot reads."""
    return merge(
        replica,
        _sequence_at_export_time(export.withColumn("op", lit("r")), exported_ms),
    )


def resync(replica: Replica, export: DataFrame, exported_ms: int) -> Version:
    """Reconcile the replica with a full export, preserving changes committed after the export.

    Only rows that differ are written: as snapshot reads, or as deletes if missing from the export.
    """
    diff = diff_tables(replica.read().select(ROW.names), export, ["id"]).filter(
        all_not_null("op")
    )
    corrections = diff.select(
        "id",
        *(f"new.{name}" for name in VALUE_FIELDS),
        when(col("new").isNull(), "d").otherwise("r").alias("op"),
    )
    return merge(replica, _sequence_at_export_time(corrections, exported_ms))


def _sequence_at_export_time(changes: DataFrame, exported_ms: int) -> DataFrame:
    """Stamp changes with the last millisecond covered by the export and the maximum LSN.

    They then supersede every change included in the export and are superseded by any later one.
    """
    return changes.withColumns(
        {"source_ts_ms": lit(exported_ms - 1), "lsn": lit(2**63 - 1)}
    )
