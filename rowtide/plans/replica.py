"""Jobs that build silver and other views of the replica."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowtide.functions.clock import DAY_MS, epoch_ms, epoch_ms_to_timestamp
from rowtide.layers import bronze, silver
from rowtide.operators.changes import apply_changes, apply_partial_changes
from rowtide.plans.results import create_warehouse, materialize_table
from rowtide.reports import history
from rowtide.sources.archive import Archive
from rowtide.streaming.medallion import start_silver


def silver_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the source table's current state from the full change log in one batch."""
    changes = silver.valid_changes(Archive(spark, data_dir).envelopes())
    current_df = apply_changes(
        changes, silver.ORDER, except_columns=silver.ORDER.sequence_by
    )
    return silver.to_silver_schema(current_df)


def silver_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep silver in sync with the source by merging each micro-batch of the change stream."""
    replica = create_warehouse(spark).silver
    changes = bronze.flatten(Archive(spark, data_dir).envelope_stream())
    start_silver(changes, replica).awaitTermination()
    return silver.to_silver_schema(replica.read())


def silver_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from after images only, so ordinary deletes are never applied."""
    warehouse = create_warehouse(spark)
    warehouse.merge_log(Archive(spark, data_dir).envelopes(), after_only=True)
    return silver.to_silver_schema(warehouse.silver.read())


def silver_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replica that forward-fills null fields per order line instead of dropping changes."""
    changes = silver.keyed_changes(Archive(spark, data_dir).envelopes())
    return silver.to_silver_schema(
        apply_partial_changes(changes, silver.ORDER), "carried_fields"
    )


def silver_snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the connector's snapshot, merge the change log, and classify how each row changed."""
    envelopes = Archive(spark, data_dir).envelopes()
    is_snapshot = col("op").eqNullSafe("r")
    warehouse = create_warehouse(spark)
    warehouse.merge_log(envelopes.filter(is_snapshot))
    snapshot_df = warehouse.silver.read()
    warehouse.merge_log(envelopes.filter(~is_snapshot))
    return history.classify_row_changes(snapshot_df, warehouse.silver.read())


def silver_late_backfill(
    spark: SparkSession,
    data_dir: str,
    live_from: str = "2024-03-01",
    backfill_until: str = "2024-04-01",
) -> DataFrame:
    """Backfill historical changes into a silver table with newer data and flag the added rows."""
    envelopes = Archive(spark, data_dir).envelopes()
    commit_ms = col("source.ts_ms")
    warehouse = create_warehouse(spark)
    warehouse.merge_log(envelopes.filter(commit_ms >= epoch_ms(live_from)))
    existing_ids = warehouse.silver.read().select("id", lit(False).alias("backfilled"))
    warehouse.merge_log(envelopes.filter(commit_ms < epoch_ms(backfill_until)))
    flagged_df = (
        warehouse.silver.read()
        .join(existing_ids, "id", "left")
        .fillna({"backfilled": True})
    )
    return silver.to_silver_schema(flagged_df, "backfilled")


def silver_tombstone_purge(
    spark: SparkSession, data_dir: str, retention_days: int = 30
) -> DataFrame:
    """Purge silver tombstones past the retention period and report whether each was purged."""
    warehouse = create_warehouse(spark)
    warehouse.merge_log(Archive(spark, data_dir).envelopes())
    tombstones = warehouse.silver.tombstones()
    warehouse.silver.purge_tombstones(retention_days * DAY_MS)
    retained_ids = warehouse.silver.tombstones().select(
        "id", lit(False).alias("purged")
    )
    return tombstones.join(retained_ids, "id", "left").select(
        col("id").cast("string"),
        epoch_ms_to_timestamp("source_ts_ms").alias("deleted_at"),
        col("purged").isNull().alias("purged"),
    )


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest change per id, with deletes as tombstones, for rebuilding replicas."""
    compacted_df = history.compacted_log(Archive(spark, data_dir).envelopes())
    return materialize_table(compacted_df, "compacted_log", sort_by="id")


def silver_soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replica where soft-deleted rows are flagged and retain their last known values."""
    return history.with_soft_deletes(Archive(spark, data_dir).envelopes())


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write SCD Type 2 history: every version of each order line with its validity interval."""
    return materialize_table(
        history.build_scd2_history(Archive(spark, data_dir).envelopes()), "history"
    )


def silver_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2024-03-15 12:00"
) -> DataFrame:
    """Reconstruct the source table's state as of a UTC timestamp."""
    return history.get_replica_as_of(
        Archive(spark, data_dir).envelopes(), epoch_ms(as_of)
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver's net changes, partitioned by load day, for downstream consumers."""
    change_feed = history.build_daily_change_feed(Archive(spark, data_dir).envelopes())
    return materialize_table(change_feed, "change_feed", partition_by="load_day")


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level changes per order line, with the change time and the old and new values."""
    return history.get_field_changes(Archive(spark, data_dir).envelopes())
