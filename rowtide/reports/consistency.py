"""Change log consistency audits: sequence conflicts, invalid transitions, gaps and key changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from rowtide.functions.clock import epoch_ms_to_timestamp
from rowtide.functions.columns import any_of, differing_fields, all_not_null
from rowtide.layers import silver
from rowtide.layers.silver import ORDER
from rowtide.layers.timeline import with_timeline_measures, commit_minute, find_hot_ids
from rowtide.operators.changes import DELETED
from rowtide.operators.components import connected_components
from rowtide.operators.joins import skew_lookup_join
from rowtide.operators.ordered import lag_measure, running_max, with_skew_aware_measures
from rowtide.schemas import ROW_FIELDS, VALUE_FIELDS
from rowtide.session import truncate_lineage


def find_sequence_conflicts(envelopes: DataFrame) -> DataFrame:
    """Find distinct changes that share an id and commit time, and whether LSN breaks the tie."""
    by_lsn = (
        silver.keyed_changes(envelopes)
        .distinct()
        .groupBy("id", "source_ts_ms", "lsn")
        .agg(
            count("*").alias("changes"), bool_or(ORDER.is_delete()).alias("has_delete")
        )
    )
    by_commit_time = by_lsn.groupBy("id", "source_ts_ms").agg(
        F.sum("changes").alias("changes"),
        bool_or("has_delete").alias("has_delete"),
        bool_and(all_not_null("lsn") & (col("changes") == 1)).alias("settled_by_lsn"),
    )
    return by_commit_time.filter(col("changes") > 1)


def find_lifecycle_anomalies(envelopes: DataFrame) -> DataFrame:
    """Count inserts of existing rows, and updates and deletes of missing rows, per id."""
    changes = silver.keyed_changes(envelopes)
    timeline = with_timeline_measures(
        changes, find_hot_ids(envelopes), live=lag_measure(~ORDER.is_delete())
    )
    op = col("op")
    row_exists = col("live").eqNullSafe(True)
    anomaly = (
        when((op == "c") & row_exists, "insert_over_row")
        .when((op == "u") & ~row_exists, "update_without_row")
        .when((op == "d") & ~row_exists, "delete_without_row")
    )
    return (
        timeline.withColumn("anomaly", anomaly)
        .filter(all_not_null("anomaly"))
        .groupBy("id", "anomaly")
        .agg(
            count("*").alias("occurrences"),
            epoch_ms_to_timestamp(F.min("source_ts_ms")).alias("first_at"),
        )
    )


def find_before_image_gaps(envelopes: DataFrame) -> DataFrame:
    """Find changes whose before image differs from the feed's previous row for the same id.

    Each record expands into up to two events: a before-image check and the change itself. Checks
    sort first within a log position, so the running max at each check is the preceding change.
    """
    before = col("before")
    has_before_image = col("op").isin("u", "d") & any_of(
        before[n].isNotNull() for n in VALUE_FIELDS
    )
    change = ORDER.ranked(silver.CHANGE_SCHEMA.names)
    stacked = stack(
        lit(2), when(has_before_image, before), lit(None), lit(None), change
    )
    events = silver.keyed_changes(envelopes, "before").select(
        "id", *ORDER.sequence_by, stacked.alias("before", "change")
    )
    timeline = with_skew_aware_measures(
        events.filter(all_not_null("before") | all_not_null("change")),
        "id",
        find_hot_ids(envelopes),
        lambda df: df.distinct(),
        [*ORDER.sequence_by, "change", "before"],
        commit_minute(),
        last=running_max("change"),
    )
    previous_row = struct(*ORDER.unpacked(col("last"), ROW_FIELDS))
    gaps = timeline.filter(~col("last")[DELETED] & (before != previous_row))
    fields = differing_fields(before, previous_row, ROW_FIELDS).alias("fields")
    return gaps.select("id", *ORDER.sequence_by, fields).distinct()


def find_key_changes(envelopes: DataFrame) -> DataFrame:
    """Find log positions where exactly one ``old_id`` was deleted and one ``new_id`` inserted."""
    old_id = when(col("op") == "d", col("before.id"))
    new_id = when(col("op") == "c", col("after.id"))
    positions = (
        envelopes.filter(
            col("op").isin("c", "d") & all_not_null("source.txId", "source.lsn")
        )
        .groupBy(col("source.lsn").alias("lsn"), col("source.txId").alias("tx_id"))
        .agg(
            when(F.min(old_id) == F.max(old_id), F.min(old_id)).alias("old_id"),
            when(F.min(new_id) == F.max(new_id), F.min(new_id)).alias("new_id"),
        )
    )
    return positions.filter(col("old_id") != col("new_id"))


def build_key_lineage(envelopes: DataFrame) -> DataFrame:
    """Map each id involved in a key change to its lineage's minimum id, size and latest id."""
    key_changes = truncate_lineage(find_key_changes(envelopes))
    components = connected_components(key_changes, "old_id", "new_id").toDF(
        "id", "lineage_id"
    )
    latest_inserts = key_changes.groupBy(col("new_id").alias("id")).agg(
        F.max(struct("lsn", "tx_id")).alias("arrival")
    )
    lineages = (
        components.join(latest_inserts, "id", "left")
        .groupBy("lineage_id")
        .agg(
            count("*").alias("lineage_size"), max_by("id", "arrival").alias("latest_id")
        )
    )
    return skew_lookup_join(components, lineages, "lineage_id").select(
        "id", *lineages.columns
    )
