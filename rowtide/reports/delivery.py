"""Delivery reports: lag, backlog, out-of-order changes, redeliveries and partial transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    nullifzero,
    stack,
    when,
)

from rowtide.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_to_multiple,
    parse_iso_ms,
    utc_day,
    epoch_ms_to_timestamp,
)
from rowtide.functions.columns import all_not_null
from rowtide.layers import silver
from rowtide.layers.timeline import find_hot_ids
from rowtide.operators import ordered
from rowtide.schemas import OPERATIONS
from rowtide.session import truncate_lineage

PERCENTILES = (50, 95, 99)


def _get_change_arrivals(envelopes: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return keyed changes with their enqueue time as ``arrived_ms``, null if unparsable."""
    arrived_ms = parse_iso_ms("EventEnqueuedUtcTime").alias("arrived_ms")
    return silver.keyed_changes(envelopes, arrived_ms, *extra_columns)


def compute_lag_percentiles(
    envelopes: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact lag percentiles per stage and commit day.

    Lags are pre-aggregated into a histogram before the shuffle and ranked in buckets, so no single
    task holds all of a day's lags.
    """
    timestamps = envelopes.filter(all_not_null("source.ts_ms")).select(
        col("source.ts_ms").alias("committed"),
        col("ts_ms").alias("captured"),
        parse_iso_ms("EventEnqueuedUtcTime").alias("enqueued"),
        parse_iso_ms("EventProcessedUtcTime").alias("processed"),
    )
    lags = timestamps.select(
        utc_day("committed").alias("day"),
        (col("captured") - col("committed")).alias("capture"),
        (col("enqueued") - col("captured")).alias("queue"),
        (col("processed") - col("enqueued")).alias("landing"),
    ).unpivot("day", None, "stage", "lag_ms")
    histogram = (
        lags.filter(all_not_null("lag_ms")).groupBy("day", "stage", "lag_ms").count()
    )
    ranked = ordered.with_window_measures(
        truncate_lineage(histogram),
        ["day", "stage"],
        ["lag_ms"],
        ordered.log_scale_bucket("lag_ms"),
        reached=ordered.running_sum("count"),
        records=ordered.total("count"),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * col("reached") >= percent * col("records")
        return F.min(when(reaches_percentile, col("lag_ms"))).alias(f"p{percent}_ms")

    return ranked.groupBy("day", "stage", "records").agg(
        *map(percentile, percentiles), F.max("lag_ms").alias("max_ms")
    )


def backlog(envelopes: DataFrame) -> DataFrame:
    """Count distinct changes committed and delivered per hour, with the end-of-hour backlog."""
    changes = (
        _get_change_arrivals(envelopes)
        .filter(all_not_null("arrived_ms"))
        .groupBy(silver.CHANGE_SCHEMA.names)
        .agg(greatest(F.min("arrived_ms"), "source_ts_ms").alias("delivered_ms"))
    )
    events = stack(lit(2), "source_ts_ms", lit(True), "delivered_ms", lit(False))
    hourly_counts = (
        changes.select(events.alias("at_ms", "is_commit"))
        .groupBy(floor_to_multiple("at_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            count_if(col("is_commit")).alias("committed"),
            count_if(~col("is_commit")).alias("delivered"),
        )
    )
    in_flight = ordered.running_sum(col("committed") - col("delivered"))
    day = floor_to_multiple("hour_ms", DAY_MS)
    hourly_counts = ordered.with_window_measures(
        truncate_lineage(hourly_counts), [], ["hour_ms"], day, backlog=in_flight
    )
    hour_start = epoch_ms_to_timestamp("hour_ms").alias("hour_start")
    return hourly_counts.select(hour_start, "committed", "delivered", "backlog")


def summarize_out_of_order_changes(envelopes: DataFrame) -> DataFrame:
    """Count changes that arrived after a newer one for their id, with max lag, per arrival day."""
    changes = _get_change_arrivals(envelopes).filter(all_not_null("arrived_ms"))
    commit_ms = col("source_ts_ms")

    def aggregate_deliveries(df: DataFrame) -> DataFrame:
        return df.groupBy("id", "arrived_ms", "source_ts_ms").agg(
            count("*").alias("copies"),
            bool_or(silver.ORDER.is_delete()).alias("deletes"),
        )

    # Break arrival-time ties by commit time, so tied changes are in order relative to each other.
    timeline = ordered.with_skew_aware_measures(
        changes.select("id", "arrived_ms", "source_ts_ms", "op"),
        "id",
        find_hot_ids(envelopes),
        aggregate_deliveries,
        ["arrived_ms", "source_ts_ms"],
        floor_to_multiple("arrived_ms", MINUTE_MS),
        newest=ordered.running_max(commit_ms),
        newest_delete=ordered.running_max(when(col("deletes"), commit_ms)),
    )

    def count_older_than(timestamp_column: str) -> Column:
        return F.sum(
            when(col(timestamp_column) > commit_ms, col("copies")).otherwise(0)
        )

    return timeline.groupBy(utc_day("arrived_ms").alias("day")).agg(
        F.sum("copies").alias("deliveries"),
        count_older_than("newest").alias("overtaken"),
        count_older_than("newest_delete").alias("behind_delete"),
        nullifzero(F.max(col("newest") - commit_ms)).alias("max_behind_ms"),
    )


def find_redeliveries(envelopes: DataFrame) -> DataFrame:
    """Find changes delivered more than once, with delivery count and first and last arrival."""
    changes = (
        _get_change_arrivals(envelopes)
        .groupBy(silver.CHANGE_SCHEMA.names)
        .agg(
            count("*").alias("deliveries"),
            epoch_ms_to_timestamp(F.min("arrived_ms")).alias("first_arrival"),
            epoch_ms_to_timestamp(F.max("arrived_ms")).alias("last_arrival"),
        )
    )
    return changes.filter(col("deliveries") > 1).select(
        "id", "op", "source_ts_ms", "lsn", "deliveries", "first_arrival", "last_arrival"
    )


def summarize_transactions(envelopes: DataFrame) -> DataFrame:
    """Summarize each source transaction: distinct changes per op and arrival time spread."""
    changes = (
        _get_change_arrivals(envelopes, col("source.txId").alias("tx_id"))
        .filter(all_not_null("tx_id"))
        .groupBy("tx_id", *silver.CHANGE_SCHEMA.names)
        .agg(F.min("arrived_ms").alias("arrived_ms"))
    )
    return changes.groupBy("tx_id").agg(
        *(count_if(col("op") == op).alias(name) for op, name in OPERATIONS.items()),
        count_distinct("id").alias("ids"),
        epoch_ms_to_timestamp(F.max("source_ts_ms")).alias("committed_at"),
        (F.max("arrived_ms") - F.min("arrived_ms")).alias("spread_ms"),
    )
