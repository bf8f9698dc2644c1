"""Detect anomalies in the hourly volume of the change feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    hour,
    least,
    lit,
    median,
    sequence,
    sqrt,
    timestamp_add,
    weekday,
    when,
)

from rowtide.functions.clock import (
    DAY_MS,
    HOUR_MS,
    floor_to_multiple,
    parse_iso_ms,
    epoch_ms_to_timestamp,
)
from rowtide.functions.columns import all_not_null
from rowtide.operators.ordered import lead_measure, with_window_measures
from rowtide.session import truncate_lineage

_WEEK_HOURS = 7 * 24
_OP_COUNT_COLUMNS = {"c": "inserts", "u": "updates", "d": "deletes"}
_SPIKE_LABELS = {
    "deletes": "mass_delete",
    "updates": "bulk_edit",
    "inserts": "bulk_load",
}
# Scales the median absolute deviation (MAD) to estimate a normal distribution's standard deviation.
_MAD_TO_STDDEV = 1.4826


def hourly_volume(envelopes: DataFrame) -> DataFrame:
    """Count the inserts, updates and deletes enqueued per hour, including empty hours.

    ``held_back`` counts changes that arrived more than an hour after their commit.
    ``silent_since`` identifies the gap (run of consecutive empty hours) an empty hour belongs to.
    A gap has at most one row per hour of the week; ``hours`` is how many hours each row represents.
    """
    enqueued_ms = parse_iso_ms("EventEnqueuedUtcTime")
    active_hours = (
        envelopes.filter(col("op").isin(*_OP_COUNT_COLUMNS))
        .groupBy(floor_to_multiple(enqueued_ms, HOUR_MS).alias("busy_ms"))
        .agg(
            *(
                count_if(col("op") == op).alias(name)
                for op, name in _OP_COUNT_COLUMNS.items()
            ),
            count_if(enqueued_ms - col("source.ts_ms") > HOUR_MS).alias("held_back"),
        )
        .filter(all_not_null("busy_ms"))
    )
    start_ms = col("busy_ms")
    intervals = with_window_measures(
        truncate_lineage(active_hours),
        [],
        [start_ms],
        floor_to_multiple(start_ms, DAY_MS),
        next_ms=lead_measure(start_ms),
    )
    gap_hours = expr(f"coalesce((next_ms - busy_ms) DIV {HOUR_MS} - 1, 0)")
    hour_offsets = explode(sequence(lit(0), least(gap_hours, lit(_WEEK_HOURS))))
    hours = intervals.withColumn("step", hour_offsets).withColumn(
        "hour_ms", start_ms + col("step") * HOUR_MS
    )
    is_gap = col("step") > 0
    week_count = floor((gap_hours - col("step")) / _WEEK_HOURS) + 1
    return hours.select(
        epoch_ms_to_timestamp("hour_ms").alias("hour_start"),
        *(
            when(is_gap, 0).otherwise(col(name)).alias(name)
            for name in active_hours.columns[1:]
        ),
        when(is_gap, start_ms).alias("silent_since"),
        when(is_gap, week_count).otherwise(1).alias("hours"),
    )


def _anscombe_transform(count: Column | str) -> Column:
    """Apply the Anscombe transform, which stabilizes the variance of Poisson counts at about 1."""
    return 2 * sqrt(col(count) + 3 / 8)


def flag_anomalous_hours(hourly_counts: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compute the expected volume, ``score`` and ``anomaly`` label for each active hour and gap.

    The baseline is the median for the same hour of day, with weekdays and weekends kept separate.
    The score is a robust z-score against it. A spike is labelled by its operation, or as
    ``catch_up`` if most of its changes arrived late. A gap of any length becomes one row, is scored
    by its total expected volume, and is labelled ``outage`` if the score reaches ``threshold``.
    """
    count_columns = list(_SPIKE_LABELS)
    seasonal_keys = {"hour": hour("hour_start"), "weekend": weekday("hour_start") > 4}
    bucketed = hourly_counts.withColumns(seasonal_keys)
    # There is one row per hour, so window size is bounded by the time range covered.
    seasonal_window = Window.partitionBy(*seasonal_keys)
    with_baseline = bucketed.withColumns(
        {f"usual_{name}": median(name).over(seasonal_window) for name in count_columns}
    )
    residuals = {
        name: _anscombe_transform(name) - _anscombe_transform(f"usual_{name}")
        for name in count_columns
    }
    scores = {
        f"{name}_score": residual
        / greatest(
            lit(1.0), _MAD_TO_STDDEV * median(F.abs(residual)).over(seasonal_window)
        )
        for name, residual in residuals.items()
    }
    scored = with_baseline.withColumns(
        {
            **scores,
            "records": sum(map(col, count_columns)),
            "expected_records": sum(col(f"usual_{name}") for name in count_columns),
        }
    )

    is_gap = all_not_null("silent_since")
    hour_count = col("hours")
    periods = scored.groupBy("silent_since", when(~is_gap, col("hour_start"))).agg(
        F.min("hour_start").alias("hour_start"),
        timestamp_add("HOUR", F.sum(hour_count), F.min("hour_start")).alias(
            "period_end"
        ),
        F.sum(hour_count * col("expected_records")).alias("expected_records"),
        *(
            F.max(name).alias(name)
            for name in (*count_columns, *scores, "records", "held_back")
        ),
    )
    spike_score = greatest(*scores)
    score = when(is_gap, sqrt("expected_records")).otherwise(spike_score)
    anomaly = when(col("score") < threshold, None).when(is_gap, "outage")
    anomaly = anomaly.when(2 * col("held_back") > col("records"), "catch_up")
    for name, label in _SPIKE_LABELS.items():
        anomaly = anomaly.when(col(f"{name}_score") == spike_score, label)
    output_columns = (
        "hour_start",
        "period_end",
        *_OP_COUNT_COLUMNS.values(),
        "records",
        "expected_records",
        "score",
    )
    return periods.withColumn("score", score).select(
        *output_columns, anomaly.alias("anomaly")
    )
