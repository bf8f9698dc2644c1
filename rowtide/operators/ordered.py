"""Lag, lead and running totals for keys that are too large for a single task.

A standard window sorts all rows of a key in one task. This module splits each key's rows into
contiguous slices of the sort order. One window runs within each slice and a second runs over one
summary row per slice. Each row then combines its within-slice and cross-slice results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lag,
    lit,
    log2,
    max_by,
    min_by,
    signum,
    spark_partition_id,
    struct,
    zeroifnull,
)

from rowtide.functions.columns import as_column, all_not_null
from rowtide.session import truncate_lineage

HOT_KEY_ROWS = 10_000

_HOT_KEYS_PER_PARTITION = 4
_SLICES_PER_DOUBLING = 256
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and then merged."""

    value: Column
    # Computes the contribution of other rows in a window; applied to rows, then to slice summaries.
    scan: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice's values into a summary, given their sort keys.
    summarize: Callable[[Column, Column], Column]
    # Merges the current row's value with the within-slice and cross-slice results.
    combine: Callable[[Column, Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _offset_measure(
    value: Column | str, offset: int, summarize: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return WindowMeasure(
        struct(as_column(value).alias("value")),
        lambda column, window: lag(column, offset).over(window),
        summarize,
        lambda current, in_slice, cross_slice: coalesce(in_slice, cross_slice)["value"],
    )


def lag_measure(value: Column | str) -> WindowMeasure:
    """Build a measure for the value in the key's previous row."""
    return _offset_measure(value, 1, max_by)


def lead_measure(value: Column | str) -> WindowMeasure:
    """Build a measure for the value in the key's next row."""
    return _offset_measure(value, -1, min_by)


def running_sum(value: Column | str) -> WindowMeasure:
    """Build a measure for the per-key running sum of a non-null value, including the current row."""
    return WindowMeasure(
        as_column(value),
        lambda column, window: F.sum(column).over(_preceding_rows_frame(window)),
        lambda column, sort_key: F.sum(column),
        lambda current, in_slice, cross_slice: current
        + zeroifnull(in_slice)
        + zeroifnull(cross_slice),
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Build a measure for the per-key running maximum, including the current row."""
    return WindowMeasure(
        as_column(value),
        lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        lambda column, sort_key: F.max(column),
        greatest,
    )


def total(value: Column | str) -> WindowMeasure:
    """Build a measure for the sum of a value over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        as_column(value),
        lambda column, window: F.sum(column).over(window.rowsBetween(*unbounded_frame)),
        lambda column, sort_key: F.sum(column),
        lambda current, in_slice, cross_slice: coalesce(cross_slice, in_slice),
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in ascending ``order``.

    Keys must be non-null and ``order`` must have no ties. ``slice_by`` must be non-null and
    non-decreasing in that order. ``rows`` is read twice, so materialize it first if it is expensive.
    """
    slice_keys = [*keys, _SLICE_COLUMN]
    # The join implies this filter on one side. Applying it to both lets Spark reuse the shuffle.
    sliced = rows.withColumn(_SLICE_COLUMN, slice_by).filter(all_not_null(*slice_keys))
    within_slice = Window.partitionBy(*slice_keys).orderBy(*order)
    across_slices = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)

    summary_exprs = []
    cross_slice_exprs = []
    result_exprs = []
    for name, measure in measures.items():
        cross_slice_col = f"_carried_{name}"
        summary_exprs.append(
            measure.summarize(measure.value, struct(*order)).alias(cross_slice_col)
        )
        cross_slice_exprs.append(
            measure.scan(col(cross_slice_col), across_slices).alias(cross_slice_col)
        )
        in_slice = measure.scan(measure.value, within_slice)
        result_exprs.append(
            measure.combine(measure.value, in_slice, col(cross_slice_col)).alias(name)
        )

    slice_summaries = (
        sliced.groupBy(*slice_keys)
        .agg(*summary_exprs)
        .select(*slice_keys, *cross_slice_exprs)
    )
    return sliced.join(slice_summaries, slice_keys).select(*rows.columns, *result_exprs)


def with_global_measures(
    rows: DataFrame, order: Sequence[Column | str], **measures: WindowMeasure
) -> DataFrame:
    """Apply ``with_window_measures`` over all rows. Slices stay balanced despite repeated values."""
    result = with_window_measures(
        assign_range_partitions(rows, order), [], order, col("range"), **measures
    )
    return result.drop("range")


def assign_range_partitions(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order`` and materialize the rows with their partition ID in ``range``."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = rows.repartitionByRange(num_partitions, *order)
    return truncate_lineage(partitioned.withColumn("range", spark_partition_id()))


def hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the values of a non-null key that have too many rows for a single task.

    The result is capped at a few keys per shuffle partition, since any other key is small relative
    to an average partition.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_counts = (
        rows.groupBy(key).count().filter(col("count") > min_rows).orderBy(desc("count"))
    )
    return [
        row[key]
        for row in hot_key_counts.take(_HOT_KEYS_PER_PARTITION * num_partitions)
    ]


def with_skew_aware_measures(
    rows: DataFrame,
    key: str,
    hot_key_values: Sequence,
    deduplicate: Callable[[DataFrame], DataFrame],
    order: Sequence[Column | str],
    slice_by: Column,
    **measures: WindowMeasure,
) -> DataFrame:
    """Like ``with_window_measures``, but slice only hot keys. Use when most keys have few rows.

    ``deduplicate`` first removes ties in ``order`` by aggregating groups within a key. For regular
    keys it reuses the window's shuffle; for hot keys it aggregates before the shuffle.
    """
    is_hot = col(key).isin(*hot_key_values)
    window = Window.partitionBy(key).orderBy(*order)
    result_exprs = {
        name: measure.combine(
            measure.value, measure.scan(measure.value, window), lit(None)
        )
        for name, measure in measures.items()
    }
    regular_result = deduplicate(rows.filter(~is_hot).repartition(key)).withColumns(
        result_exprs
    )
    if not hot_key_values:
        return regular_result
    hot_result = with_window_measures(
        deduplicate(rows.filter(is_hot)), [key], order, slice_by, **measures
    )
    return regular_result.unionByName(hot_result)


def log_scale_bucket(value: Column | str) -> Column:
    """Bucket numbers of unknown range on a log scale, with a relative bucket width of about 0.3%."""
    value = as_column(value).cast("double")
    return floor(signum(value) * log2(1 + F.abs(value)) * _SLICES_PER_DOUBLING)
