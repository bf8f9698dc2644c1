"""Window measures over each order line's changes in commit order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from rowtide.functions.clock import MINUTE_MS, floor_to_multiple
from rowtide.layers import bronze
from rowtide.layers.silver import ORDER
from rowtide.operators.ordered import WindowMeasure, hot_keys, with_skew_aware_measures


def find_hot_ids(envelopes: DataFrame) -> list[int]:
    """Return the skewed ids with too many records for one task, reading only the id columns."""
    return hot_keys(envelopes.select(bronze.row_field("id")).dropna(), "id")


def commit_minute() -> Column:
    """Return the commit time floored to the minute, used to sub-partition hot ids.

    The source serializes writes to a row, so one minute of its changes fits in a task.
    """
    return floor_to_multiple("source_ts_ms", MINUTE_MS)


def with_timeline_measures(
    changes: DataFrame, hot_ids: Sequence[int], **measures: WindowMeasure
) -> DataFrame:
    """Deduplicate changes and add window measures per id, in the order silver applies changes."""
    sort_cols = ORDER.sort_columns(changes.columns)
    return with_skew_aware_measures(
        changes,
        "id",
        hot_ids,
        lambda df: df.distinct(),
        sort_cols,
        commit_minute(),
        **measures
    )
