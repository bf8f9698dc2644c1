"""Comparing two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from rowtide.functions.columns import differing_fields


def side_by_side(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair the rows of two tables that have the same columns and are unique on ``keys``.

    Each key gets its ``old`` and ``new`` row as structs, null where absent, and an ``op``: c if it
    is only new, d if it is only old, u if the rows differ and null if they are equal. For u,
    ``changed_fields`` names the differing columns.
    """
    columns = old.columns
    paired = old.select(*keys, struct(*columns).alias("old")).join(
        new.select(*keys, struct(*columns).alias("new")), list(keys), "full"
    )
    old_row, new_row = col("old"), col("new")
    updated = old_row != new_row
    return paired.withColumns(
        {
            "op": when(old_row.isNull(), "c")
            .when(new_row.isNull(), "d")
            .when(updated, "u"),
            "changed_fields": when(
                updated, differing_fields(old_row, new_row, columns)
            ),
        }
    )
