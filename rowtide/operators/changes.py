"""Apply a CDC log by key with last-write-wins semantics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct, when

from rowtide.functions.columns import all_not_null, concat_matching_names

DELETED = "_deleted"

_PLACE = "_place"


@dataclass(frozen=True)
class ChangeOrder:
    """The key columns and sort order of a table's changes.

    Changes to a key are sorted by ``sequence_by`` ascending. Ties are broken by sorting deletes
    last, then by the remaining columns from left to right, nulls first. This is a total order, so
    results never depend on partitioning, batching or arrival order.

    ``delete_when`` is a SQL predicate; if it evaluates to null, the change is an upsert.
    """

    keys: tuple[str, ...]
    sequence_by: tuple[str, ...]
    delete_when: str = "false"

    @property
    def is_delete_sql(self) -> str:
        """The SQL expression for ``is_delete``."""
        return f"(({self.delete_when}) IS TRUE)"

    def is_delete(self) -> Column:
        """Return a boolean column that is true for deletes."""
        return expr(self.is_delete_sql)

    def tie_breakers(self, columns: Sequence[str]) -> list[str]:
        """Return the columns that are neither key nor sequence columns."""
        return [name for name in columns if name not in (*self.keys, *self.sequence_by)]

    def sort_columns(self, columns: Sequence[str]) -> list[Column | str]:
        """Return the per-key sort columns: sequence, ``_deleted`` flag, then tie-breakers."""
        return [
            *self.sequence_by,
            self.is_delete().alias(DELETED),
            *self.tie_breakers(columns),
        ]

    def ranked(self, columns: Sequence[str]) -> Column:
        """Pack the non-key columns into a struct that sorts in change order."""
        return struct(*self.sort_columns(columns))

    def unpacked(self, sort_struct: Column, columns: Sequence[str]) -> list[Column]:
        """Restore ``columns`` from the key columns and a struct built by ``ranked``."""
        return [
            col(name) if name in self.keys else sort_struct[name].alias(name)
            for name in columns
        ]


def latest_changes(changes: DataFrame, order: ChangeOrder) -> DataFrame:
    """Return the latest change for each key, including deletes.

    Spark limits each task to one row per key before the shuffle (a partial ``WindowGroupLimit``
    in the plan), so even a hot key shuffles only one row per task.
    """
    newest_first = [desc(column) for column in order.sort_columns(changes.columns)]
    row_number = F.row_number().over(
        Window.partitionBy(*order.keys).orderBy(*newest_first)
    )
    return changes.withColumn(_PLACE, row_number).filter(col(_PLACE) == 1).drop(_PLACE)


def apply_changes(
    changes: DataFrame, order: ChangeOrder, except_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the current table state: the latest change for each key, excluding deleted keys."""
    return (
        latest_changes(changes, order).filter(~order.is_delete()).drop(*except_columns)
    )


def apply_partial_changes(changes: DataFrame, order: ChangeOrder) -> DataFrame:
    """Like ``apply_changes``, but for partial updates, where null means a column is unchanged.

    Each column takes its latest non-null value since the key's last delete. Sequence ties resolve
    to the greater value. ``carried_fields`` lists the columns that were forward-filled from before
    the key's latest change.
    """
    value_columns = order.tie_breakers(changes.columns)
    sequence = struct(*order.sequence_by)

    def latest_non_null(name: str) -> Column:
        sequenced_value = struct(sequence.alias("place"), col(name).alias("value"))
        return F.max(
            when(~order.is_delete() & all_not_null(name), sequenced_value)
        ).alias(name)

    def is_after_last_delete(seq: Column) -> Column:
        return seq.isNotNull() & (col(DELETED).isNull() | (seq > col(DELETED)))

    aggregated = changes.groupBy(*order.keys).agg(
        F.max(sequence).alias(_PLACE),
        F.max(when(order.is_delete(), sequence)).alias(DELETED),
        *map(latest_non_null, value_columns),
    )
    column_sequences = {name: col(name)["place"] for name in value_columns}
    forward_filled = {
        name: is_after_last_delete(seq) & (seq < col(_PLACE))
        for name, seq in column_sequences.items()
    }
    return aggregated.filter(is_after_last_delete(col(_PLACE))).select(
        *order.keys,
        *(
            when(is_after_last_delete(seq), col(name)["value"]).alias(name)
            for name, seq in column_sequences.items()
        ),
        concat_matching_names(forward_filled).alias("carried_fields"),
    )


def get_latest_and_latest_matching(
    changes: DataFrame, order: ChangeOrder, condition: Column
) -> DataFrame:
    """Return each key's latest change and its latest change matching ``condition``.

    The results, ``last`` and ``last_where``, are structs built by ``ChangeOrder.ranked``.
    """
    sort_struct = order.ranked(changes.columns)
    return changes.groupBy(*order.keys).agg(
        F.max(sort_struct).alias("last"),
        F.max(when(condition, sort_struct)).alias("last_where"),
    )
