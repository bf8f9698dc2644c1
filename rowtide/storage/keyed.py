"""A derived table whose rows are upserted and deleted by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowtide.operators.changes import ChangeOrder
from rowtide.storage.replica import MERGED_IN_COLUMN, Replica
from rowtide.storage.versions import Batch, Commit, Version

_KEEP_COLUMN = "_kept"


class KeyedTable(Replica):
    """A replica with last-write-wins semantics: changes are ordered only by their batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], **layout
    ):
        order = ChangeOrder(
            tuple(keys),
            (MERGED_IN_COLUMN, _KEEP_COLUMN),
            delete_when=f"NOT {_KEEP_COLUMN}",
        )
        super().__init__(
            spark, path, f"{schema}, {_KEEP_COLUMN} boolean", order, **layout
        )

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        keep: Column | bool = True,
        near: DataFrame | None = None,
    ) -> Version:
        """Upsert one row per key, deleting keys for which ``keep`` is false on every row.

        To avoid evaluating an expensive ``df`` twice, set ``near`` to a cheaper DataFrame that
        covers the same buckets.
        """
        base = self.table.current()
        if base.includes(batch):
            return base
        affected_parts = self.table.parts_near(df if near is None else near, base)
        flagged_df = df.withColumn(_KEEP_COLUMN, lit(keep))
        return self._rewrite(Commit("merge", base, affected_parts, batch), flagged_df)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, batch: Batch | None = None
    ) -> Version:
        """Delete the keys in ``old_df`` and upsert ``new_df``, which must fall in those buckets."""
        deletes_df = old_df.select(*self.order.keys, lit(False).alias(_KEEP_COLUMN))
        changes_df = new_df.withColumn(_KEEP_COLUMN, lit(True)).unionByName(
            deletes_df, allowMissingColumns=True
        )
        return self.upsert(changes_df, batch, col(_KEEP_COLUMN), near=old_df)

    def _visible(self, state_df: DataFrame) -> DataFrame:
        return super()._visible(state_df).drop(_KEEP_COLUMN)

    def _reduce(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key and drop tombstones, since writes never arrive out of order."""
        return super()._reduce(df).filter(_KEEP_COLUMN)
