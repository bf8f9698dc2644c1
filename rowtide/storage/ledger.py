"""An append-only table of the records that a stream has already processed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, first, lit

from rowtide.operators.joins import skew_lookup_join
from rowtide.storage.table import Table
from rowtide.storage.versions import Batch, Version

MAX_SMALL_PARTS = 16
SMALL_PART_BYTES = 64 << 20

_NEW = "_new"


class Ledger(Table):
    """Persistent state for streams whose records can arrive arbitrarily late.

    A state store would have to keep such a stream's full history on the executors. A ledger stores
    it in Parquet, bucketed by time or key, and each batch reads only the buckets that it falls in.
    """

    def append(
        self, rows: DataFrame, batch: Batch | None = None, **commit_options
    ) -> Version:
        """Append rows, then compact any bucket that has accumulated enough small parts."""
        super().append(rows, batch, **commit_options)
        return self.compact(SMALL_PART_BYTES, MAX_SMALL_PARTS)

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows matching ``rows`` on ``keys``, which must determine the bucket."""
        return skew_lookup_join(
            self.read_near(rows), rows.select(*keys).distinct(), keys, "left_semi"
        )

    def unseen(
        self, rows: DataFrame, dedup_keys: Sequence[str], near: Sequence[str]
    ) -> DataFrame:
        """Deduplicate ``rows`` on ``dedup_keys`` (null-safe) and drop those already stored.

        ``near`` is a non-null subset of ``dedup_keys``, used as join keys to look up stored rows.
        """
        existing_df = self.matching(rows, near).select(
            *dedup_keys, lit(False).alias(_NEW)
        )
        combined_df = rows.withColumn(_NEW, lit(True)).unionByName(
            existing_df, allowMissingColumns=True
        )
        payload_aggs = (
            first(name).alias(name) for name in rows.columns if name not in dedup_keys
        )
        deduplicated_df = combined_df.groupBy(*dedup_keys).agg(
            bool_and(_NEW).alias(_NEW), *payload_aggs
        )
        return deduplicated_df.filter(_NEW).select(rows.columns)
