"""Schema-agnostic replication of any number of source tables from one multiplexed CDC stream."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, VariantType

from rowtide.functions import json_values
from rowtide.functions.columns import all_not_null
from rowtide.operators.changes import ChangeOrder
from rowtide.schemas import ENVELOPE, OPERATIONS, prune_schema
from rowtide.session import cached
from rowtide.sources import topic
from rowtide.storage.buckets import KEYS_PER_BUCKET, MAX_BUCKETS, hash_bucket_expr
from rowtide.storage.replica import Replica
from rowtide.storage.versions import Batch
from rowtide.streaming import runner

_HEADER_SCHEMA = prune_schema(
    ENVELOPE, "op", "source.ts_ms", "source.lsn", *topic.SOURCE_TABLE_FIELDS
)
_RECORD_SCHEMA = StructType([*_HEADER_SCHEMA]).add("after", VariantType())
_CHANGE_ORDER = ChangeOrder(
    ("record_key",), ("source_ts_ms", "lsn"), delete_when="op = 'd'"
)

# The position columns precede the payload so that they act as the tiebreaker.
_CHANGE_SCHEMA = (
    "record_key string, source_ts_ms bigint, lsn bigint, partition_id bigint, log_offset bigint, "
    "topic string, op string, row_json string"
)


class TableReplicas:
    """Maintains one replica per included table, keyed by message key, with rows stored as JSON.

    Single-integer keys are bucketed into ranges of ``bucket_width``. All other keys are hashed
    into ``hash_buckets`` buckets, so size that setting for the largest table with such keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        included_tables: Sequence[str],
        bucket_width: int = KEYS_PER_BUCKET,
        hash_buckets: int = 16,
    ):
        if not included_tables:
            raise ValueError("Name at least one source table to replicate.")
        int_key_expr = """try_cast(regexp_extract(record_key, '^[{]"[^"]*": ?([0-9]+)[}]$') AS bigint)"""
        range_expr = f"pmod({int_key_expr} DIV {bucket_width}, {MAX_BUCKETS})"
        bucket_expr = (
            f"coalesce({range_expr}, {hash_bucket_expr('record_key', hash_buckets)})"
        )
        self._root = root
        self.replicas = {
            table: Replica(
                spark, f"{root}/{table}", _CHANGE_SCHEMA, _CHANGE_ORDER, bucket_expr
            )
            for table in included_tables
        }

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Merge a stream of topic records. On restart, each replica skips already merged batches."""
        changes_df = self._changes(records)
        return runner.start(
            changes_df, f"{self._root}/_checkpoint", self._merge, interval
        )

    def read(self) -> DataFrame:
        """Return the union of all replicas, with a ``source_table`` column."""
        replica_dfs = (
            replica.read().withColumn("source_table", lit(table))
            for table, replica in self.replicas.items()
        )
        return reduce(DataFrame.unionByName, replica_dfs)

    def _changes(self, records: DataFrame) -> DataFrame:
        after = col("record.after")
        changes_df = topic.decoded(
            records.filter(all_not_null("record_key")), _RECORD_SCHEMA
        ).select(
            *topic.POSITION_COLUMNS,
            "record_key",
            topic.source_table().alias("source_table"),
            "record.op",
            col("record.source.ts_ms").alias("source_ts_ms"),
            "record.source.lsn",
            when(json_values.is_present(after), to_json(after)).alias("row_json"),
        )
        is_included = col("source_table").isin(*self.replicas)
        return changes_df.filter(
            is_included & col("op").isin(*OPERATIONS) & all_not_null("source_ts_ms")
        )

    def _merge(self, changes_df: DataFrame, batch: Batch) -> None:
        with cached(changes_df):
            for table, replica in self.replicas.items():
                replica.merge(changes_df.filter(col("source_table") == table), batch)
