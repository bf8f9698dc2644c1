"""Deduplication of an at-least-once change stream into exactly-once tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.clock import DAY_MS, epoch_ms_to_timestamp
from rowtide.functions.money import (
    VALUE_TYPE,
    line_value,
    outsized_value,
    round_to_cents,
)
from rowtide.layers import bronze, quality, silver
from rowtide.session import cached
from rowtide.storage.buckets import spans
from rowtide.storage.ledger import Ledger
from rowtide.storage.table import Table
from rowtide.storage.versions import Batch
from rowtide.streaming import runner


class DistinctChanges:
    """A table that stores each change exactly once, however late it is redelivered.

    The table doubles as the deduplication state, which avoids a growing copy in a state store. A
    redelivery has the same commit time as its original, so a batch reads only the time buckets
    (each ``bucket_ms`` wide) that it falls in.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_ms: int = DAY_MS):
        self.table = Ledger(
            spark,
            path,
            silver.CHANGE_SCHEMA,
            bucket_by=spans("source_ts_ms", bucket_ms),
        )

    def start(
        self, envelopes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that appends the changes not already in the table."""

        def append_batch(changes_df: DataFrame, batch: Batch) -> None:
            self.table.append(self.unseen(changes_df), batch)

        changes_df = silver.keyed_changes(envelopes_df)
        return runner.start(
            changes_df, self.table.checkpoint("changes"), append_batch, interval
        )

    def read(self) -> DataFrame:
        """Return the deduplicated changes."""
        return self.table.read()

    def unseen(self, changes_df: DataFrame) -> DataFrame:
        """Deduplicate the changes and drop those already in the table."""
        return self.table.unseen(
            changes_df, silver.CHANGE_SCHEMA.names, near=("source_ts_ms", "id")
        )


class SlidingDemand:
    """Count, quantity and value of new order lines per country and sliding commit-time window."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        self._inserts = DistinctChanges(spark, f"{root}/inserts")
        self._windows = Table(
            spark,
            f"{root}/windows",
            "window_start timestamp_ntz, country string, line_count bigint, quantity bigint, "
            f"sales_value {VALUE_TYPE.simpleString()}, outsized_value double",
        )
        self._length = length
        self._slide = slide

    def start(
        self, envelopes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that adds each valid insert to its windows exactly once."""
        flattened_df = bronze.flatten(
            envelopes_df.filter(col("op") == "c"), after_only=True
        )
        inserts_df = quality.AFTER_ONLY_CHANGE_GATE.keep(flattened_df)
        return runner.start(
            inserts_df, self._windows.checkpoint("inserts"), self.add, interval
        )

    def read(self) -> DataFrame:
        """Return the window totals, with the sales value rounded to cents."""
        sales_value = round_to_cents("sales_value") + col("outsized_value")
        return (
            self._windows.read()
            .withColumn("sales_value", sales_value)
            .drop("outsized_value")
        )

    def add(self, inserts_df: DataFrame, batch: Batch) -> None:
        """Aggregate a batch into the totals, which stay small at one row per window and country."""
        with cached(self._inserts.unseen(inserts_df)) as new_inserts_df:
            window = F.window(
                epoch_ms_to_timestamp("source_ts_ms"), self._length, self._slide
            )
            increments_df = new_inserts_df.select(
                window["start"].alias("window_start"),
                "country",
                lit(1).alias("line_count"),
                "quantity",
                line_value().alias("sales_value"),
                outsized_value().alias("outsized_value"),
            )
            sum_exprs = (F.sum(name).alias(name) for name in increments_df.columns[2:])
            grouped = increments_df.unionByName(self._windows.read()).groupBy(
                "window_start", "country"
            )
            # Record the inserts last, so a retry after a failure between the writes sees them as new.
            self._windows.replace(grouped.agg(*sum_exprs), batch)
            self._inserts.table.append(new_inserts_df, batch)
