"""Detect order lines that were deleted soon after they were inserted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_and, col, explode, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.clock import DAY_MS, floor_to_multiple, epoch_ms_to_timestamp
from rowtide.layers import silver
from rowtide.operators.joins import salted_join
from rowtide.session import cached
from rowtide.storage.buckets import spans
from rowtide.storage.ledger import Ledger
from rowtide.storage.versions import Batch
from rowtide.streaming import runner

_EVENT_COLUMNS = ("id", "slot", "op", "source_ts_ms")
_PAIR_SCHEMA = (
    "id bigint, inserted_at timestamp_ntz, deleted_at timestamp_ntz, lifetime_ms bigint"
)


class QuickDeletes:
    """Pairs each insert with every delete of the same id that follows within ``within_ms``.

    Either event can arrive arbitrarily late, so no watermark could safely evict the state of a
    stream-stream join. Events are stored in a table instead. They are binned into time slots of
    ``within_ms`` and joined only with events in the same or the adjacent slot. The join is salted
    to spread a hot id's pairs across tasks.
    """

    def __init__(self, spark: SparkSession, root: str, within_ms: int = DAY_MS):
        event_schema = "id bigint, slot bigint, op string, source_ts_ms bigint"
        time_bucket = spans("slot", max(within_ms, DAY_MS))
        self._marks = Ledger(
            spark, f"{root}/marks-{within_ms}", event_schema, bucket_by=time_bucket
        )
        self.table = Ledger(spark, f"{root}/pairs-{within_ms}", _PAIR_SCHEMA)
        self._within_ms = within_ms

    def start(
        self, envelopes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that matches inserts with deletes in CDC records."""
        changes = silver.keyed_changes(envelopes).select("id", "op", "source_ts_ms")
        return runner.start(
            changes, self.table.checkpoint("changes"), self.match, interval
        )

    def read(self) -> DataFrame:
        """Return the insert/delete pairs matched so far."""
        return self.table.read()

    def match(self, changes: DataFrame, batch: Batch) -> None:
        """Append the insert/delete pairs completed by a micro-batch of changes."""
        events = changes.filter(col("op").isin("c", "d"))
        events = events.withColumn(
            "slot", floor_to_multiple("source_ts_ms", self._within_ms)
        ).select(*_EVENT_COLUMNS)
        stored_events = self._marks.matching(
            self._reach(events), ["slot", "id"]
        ).select(*_EVENT_COLUMNS)
        all_events = events.withColumn("new", lit(True)).union(
            stored_events.withColumn("new", lit(False))
        )
        with cached(
            all_events.groupBy(*_EVENT_COLUMNS).agg(bool_and("new").alias("new"))
        ) as deduplicated:
            # Write the events last, so a retry after a failure between the writes still sees them as new.
            self.table.append(self._new_pairs(deduplicated), batch)
            self._marks.append(deduplicated.filter("new"), batch)

    def _reach(self, events: DataFrame) -> DataFrame:
        """Explode each event into its own slot and the adjacent slot that may contain a match."""
        slot_offset = when(col("op") == "c", self._within_ms).otherwise(
            -self._within_ms
        )
        return events.withColumn(
            "slot", explode(array("slot", col("slot") + slot_offset))
        )

    def _new_pairs(self, events: DataFrame) -> DataFrame:
        def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
            return df.select("id", "slot", struct("source_ts_ms", "new").alias(alias))

        inserts = prepare_join_side(events.filter(col("op") == "c"), "inserted")
        deletes = prepare_join_side(
            self._reach(events.filter(col("op") == "d")), "deleted"
        )
        lifetime_ms = col("deleted.source_ts_ms") - col("inserted.source_ts_ms")
        is_new_pair = col("inserted.new") | col("deleted.new")
        return (
            salted_join(inserts, deletes, ["id", "slot"])
            .filter(is_new_pair & lifetime_ms.between(0, self._within_ms))
            .select(
                "id",
                epoch_ms_to_timestamp("inserted.source_ts_ms").alias("inserted_at"),
                epoch_ms_to_timestamp("deleted.source_ts_ms").alias("deleted_at"),
                lifetime_ms.alias("lifetime_ms"),
            )
        )
