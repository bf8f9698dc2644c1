"""Per-order edit sessionization. Late-arriving edits can extend or merge sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.clock import MINUTE_MS, floor_to_multiple, epoch_ms_to_timestamp
from rowtide.functions.columns import all_not_null
from rowtide.layers import bronze
from rowtide.operators.joins import skew_lookup_join
from rowtide.session import scratch
from rowtide.storage.buckets import KEYS_PER_BUCKET, range_bucket_expr
from rowtide.storage.keyed import KeyedTable
from rowtide.storage.ledger import Ledger
from rowtide.storage.versions import Batch
from rowtide.streaming import runner

SESSION_GAP_MS = 30 * MINUTE_MS

_ORDER_KEY = "transactionno"
_EDIT_COLUMNS = (_ORDER_KEY, "id", "source_ts_ms", "lsn")
_SESSION_SCHEMA = (
    "transactionno bigint, first_ms bigint, last_ms bigint, edits bigint, lines bigint"
)


def extract_edits(envelopes: DataFrame) -> DataFrame:
    """Return the inserts and updates with a non-null order key, line id and source timestamp."""
    rows = bronze.flatten(envelopes.filter(col("op").isin("c", "u")), after_only=True)
    return rows.filter(all_not_null(_ORDER_KEY, "id", "source_ts_ms")).select(
        *_EDIT_COLUMNS
    )


def sessionize_edits(edits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Group deduplicated edits into sessions separated by more than ``gap_ms`` of inactivity.

    Edits are binned into time slots of ``gap_ms``. All of an order's edits in one slot belong to
    the same session, so only the slots need sorting, regardless of how many edits they contain.
    """
    slotted_edits = edits.withColumn("slot", floor_to_multiple("source_ts_ms", gap_ms))
    slot_bounds = slotted_edits.groupBy(_ORDER_KEY, "slot").agg(
        F.min("source_ts_ms").alias("opens"), F.max("source_ts_ms").alias("closes")
    )
    order_window = Window.partitionBy(_ORDER_KEY).orderBy("slot")
    idle_ms = col("opens") - lag("closes").over(order_window)
    starts = slot_bounds.withColumn(
        "starts", when(idle_ms.isNull() | (idle_ms > gap_ms), col("opens"))
    )
    slot_sessions = starts.select(
        _ORDER_KEY, "slot", F.max("starts").over(order_window).alias("first_ms")
    )
    return (
        skew_lookup_join(slotted_edits, slot_sessions, [_ORDER_KEY, "slot"])
        .groupBy(_ORDER_KEY, "first_ms")
        .agg(
            F.max("source_ts_ms").alias("last_ms"),
            count("*").alias("edits"),
            count_distinct("id").alias("lines"),
        )
    )


class EditSessions:
    """Maintains a sessions table and the edit log used to recompute it.

    Both tables are bucketed by order key. A micro-batch reads only the buckets of its orders and
    recomputes each order's sessions from the earliest one it can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_ms: int = SESSION_GAP_MS,
        bucket_width: int = KEYS_PER_BUCKET,
    ):
        edit_schema = ", ".join(f"{name} bigint" for name in _EDIT_COLUMNS)
        keys = [_ORDER_KEY, "first_ms"]
        order_bucket = range_bucket_expr(_ORDER_KEY, bucket_width)
        self._edits = Ledger(
            spark, f"{root}/edits", edit_schema, bucket_by=order_bucket
        )
        self._sessions = KeyedTable(
            spark, f"{root}/sessions", _SESSION_SCHEMA, keys, bucket_by=order_bucket
        )
        self._gap_ms = gap_ms

    def start(
        self, envelopes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the sessions from CDC records."""
        checkpoint = self._sessions.table.checkpoint("edits")
        return runner.start(extract_edits(envelopes), checkpoint, self._merge, interval)

    def read(self) -> DataFrame:
        """Return the sessions with their first and last edit times as UTC timestamps."""
        return self._sessions.read().select(
            _ORDER_KEY,
            epoch_ms_to_timestamp("first_ms").alias("first_edit"),
            epoch_ms_to_timestamp("last_ms").alias("last_edit"),
            "edits",
            "lines",
        )

    def _merge(self, edits: DataFrame, batch: Batch) -> None:
        if self._sessions.table.current().includes(batch):
            return
        self._edits.append(edits, batch)
        with scratch(self._reopened(edits)) as reopened:
            replay_starts = reopened.groupBy(_ORDER_KEY).agg(
                F.min("first_ms").alias("since_ms")
            )
            to_replay = skew_lookup_join(
                self._edits.read_near(reopened), replay_starts, _ORDER_KEY
            )
            to_replay = to_replay.filter(col("source_ts_ms") >= col("since_ms")).select(
                *_EDIT_COLUMNS
            )
            sessions = sessionize_edits(to_replay.distinct(), self._gap_ms)
            self._sessions.exchange(reopened, sessions, batch)

    def _reopened(self, edits: DataFrame) -> DataFrame:
        """Return each order's earliest new edit time and the starts of the sessions to recompute."""
        earliest_edits = edits.groupBy(_ORDER_KEY).agg(
            F.min("source_ts_ms").alias("since_ms")
        )
        is_open = col("last_ms") >= col("since_ms") - self._gap_ms
        sessions = skew_lookup_join(
            self._sessions.read_near(edits), earliest_edits, _ORDER_KEY
        ).filter(is_open)
        return sessions.select(_ORDER_KEY, "first_ms").union(earliest_edits)
