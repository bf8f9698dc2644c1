"""Per-order totals, maintained incrementally as order lines are inserted, updated and deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.money import total_cents
from rowtide.layers import bronze, silver
from rowtide.operators.joins import skew_lookup_join
from rowtide.session import scratch
from rowtide.storage.buckets import KEYS_PER_BUCKET, range_bucket_expr
from rowtide.storage.keyed import KeyedTable
from rowtide.storage.replica import Replica
from rowtide.storage.versions import Batch
from rowtide.streaming.medallion import start_silver

_TOTALS_SCHEMA = "transactionno bigint, line_count bigint, products bigint, order_value double, max_price double"
_LINE_SCHEMA = (
    "transactionno bigint, id bigint, productno bigint, price double, quantity bigint"
)
_ORDER_KEY = "transactionno"
# Writer name under which each totals commit records the last processed version of the lines table.
_LINES = "lines"


def order_totals(lines: DataFrame) -> DataFrame:
    """Compute each order's line count, distinct product count, total value and maximum price."""
    return lines.groupBy(_ORDER_KEY).agg(
        count("*").alias("line_count"),
        count_distinct("productno").alias("products"),
        total_cents().alias("order_value"),
        F.max("price").alias("max_price"),
    )


class OrderTotals:
    """Maintains order totals, a replica of the order lines, and a copy of them bucketed by order.

    A maximum or distinct count cannot be updated by subtraction, so the orders affected by a
    micro-batch are re-aggregated from their current lines. All other orders are left unchanged.
    """

    def __init__(
        self, spark: SparkSession, root: str, bucket_width: int = KEYS_PER_BUCKET
    ):
        id_bucket, order_bucket = (
            range_bucket_expr(key, bucket_width) for key in ("id", _ORDER_KEY)
        )
        self._lines = Replica(
            spark, f"{root}/lines", silver.CHANGE_SCHEMA, silver.ORDER, id_bucket
        )
        keys = [_ORDER_KEY, "id"]
        self._orders = KeyedTable(
            spark, f"{root}/orders", _LINE_SCHEMA, keys, bucket_by=order_bucket
        )
        self._totals = KeyedTable(
            spark,
            f"{root}/totals",
            _TOTALS_SCHEMA,
            [_ORDER_KEY],
            bucket_by=order_bucket,
        )

    def start(
        self, envelopes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the totals from CDC records."""
        self._lines.table.readers.note("totals", 0)
        return start_silver(
            bronze.flatten(envelopes), self._lines, interval, then=self._update
        )

    def read(self) -> DataFrame:
        """Return the totals for every order with at least one line."""
        return self._totals.read()

    def _update(self) -> None:
        """Recompute totals for orders whose lines changed, and delete orders with no lines left."""
        lines_version = self._lines.table.current()
        totals_version = self._totals.table.current()
        batch = Batch(_LINES, lines_version.number)
        if totals_version.includes(batch):
            return
        change_feed = self._lines.changes_between(
            totals_version.progress.get(_LINES, 0), lines_version
        )
        with scratch(
            change_feed.select(*self._orders.read().columns, "sign")
        ) as changes:
            self._orders.upsert(changes, batch, keep=col("sign") > 0)
            affected_orders = changes.select(_ORDER_KEY).distinct()
            lines = skew_lookup_join(
                self._orders.read_near(changes),
                affected_orders,
                _ORDER_KEY,
                "left_semi",
            )
            self._totals.exchange(changes, order_totals(lines), batch)
        self._lines.table.readers.note("totals", lines_version.number)
