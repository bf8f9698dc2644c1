"""SCD Type 2 history of each order line's product and price, corrected for late-arriving changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.functions.clock import epoch_ms_to_timestamp
from rowtide.functions.columns import all_not_null
from rowtide.layers import silver
from rowtide.layers.timeline import with_timeline_measures
from rowtide.operators.joins import skew_lookup_join
from rowtide.operators.ordered import lead_measure, hot_keys, lag_measure, running_sum
from rowtide.session import scratch
from rowtide.storage.buckets import KEYS_PER_BUCKET, range_bucket_expr
from rowtide.storage.keyed import KeyedTable
from rowtide.storage.ledger import Ledger
from rowtide.storage.versions import Batch
from rowtide.streaming import runner

# Fields after price only break ties between changes with equal product and price, so they are dropped.
_POINT = StructType(
    [
        field
        for field in silver.CHANGE_SCHEMA
        if field.name not in ("quantity", "customerno", "country")
    ]
)
_PERIOD = "id bigint, period_no bigint, productno bigint, price double, from_ms bigint, to_ms bigint"


def _product_price_struct() -> Column:
    return when(~silver.ORDER.is_delete(), struct("productno", "price"))


def _get_changes_to_replay(changes: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Return each id's changes from its resume point on, seeded with the period open at that point."""
    to_replay = skew_lookup_join(changes, resume_points.drop("running"), "id")
    to_replay = to_replay.filter(col("source_ts_ms") >= col("since_ms")).drop(
        "since_ms"
    )
    open_periods = resume_points.filter(all_not_null("running")).select(
        "id", "closed", "running.*"
    )
    return to_replay.unionByName(open_periods, allowMissingColumns=True)


def _find_period_boundaries(changes: DataFrame, hot_ids: list[int]) -> DataFrame:
    """Return the distinct changes that start or end a period of constant product and price."""
    with_previous = with_timeline_measures(
        changes, hot_ids, earlier=lag_measure(_product_price_struct())
    )
    boundaries = with_previous.filter(
        ~col("earlier").eqNullSafe(_product_price_struct())
    )
    return boundaries.drop("earlier")


def _periods(boundaries: DataFrame, hot_ids: list[int]) -> DataFrame:
    """Build each id's validity periods from its boundaries, numbered after those already ``closed``."""
    is_period_start = _product_price_struct().isNotNull()
    periods = with_timeline_measures(
        boundaries,
        hot_ids,
        opened=running_sum(is_period_start.cast("bigint")),
        to_ms=lead_measure("source_ts_ms"),
    )
    return periods.filter(is_period_start).withColumns(
        {"period_no": col("closed") + col("opened"), "from_ms": col("source_ts_ms")}
    )


class PriceHistory:
    """Maintains validity periods and the change log used to recompute them, both bucketed by id.

    An id's periods are recomputed only from its earliest change in the micro-batch, so the cost of
    a frequently updated row depends only on its new changes. Additional changes never reduce the
    number of periods, so upserting the recomputed periods overwrites all stale ones.
    """

    def __init__(
        self, spark: SparkSession, root: str, bucket_width: int = KEYS_PER_BUCKET
    ):
        id_bucket = range_bucket_expr("id", bucket_width)
        keys = ["id", "period_no"]
        self._changes = Ledger(spark, f"{root}/changes", _POINT, bucket_by=id_bucket)
        self._periods = KeyedTable(
            spark, f"{root}/periods", _PERIOD, keys, bucket_by=id_bucket
        )

    def start(
        self, envelopes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the history from CDC records."""
        changes = silver.valid_changes(envelopes).select(_POINT.names)
        checkpoint = self._periods.table.checkpoint("changes")
        return runner.start(changes, checkpoint, self._merge, interval)

    def read(self) -> DataFrame:
        """Return the periods with UTC timestamp bounds; ``valid_to`` is null for open periods."""
        periods = self._periods.read()
        bounds = {
            "valid_from": epoch_ms_to_timestamp("from_ms"),
            "valid_to": epoch_ms_to_timestamp("to_ms"),
        }
        return periods.withColumns(bounds).drop("from_ms", "to_ms")

    def _merge(self, changes: DataFrame, batch: Batch) -> None:
        if self._periods.table.current().includes(batch):
            return
        self._changes.append(changes, batch)
        with (
            scratch(self._resume_points(changes)) as resume_points,
            scratch(
                _get_changes_to_replay(
                    self._changes.read_near(resume_points), resume_points
                )
            ) as to_replay,
        ):
            hot_ids = hot_keys(to_replay, "id")
            with scratch(_find_period_boundaries(to_replay, hot_ids)) as boundaries:
                self._periods.upsert(
                    _periods(boundaries, hot_ids), batch, near=resume_points
                )

    def _resume_points(self, changes: DataFrame) -> DataFrame:
        """Return each id's earliest new change time, with its closed period count and open period then."""
        earliest_changes = changes.groupBy("id").agg(
            F.min("source_ts_ms").alias("since_ms")
        )
        since_ms = col("since_ms")
        periods = skew_lookup_join(
            self._periods.read_near(changes), earliest_changes, "id"
        )
        prior_periods = periods.filter(col("from_ms") < since_ms)
        is_closed = (col("to_ms") < since_ms).eqNullSafe(True)
        period_start = struct(
            col("from_ms").alias("source_ts_ms"), "productno", "price"
        )
        return (
            prior_periods.unionByName(earliest_changes, allowMissingColumns=True)
            .groupBy("id", "since_ms")
            .agg(
                count_if(is_closed).alias("closed"),
                F.max(when(all_not_null("from_ms") & ~is_closed, period_start)).alias(
                    "running"
                ),
            )
        )
