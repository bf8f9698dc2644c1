"""Running counts for monitoring the CDC stream.

These aggregations use Spark's state store. They set no watermark, because records must be counted
no matter how late they arrive. State is one row per hour or day, regardless of data volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.clock import (
    HOUR_MS,
    floor_to_multiple,
    utc_day,
    epoch_ms_to_timestamp,
)
from rowtide.functions.columns import all_not_null
from rowtide.layers import bronze, quality
from rowtide.schemas import OPERATIONS
from rowtide.session import setting
from rowtide.storage.keyed import KeyedTable
from rowtide.storage.versions import Batch
from rowtide.streaming import runner

# Kept low: each partition writes a state file per batch and only receives partial counts.
_STATE_PARTITIONS = 2


def _start_upserting(
    aggregates: DataFrame,
    target: KeyedTable,
    interval: str | None,
    keep: Column | bool = True,
) -> StreamingQuery:
    """Start a query that upserts the rows of a streaming aggregation updated by each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        if target.table.current().includes(batch):
            # Spark commits aggregation state as the batch is consumed, so consume replayed batches too.
            batch_df.write.format("noop").mode("append").save()
        else:
            target.upsert(batch_df, batch, keep)

    checkpoint = target.table.checkpoint("counts")
    with setting(
        aggregates.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return runner.start(aggregates, checkpoint, upsert_batch, interval, "update")


class HourlyChanges:
    """Counts CDC records by UTC commit hour and operation."""

    def __init__(self, spark: SparkSession, path: str):
        counts_ddl = ", ".join(
            f"{name} bigint" for name in (*OPERATIONS.values(), "other")
        )
        self._hours = KeyedTable(
            spark, path, f"hour_start timestamp_ntz, {counts_ddl}", ["hour_start"]
        )

    def read(self) -> DataFrame:
        """Return the counts for every hour with at least one record."""
        return self._hours.read()

    def start(
        self, envelopes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the counts for the hours affected by each micro-batch."""
        counts = (
            envelopes.filter(all_not_null("source.ts_ms"))
            .groupBy(
                epoch_ms_to_timestamp(floor_to_multiple("source.ts_ms", HOUR_MS)).alias(
                    "hour_start"
                )
            )
            .agg(
                *(
                    count_if(col("op") == op).alias(name)
                    for op, name in OPERATIONS.items()
                ),
                count_if(quality.KNOWN_OP.fails()).alias("other"),
            )
        )
        return _start_upserting(counts, self._hours, interval)


class QualityAlerts:
    """Tracks daily alerts for not-null rules with a high failure rate on CDC after images.

    An alert requires at least ``min_failures`` failures and a daily failure rate above
    ``max_percent``. Late-arriving records can raise an alert, or clear one by lowering the rate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_failures: int = 2,
        max_percent: int = 5,
    ):
        schema = "day date, rule string, checked bigint, failed bigint"
        self._alerts = KeyedTable(spark, path, schema, ["day", "rule"])
        self._min_failures = min_failures
        self._max_percent = max_percent

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read()

    def start(
        self, envelopes: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that raises and clears alerts for the days affected by each micro-batch."""
        rows = bronze.flatten(envelopes, after_only=True)
        upserts = rows.filter(
            col("op").isin("r", "c", "u") & all_not_null("source_ts_ms")
        )
        with_day = upserts.withColumn("day", utc_day("source_ts_ms"))
        results = quality.COMPLETE_ROW_GATE.report(with_day, "day")
        checked = col("checked")
        failed = col("failed")
        should_alert = (failed >= self._min_failures) & (
            100 * failed > self._max_percent * checked
        )
        return _start_upserting(results, self._alerts, interval, keep=should_alert)
