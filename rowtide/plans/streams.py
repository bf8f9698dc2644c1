"""Streaming jobs that maintain a derived table until all available changes are processed."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import new_workspace_path
from rowtide.sources.archive import Archive
from rowtide.streaming.deliveries import DistinctChanges, SlidingDemand
from rowtide.streaming.edit_sessions import EditSessions
from rowtide.streaming.monitors import HourlyChanges, QualityAlerts
from rowtide.streaming.order_totals import OrderTotals
from rowtide.streaming.price_history import PriceHistory
from rowtide.streaming.quick_deletes import QuickDeletes


def _run_streaming_job(
    job_class: type, spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(spark, new_workspace_path(spark, "stream"))
    job.start(Archive(spark, data_dir).envelope_stream()).awaitTermination()
    return job.read()


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once change stream into a table with one row per change."""
    return _run_streaming_job(DistinctChanges, spark, data_dir)


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's records by commit hour and operation."""
    return _run_streaming_job(HourlyChanges, spark, data_dir)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each day on which a not-null rule exceeds its failure threshold."""
    return _run_streaming_job(QualityAlerts, spark, data_dir)


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track newly ordered units and value per country over sliding 24-hour windows."""
    return _run_streaming_job(SlidingDemand, spark, data_dir)


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's totals as individual lines are inserted, updated and deleted."""
    return _run_streaming_job(OrderTotals, spark, data_dir)


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each line's SCD Type 2 product and price history, correcting for late changes."""
    return _run_streaming_job(PriceHistory, spark, data_dir)


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each order's inserts and updates."""
    return _run_streaming_job(EditSessions, spark, data_dir)


def stream_quick_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag order lines that were deleted within a day of being inserted."""
    return _run_streaming_job(QuickDeletes, spark, data_dir)
