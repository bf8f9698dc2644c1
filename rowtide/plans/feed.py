"""Jobs that audit the consistency and delivery of the change feed."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.reports import consistency, delivery
from rowtide.sources.archive import Archive


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes with the same id and commit timestamp, which cannot be ordered by time alone."""
    return consistency.find_sequence_conflicts(Archive(spark, data_dir).envelopes())


def lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid sequences of inserts, updates and deletes, which indicate lost changes."""
    return consistency.find_lifecycle_anomalies(Archive(spark, data_dir).envelopes())


def before_image_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missed updates, where a change's before image differs from the last delivered row."""
    return consistency.find_before_image_gaps(Archive(spark, data_dir).envelopes())


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace primary key changes, mapping each historical id of an order line to its latest id."""
    return consistency.build_key_lineage(Archive(spark, data_dir).envelopes())


def capture_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily percentiles of the lag to the connector, topic and landing directory."""
    return delivery.compute_lag_percentiles(Archive(spark, data_dir).envelopes())


def replication_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly backlog of committed changes that had not yet reached the topic."""
    return delivery.backlog(Archive(spark, data_dir).envelopes())


def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and lateness of out-of-order changes, to size tombstone retention."""
    return delivery.summarize_out_of_order_changes(Archive(spark, data_dir).envelopes())


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes that were delivered more than once."""
    return delivery.find_redeliveries(Archive(spark, data_dir).envelopes())


def source_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group changes by source transaction and report each one's size and arrival time span."""
    return delivery.summarize_transactions(Archive(spark, data_dir).envelopes())
