"""Data quality reporting and quarantine jobs."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.layers import bronze, silver
from rowtide.layers.quality import VALID_CHANGE_GATE
from rowtide.plans.results import materialize_table
from rowtide.reports import quality
from rowtide.sources.archive import Archive


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checked and failed record counts for each of the eight not-null rules."""
    return quality.compute_rule_metrics(Archive(spark, data_dir).envelopes())


def expectation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows that fail the quality gate, with the names of all failed rules."""
    rejected_df = VALID_CHANGE_GATE.quarantine(
        bronze.bronze_rows(Archive(spark, data_dir).envelopes())
    )
    return bronze.to_bronze_schema(
        materialize_table(rejected_df.hint("rebalance"), "quarantine"), "failed_rules"
    )


def layer_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ingested record counts: rejected, repeated, superseded, deleted or current."""
    return quality.reconcile_row_counts(Archive(spark, data_dir).envelopes())


def silver_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that are stale or missing in silver because their latest change was rejected."""
    return quality.find_stale_rows(Archive(spark, data_dir).envelopes())


def lost_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the sales report is overstated if deletes are not propagated to silver."""
    return quality.compute_lost_delete_impact(Archive(spark, data_dir).envelopes())


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each silver column to surface invalid values that not-null rules do not catch."""
    return quality.profile_columns(
        silver.current_rows(Archive(spark, data_dir).envelopes())
    )


def silver_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to each product's most common price, and the impact on gold."""
    return quality.find_price_outliers(
        silver.current_rows(Archive(spark, data_dir).envelopes())
    )
