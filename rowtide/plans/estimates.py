"""Jobs that compute approximate aggregates using sketches."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans.results import materialize_table
from rowtide.reports import sketches
from rowtide.sources.archive import Archive


def approx_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches of changed ids and estimate distinct counts for longer periods."""
    daily_sketches = sketches.build_daily_id_sketches(
        Archive(spark, data_dir).envelopes()
    )
    return sketches.estimate_changed_rows(
        materialize_table(daily_sketches, "daily_sketches")
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers and orders per product."""
    return sketches.estimate_product_reach(Archive(spark, data_dir).export())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit-to-landing lag percentiles, per topic partition and overall."""
    return sketches.estimate_lag_quantiles(Archive(spark, data_dir).envelopes())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent ids, orders, products, customers and countries in the change feed."""
    return sketches.hot_keys(Archive(spark, data_dir).envelopes())
