"""Returns matching and market basket analysis jobs on the exported order lines."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.reports import baskets, sales
from rowtide.sources.archive import Archive


def returns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line to the same customer's latest purchase of that product."""
    return sales.match_returns_to_purchases(Archive(spark, data_dir).export())


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least three orders."""
    return baskets.compute_pair_affinity(Archive(spark, data_dir).export())


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by frequent co-purchases."""
    return baskets.find_affinity_groups(Archive(spark, data_dir).export())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products ordered together."""
    return baskets.find_frequent_itemsets(Archive(spark, data_dir).export())
