"""Jobs that build the gold report and other sales reports from the replica."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.layers import bronze, silver
from rowtide.plans.results import create_warehouse
from rowtide.reports import history, reconciliation, sales
from rowtide.sources.archive import Archive
from rowtide.streaming.medallion import start_silver


def _get_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.current_rows(Archive(spark, data_dir).envelopes())


def gold_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver table, then materialize each product's total quantity and value from it."""
    warehouse = create_warehouse(spark)
    warehouse.merge_log(Archive(spark, data_dir).envelopes())
    warehouse.gold.refresh()
    return warehouse.gold.read()


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the sales report incrementally from each micro-batch's changes to silver."""
    warehouse = create_warehouse(spark)
    changes = bronze.flatten(Archive(spark, data_dir).envelope_stream())
    start_silver(
        changes, warehouse.silver, then=warehouse.gold.update
    ).awaitTermination()
    return warehouse.gold.read("line_count")


def gold_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily history of each product's totals."""
    return history.compute_daily_product_totals(Archive(spark, data_dir).envelopes())


def gold_restatements(
    spark: SparkSession, data_dir: str, cut_off_day: str = "2024-04-24"
) -> DataFrame:
    """Find product totals reported at a cut-off that late-arriving changes have since altered."""
    return reconciliation.find_restatements(
        Archive(spark, data_dir).envelopes(), cut_off_day
    )


def gold_country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by country and order month, with subtotals and a grand total."""
    return sales.rollup_by_country_month(_get_current_lines(spark, data_dir))


def gold_top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's ten best-selling products by value."""
    return sales.get_top_products_by_country(_get_current_lines(spark, data_dir))


def gold_product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of sales value."""
    return sales.assign_abc_classes(_get_current_lines(spark, data_dir))


def gold_product_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's sales per order day, with rolling 7-day and cumulative quantities."""
    return sales.compute_product_daily_trend(_get_current_lines(spark, data_dir))


def gold_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, order dates and net value, with a value quintile."""
    return sales.compute_customer_value(_get_current_lines(spark, data_dir))
