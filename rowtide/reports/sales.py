"""Sales reports over order lines, such as rows from the silver table or an export."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    grouping,
    isnan,
    lit,
    max_by,
    row_number,
    struct,
    substring,
    unix_date,
    when,
    zeroifnull,
)

from rowtide.functions.clock import order_day
from rowtide.functions.columns import all_not_null
from rowtide.functions.money import (
    line_value,
    outsized_value,
    round_to_cents,
    total_cents,
)
from rowtide.operators.joins import skew_lookup_join
from rowtide.operators.ordered import running_sum, total, with_global_measures
from rowtide.session import truncate_lineage


def rollup_by_country_month(lines: DataFrame) -> DataFrame:
    """Aggregate sales by country and order month, with country subtotals and a grand total."""
    month = coalesce(substring(order_day().cast("string"), 1, 7), lit("unknown"))
    # Pre-aggregate by order so the rollup expands orders rather than individual lines.
    orders = lines.groupBy("country", month.alias("month"), "transactionno").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum(line_value()).alias("value"),
        F.sum(outsized_value()).alias("outsized"),
    )
    level = lit(["month", "country", "total"])[grouping("country") + grouping("month")]
    rollup = orders.rollup("country", "month").agg(
        level.alias("level"),
        F.sum("line_count").alias("line_count"),
        count_distinct("transactionno").alias("orders"),
        F.sum("quantity").alias("total_quantity_sold"),
        (round_to_cents(F.sum("value")) + F.sum("outsized")).alias("total_sales_value"),
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a grand total.
    keys = ["level", "country", "month"]
    placeholder = lines.sparkSession.range(1).select(lit("total").alias("level"))
    measures = (
        zeroifnull(F.max(name)).alias(name) for name in rollup.drop(*keys).columns
    )
    return (
        rollup.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(keys)
        .agg(*measures)
    )


def get_top_products_by_country(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's top products by sales value, using the name on their latest line."""
    products = lines.groupBy("country", "productno").agg(
        max_by("productname", "id").alias("productname"),
        F.sum("quantity").alias("total_quantity_sold"),
        total_cents().alias("total_sales_value"),
    )
    # Spark applies the rank limit in each task before the shuffle, so large countries cause no skew.
    rank_window = Window.partitionBy("country").orderBy(
        desc("total_sales_value"), "productno"
    )
    ranked = products.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= top_n).select(
        "country", "rank", *products.columns[1:]
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and classify each by the cumulative share ranked above it."""
    cents = col("cents")
    outsized = col("outsized")
    value = col("total_sales_value")
    products = lines.groupBy("productno").agg(
        F.round(F.sum(line_value()), 2).alias("cents"),
        F.sum(outsized_value()).alias("outsized"),
        total_cents().alias("total_sales_value"),
    )
    ranked = with_global_measures(
        products.filter((value > 0) & ~isnan(value)),
        [-value, "productno"],
        rank=running_sum(lit(1)),
        reached=running_sum(cents),
        overall=total(cents),
        outsized_reached=running_sum(outsized),
        outsized_overall=total(outsized),
    )
    running_total, grand_total = (
        col(name) + col(f"outsized_{name}") for name in ("reached", "overall")
    )

    def is_preceding_share_below(percent: int) -> Column:
        exact_diff = 100 * (col("reached") - cents) - percent * col("overall")
        outsized_diff = 100 * (col("outsized_reached") - outsized) - percent * col(
            "outsized_overall"
        )
        return exact_diff + outsized_diff < 0

    abc_class = when(is_preceding_share_below(a_percent), "A").when(
        is_preceding_share_below(b_percent), "B"
    )
    return ranked.select(
        "productno",
        value,
        "rank",
        (running_total / grand_total).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_product_daily_trend(lines: DataFrame) -> DataFrame:
    """Compute sales per product and order day, with 7-day rolling and cumulative quantities."""
    daily_sales = (
        lines.withColumn("day", order_day())
        .filter(all_not_null("day"))
        .groupBy("productno", "day")
        .agg(F.sum("quantity").alias("quantity"), total_cents().alias("sales_value"))
    )
    # With one row per product and day, window partition size is bounded by the number of days.
    day_window = Window.partitionBy("productno").orderBy(unix_date("day"))
    return daily_sales.withColumns(
        {
            "quantity_7d": F.sum("quantity").over(day_window.rangeBetween(-6, 0)),
            "quantity_to_date": F.sum("quantity").over(day_window),
        }
    )


def compute_customer_value(lines: DataFrame) -> DataFrame:
    """Compute each customer's order count, net value, first and last order day, and value quintile."""
    customers = truncate_lineage(
        lines.filter(all_not_null("customerno"))
        .groupBy(col("customerno").cast("string").alias("customerno"))
        .agg(
            count_distinct("transactionno").alias("orders"),
            total_cents().alias("net_value"),
            F.min(order_day()).alias("first_order"),
            F.max(order_day()).alias("last_order"),
        )
    )
    value_counts = with_global_measures(
        customers.groupBy("net_value").count(),
        ["net_value"],
        reached=running_sum("count"),
        everyone=total("count"),
    )
    quintile = expr("CAST(1 + (5 * (reached - count)) DIV everyone AS int)")
    quintiles = value_counts.select("net_value", quintile.alias("value_quintile"))
    return skew_lookup_join(customers, quintiles, "net_value").select(
        *customers.columns, "value_quintile"
    )


def match_returns_to_purchases(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product on or before that day.

    This as-of join keeps one purchase per day and forward-fills the latest one, which avoids
    joining each return to every earlier purchase.
    """
    join_keys = ["customerno", "productno", "day"]
    quantity = col("quantity")
    dated_lines = lines.withColumn("day", order_day())
    daily_activity = (
        dated_lines.filter(all_not_null(*join_keys) & (quantity != 0))
        .groupBy(join_keys)
        .agg(
            F.max(when(quantity > 0, col("id"))).alias("id"),
            max_by(quantity, when(quantity > 0, col("id"))).alias("bought"),
            bool_or(quantity < 0).alias("has_return"),
        )
    )
    day_window = Window.partitionBy("customerno", "productno").orderBy("day")
    purchase = F.max(when(all_not_null("id"), struct("day", "id", "bought"))).over(
        day_window
    )
    latest_purchases = (
        daily_activity.withColumn("purchase", purchase)
        .filter("has_return")
        .select(*join_keys, "purchase")
    )
    return skew_lookup_join(
        dated_lines.filter(quantity < 0), latest_purchases, join_keys, "left"
    ).select(
        col("id").alias("return_id"),
        "customerno",
        "productno",
        (-quantity).alias("returned_quantity"),
        col("purchase.id").alias("purchase_id"),
        col("purchase.bought").alias("purchased_quantity"),
        datediff("day", "purchase.day").alias("days_between"),
    )
