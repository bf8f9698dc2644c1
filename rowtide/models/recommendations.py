"""Product recommendations from association rules, with a popularity fallback.

A rule's confidence estimates how often orders containing one product also contain another. A
product's score for a customer is the mean confidence of the rules from the customer's purchases to
that product, plus a weighted popularity term. Products with no matching rule rank by popularity
alone, so the exact top N can be found without scoring the full catalog for every customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    stack,
)

from rowtide.functions.clock import order_day
from rowtide.functions.columns import all_not_null
from rowtide.operators.joins import skew_lookup_join
from rowtide.operators.ordered import running_sum, total, with_global_measures
from rowtide.reports.baskets import get_basket_items, count_product_pairs
from rowtide.session import truncate_lineage

MIN_CONFIDENCE = 0.05

# Smoothing pseudo-counts that shrink estimates for rarely purchased products and new customers.
_PRODUCT_PRIOR_ORDERS = 10
_CUSTOMER_PRIOR_PURCHASES = 3
_POPULARITY_WEIGHT = 0.5


def filter_purchases(order_lines: DataFrame) -> DataFrame:
    """Add ``day`` and keep lines with a positive quantity and non-null customer, product and day."""
    purchases = order_lines.filter(col("quantity") > 0).withColumn("day", order_day())
    return purchases.filter(all_not_null("customerno", "productno", "day"))


def association_rules(
    purchases: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``productno`` -> ``consequent`` rules with their smoothed ``confidence``."""
    both_directions = stack(
        lit(2),
        "product_a",
        "product_b",
        "baskets_a",
        "product_b",
        "product_a",
        "baskets_b",
    )
    pairs = count_product_pairs(get_basket_items(purchases))
    rules = pairs.select(
        "together", both_directions.alias("productno", "consequent", "orders")
    )
    confidence = col("together") / (col("orders") + _PRODUCT_PRIOR_ORDERS)
    rules = rules.select("productno", "consequent", confidence.alias("confidence"))
    return rules.filter(col("confidence") >= min_confidence)


def recommend(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products each customer has not yet purchased, ranked by score."""
    purchase_days = count_distinct("day").alias("days")
    purchased = truncate_lineage(
        purchases.groupBy("customerno", "productno").agg(purchase_days)
    )
    customers = purchased.groupBy("customerno").agg(
        count("*").alias("products"), F.sum("days").alias("purchases")
    )
    popularity = truncate_lineage(_rank_by_popularity(purchased))

    related = skew_lookup_join(
        purchased, truncate_lineage(association_rules(purchases)), "productno"
    ).select(
        "customerno",
        col("consequent").alias("productno"),
        (col("days") * col("confidence")).alias("evidence"),
    )
    # Over-fetch popular products so that enough remain after excluding those already purchased.
    popularity_ranks = explode(sequence(lit(1), col("products") + top_n))
    popular = skew_lookup_join(
        customers.select("customerno", popularity_ranks.alias("place")),
        popularity,
        "place",
    )
    candidates = (
        related.union(popular.select("customerno", "productno", lit(0.0)))
        .groupBy("customerno", "productno")
        .agg(F.sum("evidence").alias("evidence"))
        .join(purchased, ["customerno", "productno"], "left_anti")
    )

    affinity = col("evidence") / (col("purchases") + _CUSTOMER_PRIOR_PURCHASES)
    score = F.round(affinity + _POPULARITY_WEIGHT * col("share"), 12)
    scored = skew_lookup_join(
        skew_lookup_join(candidates, popularity, "productno"), customers, "customerno"
    )
    rank_window = Window.partitionBy("customerno").orderBy(desc("score"), "productno")
    ranked = scored.withColumn("score", score).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.filter(col("rank") <= top_n).select(
        "customerno", "rank", "productno", "score"
    )


def _rank_by_popularity(purchased: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) by distinct buyer count and ``share`` of the total."""
    buyer_count = col("count")
    ranked = with_global_measures(
        purchased.groupBy("productno").count(),
        [-buyer_count, "productno"],
        place=running_sum(lit(1)),
        everyone=total(buyer_count),
    )
    return ranked.select(
        "productno", "place", (buyer_count / col("everyone")).alias("share")
    )
