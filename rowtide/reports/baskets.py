"""Market basket analysis. A basket is the set of products purchased in one order."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    size,
    sort_array,
    try_divide,
)

from rowtide.functions.columns import all_not_null
from rowtide.operators.components import connected_components
from rowtide.operators.cooccurrence import pair_counts
from rowtide.operators.joins import skew_lookup_join
from rowtide.session import truncate_lineage

MIN_PAIR_COUNT = 3


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Materialize one row per distinct ``basket`` and purchased ``item``."""
    purchases = lines.filter(
        all_not_null("transactionno", "productno") & (col("quantity") > 0)
    )
    basket_items = purchases.select("transactionno", "productno").toDF("basket", "item")
    return truncate_lineage(basket_items.distinct())


def _count_baskets(basket_items: DataFrame) -> DataFrame:
    return basket_items.agg(count_distinct("basket"))


def count_product_pairs(
    basket_items: DataFrame, min_pair_count: int = MIN_PAIR_COUNT
) -> DataFrame:
    """Return pairs in at least ``min_pair_count`` baskets, with each product's basket count."""
    pairs = pair_counts(basket_items, min_pair_count).toDF(
        "product_a", "product_b", "together"
    )
    basket_counts = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = skew_lookup_join(
            pairs,
            basket_counts.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    return pairs.select("product_a", "product_b", "together", "baskets_a", "baskets_b")


def compute_pair_affinity(
    lines: DataFrame, min_pair_count: int = MIN_PAIR_COUNT
) -> DataFrame:
    """Compute ``lift`` for product pairs that co-occur in at least ``min_pair_count`` baskets."""
    basket_items = get_basket_items(lines)
    expected_count = (
        col("baskets_a") / _count_baskets(basket_items).scalar() * col("baskets_b")
    )
    pairs = count_product_pairs(basket_items, min_pair_count)
    return pairs.withColumn("lift", col("together") / expected_count)


def find_affinity_groups(
    lines: DataFrame,
    min_pair_count: int = MIN_PAIR_COUNT,
    min_jaccard: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Group products into connected components of pairs with similarity >= ``min_jaccard``."""
    basket_items = get_basket_items(lines)
    pair_count = col("together")
    union_count = col("baskets_a") + col("baskets_b") - pair_count
    is_similar = (
        pair_count * min_jaccard.denominator >= union_count * min_jaccard.numerator
    )
    edges = count_product_pairs(basket_items, min_pair_count).filter(is_similar)
    components = connected_components(edges, "product_a", "product_b").toDF(
        "productno", "family"
    )
    products = (
        basket_items.select(col("item").alias("productno"))
        .distinct()
        .join(components, "productno", "left")
        .select("productno", coalesce("family", "productno").alias("group_id"))
    )
    sizes = products.groupBy("group_id").agg(count("*").alias("group_size"))
    return skew_lookup_join(products, sizes, "group_id").select(
        "productno", "group_id", "group_size"
    )


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find all itemsets that meet both the ``min_baskets`` and ``min_support`` thresholds.

    Infrequent products are pruned before baskets are aggregated. The number of frequent products is
    at most the mean basket size divided by ``min_support``, which bounds even the largest basket.
    """
    basket_items = get_basket_items(lines)
    total_baskets = _count_baskets(basket_items).first()[0]
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    baskets = truncate_lineage(
        skew_lookup_join(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
    )
    if remaining_count := baskets.count():
        # Subtract 0.5 so floating-point error cannot raise the count threshold by one.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / remaining_count,
            numPartitions=lines.sparkSession.sparkContext.defaultParallelism,
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    else:
        itemsets = baskets.select("items", lit(0).cast("bigint").alias("freq"))
    return itemsets.select(
        sort_array("items").alias("products"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        try_divide("freq", lit(total_baskets)).alias("support"),
    )
