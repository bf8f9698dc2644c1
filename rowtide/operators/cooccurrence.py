"""Count item co-occurrences exactly while avoiding quadratic blowup on oversized baskets.

A pair that shares at least ``t`` baskets also shares one that is not among the ``t - 1`` largest
baskets of either item (prefix filtering; Chaudhuri et al., 2006). Each item's ``t - 1`` largest
oversized baskets are therefore deferred: they generate no candidate pairs and are only checked
against candidates from other baskets. The remainder of each oversized basket is split into tiles
that are processed in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from rowtide.operators.joins import skew_lookup_join
from rowtide.session import truncate_lineage

TILE_ITEMS = 256


def pair_counts(
    basket_items: DataFrame, min_support: int, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``together`` holds the co-occurrence count. ``basket_items`` has one row per ``basket`` and
    ``item`` and is read more than once. A basket with more than ``tile_size`` items is oversized.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = basket_sizes.filter(col("size") > tile_size)
    basket_items = skew_lookup_join(basket_items, frequent_items, "item", "left_semi")
    basket_items = truncate_lineage(
        skew_lookup_join(basket_items, large_baskets, "basket", "left")
    )

    oversized = basket_items.filter(col("size").isNotNull())
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked = oversized.withColumn("place", row_number().over(largest_first))
    deferred = ranked.filter(col("place") < min_support).select("basket", "item")
    tiled = oversized.join(deferred, ["basket", "item"], "left_anti")

    regular = basket_items.filter(col("size").isNull())
    pairs = _pairs_within_tiles(regular.groupBy("basket").agg(_sorted_items()))
    pairs = pairs.union(_pairs_by_tile(tiled, tile_size))
    candidates = pairs.groupBy("item_a", "item_b").agg(count("*").alias("proposed"))

    # To avoid double counting, a basket deferred by both items counts only for the first.
    deferred_matches = _match_deferred_baskets(
        candidates, deferred, oversized, "item_a", "item_b"
    ).union(_match_deferred_baskets(candidates, deferred, tiled, "item_b", "item_a"))
    deferred_counts = deferred_matches.groupBy("item_a", "item_b").agg(
        count("*").alias("confirmed")
    )
    support = col("proposed") + zeroifnull("confirmed")
    counts = candidates.join(deferred_counts, ["item_a", "item_b"], "left")
    return counts.select("item_a", "item_b", support.alias("together")).filter(
        col("together") >= min_support
    )


def _sorted_items() -> Column:
    return sort_array(collect_list("item")).alias("items")


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    """Generate all pairs from each row's bounded, sorted ``items`` array."""
    items = col("items")
    suffixes = transform(
        items,
        lambda item, index: struct(
            item.alias("item_a"), F.slice(items, index + 2, size(items)).alias("later")
        ),
    )
    return tiles.select(inline(suffixes)).select(
        "item_a", explode("later").alias("item_b")
    )


def _pairs_by_tile(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs for oversized baskets, with each tile pair as a separate unit of work."""
    num_tiles = ceil(col("size") / tile_size)
    tile_id = pmod(xxhash64("item"), num_tiles)
    tiles = basket_items.groupBy(
        "basket", num_tiles.alias("tiles"), tile_id.alias("tile")
    ).agg(_sorted_items())
    replicated = tiles.withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
    lower = replicated.filter(col("tile") < col("other")).select(
        "basket", "tile", "other", "items"
    )
    upper = replicated.filter(col("tile") > col("other")).select(
        "basket", "other", "tile", "items"
    )
    join_keys = ["basket", "tile", "other"]
    # Set the partition count explicitly, or AQE would coalesce these few small but expensive rows.
    num_partitions = basket_items.sparkSession.sparkContext.defaultParallelism
    tile_pairs = lower.repartition(num_partitions, *join_keys).join(
        upper.toDF(*join_keys, "others"), join_keys
    )
    cross_tile_pairs = tile_pairs.select(
        explode("items").alias("one"), "others"
    ).select("one", explode("others").alias("two"))
    ordered_pairs = cross_tile_pairs.select(least("one", "two"), greatest("one", "two"))
    return _pairs_within_tiles(tiles).union(ordered_pairs)


def _match_deferred_baskets(
    candidates: DataFrame,
    deferred: DataFrame,
    basket_items: DataFrame,
    item_col: str,
    other_col: str,
) -> DataFrame:
    """Return a row per candidate and basket deferred by ``item_col`` that contains ``other_col``."""
    candidate_baskets = skew_lookup_join(
        candidates, deferred.withColumnRenamed("item", item_col), item_col
    )
    other_items = basket_items.withColumnRenamed("item", other_col)
    return skew_lookup_join(
        candidate_baskets, other_items, ["basket", other_col], "left_semi"
    ).select("item_a", "item_b")
