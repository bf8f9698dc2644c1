"""Approximate aggregations that use bounded-size sketches to avoid a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    substring_index,
    when,
)

from rowtide.functions.clock import parse_iso_ms, utc_day
from rowtide.functions.columns import all_not_null
from rowtide.layers import bronze, silver
from rowtide.reports.delivery import PERCENTILES

KEY_FIELDS = ("id", "transactionno", "productno", "customerno", "country")

# HyperLogLog has a standard error of about 0.8% with 2^14 registers and about 1.6% with 2^12.
_DAILY_HLL_PRECISION = 14
_PRODUCT_HLL_PRECISION = 12
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_daily_id_sketches(envelopes: DataFrame) -> DataFrame:
    """Return the change count and a mergeable HyperLogLog sketch of ids per UTC commit day."""
    return (
        silver.keyed_changes(envelopes)
        .groupBy(utc_day("source_ts_ms").alias("day"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("id", _DAILY_HLL_PRECISION).alias("ids"),
        )
    )


def estimate_changed_rows(daily_sketches: DataFrame) -> DataFrame:
    """Count changes and estimate distinct ids per day, per month and overall from daily sketches."""
    day = col("day").cast("string")
    periods = explode(array(day, substring_index(day, "-", 2), lit("all")))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_ids"),
        )
    )


def estimate_product_reach(lines: DataFrame) -> DataFrame:
    """Count purchase lines and estimate distinct customers and orders for each product."""
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(field, _PRODUCT_HLL_PRECISION)).alias(name)
        for field, name in (
            ("customerno", "approx_customers"),
            ("transactionno", "approx_orders"),
        )
    )
    purchases = lines.filter(all_not_null("productno") & (col("quantity") > 0))
    return purchases.groupBy("productno").agg(
        count("*").alias("line_count"), *estimates
    )


def estimate_lag_quantiles(
    envelopes: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of commit-to-landing latency, per partition and overall."""
    lag = parse_iso_ms("EventProcessedUtcTime") - col("source.ts_ms")
    scopes = explode(array(col("PartitionId").cast("string"), lit("all")))
    lags = envelopes.withColumn("lag_ms", lag).select("lag_ms", scopes.alias("scope"))
    quantiles = percentile_approx(
        "lag_ms", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    summary = lags.groupBy("scope").agg(
        count("lag_ms").alias("records"),
        F.max("lag_ms").alias("max_ms"),
        *(
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )
    return summary.filter(col("records") > 0)


def hot_keys(
    envelopes: DataFrame, fields: Sequence[str] = KEY_FIELDS, min_percent: float = 1.0
) -> DataFrame:
    """Find the values of each field that occur in at least ``min_percent`` of all records.

    The first pass finds frequent items using a few hundred counters per field, with no false
    negatives. The second counts only those candidates. Neither shuffles all distinct values.
    """
    rows = bronze.flatten(envelopes).select(*fields)
    candidates = rows.freqItems(list(fields), support=min_percent / 200).first()
    candidate_structs = (
        struct(
            lit(name).alias("field"),
            when(col(name).isin(values), col(name).cast("string")).alias("value"),
        )
        for name, values in zip(fields, candidates)
    )
    grouped = (
        rows.select(inline(array(*candidate_structs)))
        .filter(all_not_null("value"))
        .groupBy("field", "value")
    )
    scaled_threshold = min_percent * envelopes.agg(count("*")).scalar()
    return grouped.agg(count("*").alias("approx_records")).filter(
        100 * col("approx_records") >= scaled_threshold
    )
