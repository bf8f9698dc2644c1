"""Forecast weekly demand per product using exponential smoothing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    datediff,
    exp,
    floor,
    inline,
    least,
    lit,
    log,
    rint,
    stddev_pop,
    struct,
    when,
)

from rowtide.functions.clock import order_day
from rowtide.functions.columns import all_not_null

# Cap lines at this many standard deviations above the mean log quantity, so that one-off
# outliers do not inflate the forecast.
_OUTLIER_DEVIATIONS = 4


def forecast_demand(
    order_lines: DataFrame, first_week: date, horizon_weeks: int = 4, decay: float = 0.9
) -> DataFrame:
    """Return forecast and actual quantities per product and week, starting at ``first_week``.

    The forecast is an exponentially weighted mean of the product's prior weeks, including weeks
    with no sales, where each week has ``decay`` times the weight of the next. This reduces to a
    weighted sum, so per-product time series are never materialized. Order lines on or after
    ``first_week`` do not affect the forecast.
    """
    week, quantity = col("week"), col("quantity")
    sales = (
        order_lines.filter(all_not_null("productno") & (quantity > 0))
        .withColumn("week", floor(datediff(order_day(), lit(first_week)) / 7))
        .filter(week < horizon_weeks)
    )
    log_cap = avg(log(quantity)) + _OUTLIER_DEVIATIONS * stddev_pop(log(quantity))
    history_stats = sales.filter(week < 0).agg(
        struct(rint(exp(log_cap)).alias("largest_line"), (-F.min(week)).alias("weeks"))
    )
    history = history_stats.scalar()
    weight = (
        (1 - decay) * F.pow(decay, -week - 1) / (1 - F.pow(decay, history["weeks"]))
    )
    weighted_quantity = when(
        week < 0, weight * least(quantity, history["largest_line"])
    )

    actuals = (
        struct(
            lit(first_week + timedelta(weeks=week_offset)).alias("week_start"),
            F.sum(when(week == week_offset, quantity).otherwise(0)).alias(
                "actual_quantity"
            ),
        )
        for week_offset in range(horizon_weeks)
    )
    products = (
        sales.withColumn("smoothed", weighted_quantity)
        .groupBy("productno")
        .agg(
            F.sum("smoothed").alias("forecast_quantity"),
            array(*actuals).alias("actuals"),
        )
    )
    forecasts = products.filter(all_not_null("forecast_quantity"))
    return forecasts.select("productno", inline("actuals"), "forecast_quantity")
