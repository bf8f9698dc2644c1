"""Expressions for aggregating sales values (price times quantity).

Floating-point sums are order-dependent, so they would vary with partitioning and drift as a stream
adds and retracts order lines. Values are therefore summed as decimals with a scale of 12. Rare
values that are too large for this, or non-finite, are summed separately as doubles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnan,
    lit,
    raise_error,
    rint,
    try_sum,
    when,
)
from pyspark.sql.types import DecimalType, DoubleType, LongType

VALUE_TYPE = DecimalType(38, 12)
# Partial sums for a running total that supports retractions. NaN counts as both +inf and -inf.
RUNNING_TOTAL_FIELDS = {
    "exact_value": VALUE_TYPE,
    "outsized_value": DoubleType(),
    "outsized_lines": LongType(),
    "infinite_gains": LongType(),
    "infinite_losses": LongType(),
}

# Leaves enough headroom to sum ten billion order lines without decimal overflow.
_OVERFLOW_THRESHOLD = 1e16


def _price_times_quantity(price_col: str) -> Column:
    return col(price_col) * col("quantity")


def line_value(price_col: str = "price") -> Column:
    """Return price times ``quantity`` as a decimal, or 0 if it reaches the overflow threshold.

    The result is exact for prices with up to six decimal places and a magnitude below 1e9. Other
    products are rounded to 12 decimal places.
    """
    price_micros = rint(col(price_col) * 1e6)
    fits_in_micros = (price_micros / 1e6 == col(price_col)) & (F.abs(price_col) < 1e9)
    quantity = col("quantity").cast("decimal(19,0)")
    value_micros = price_micros.cast("bigint").cast("decimal(16,0)") * quantity
    return (
        when(
            F.abs(_price_times_quantity(price_col)) >= _OVERFLOW_THRESHOLD,
            lit(0).cast(VALUE_TYPE),
        )
        .when(fits_in_micros, (value_micros * expr("0.000001")).cast(VALUE_TYPE))
        .otherwise(_price_times_quantity(price_col).cast(VALUE_TYPE))
    )


def outsized_value(price_col: str = "price") -> Column:
    """Return price times ``quantity`` as a double if too large for ``line_value``, otherwise 0."""
    return when(
        F.abs(_price_times_quantity(price_col)) >= _OVERFLOW_THRESHOLD,
        _price_times_quantity(price_col),
    ).otherwise(0.0)


def total_value() -> Column:
    """Return the sum of price times quantity as a double."""
    return F.sum(line_value()).cast("double") + F.sum(outsized_value())


def total_cents(condition: Column | bool = True) -> Column:
    """Sum price times quantity over rows matching ``condition``, then round to cents."""
    exact, overflow = (
        when(lit(condition), value) for value in (line_value(), outsized_value())
    )
    return round_to_cents(F.sum(exact)) + F.sum(overflow)


def round_to_cents(value: Column | str) -> Column:
    """Round a decimal value to cents and cast it to a double."""
    return F.round(value, 2).cast("double")


def running_total_deltas(sign: Column) -> list[Column]:
    """Return an order line's deltas for ``RUNNING_TOTAL_FIELDS``. A ``sign`` of -1 retracts it."""
    product = _price_times_quantity("price")
    is_finite_overflow = (F.abs(product) >= _OVERFLOW_THRESHOLD) & (
        F.abs(product) < math.inf
    )
    deltas = (
        when(sign > 0, line_value()).otherwise(-line_value()),
        when(is_finite_overflow, sign * product).otherwise(0),
        when(is_finite_overflow, sign).otherwise(0),
        when(isnan(product) | (product == math.inf), sign).otherwise(0),
        when(isnan(product) | (product == -math.inf), sign).otherwise(0),
    )
    return [
        delta.cast(data_type).alias(name)
        for delta, (name, data_type) in zip(deltas, RUNNING_TOTAL_FIELDS.items())
    ]


def reset_overflow_residual() -> Column:
    """Return ``outsized_value``, or 0 if no overflow lines remain, to discard rounding error."""
    return when(col("outsized_lines") > 0, col("outsized_value")).otherwise(0.0)


def running_total_value() -> Column:
    """Combine the aggregated ``RUNNING_TOTAL_FIELDS`` into a single total, as a double."""
    gain = when(col("infinite_gains") > 0, math.inf).otherwise(0.0)
    loss = when(col("infinite_losses") > 0, math.inf).otherwise(0.0)
    return col("exact_value").cast("double") + reset_overflow_residual() + gain - loss


def checked_sum(name: str) -> Column:
    """Sum a non-null integer column, raising on overflow even when ANSI mode is disabled."""
    return coalesce(try_sum(name), raise_error(f"The sum of {name} overflows 64 bits."))
