"""Checking the replica and the sales report against exports and against earlier reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, when, zeroifnull

from rowtide.functions.clock import epoch_ms
from rowtide.functions.columns import filled
from rowtide.functions.money import total_cents
from rowtide.layers import quality, silver
from rowtide.operators.changes import DELETED, last_and_last_where
from rowtide.operators.diff import side_by_side
from rowtide.schemas import ROW_FIELDS

_SALE = ("productno", "price", "quantity")


def export_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The inserts, updates and deletes that turn one full export into another."""
    differing = side_by_side(old, new, ["id"]).filter(filled("op"))
    rows = differing.withColumn("row", coalesce("new", "old"))
    return rows.select("row.*", "op", "changed_fields")


def replica_differences(lines: DataFrame, source: DataFrame) -> DataFrame:
    """The ids that are ``missing`` from the replica, ``extra`` in it, or ``different``.

    ``source_valid`` tells whether the source's row would have passed the quality gate.
    """
    paired = side_by_side(lines.select(*ROW_FIELDS), source.select(*ROW_FIELDS), ["id"])
    op = col("op")
    status = when(op == "c", "missing").when(op == "d", "extra").otherwise("different")
    complete = filled(*(f"new.{name}" for name in quality.REQUIRED_FIELDS))
    return paired.filter(filled("op")).select(
        "id",
        status.alias("status"),
        col("changed_fields").alias("fields"),
        when(op != "d", complete).alias("source_valid"),
    )


def control_totals(lines: DataFrame, export: DataFrame) -> DataFrame:
    """Each product's totals in the replica and in an export, and whether they agree."""
    gold = lines.select(*_SALE, lit("gold").alias("side"))
    source = export.filter(filled(*_SALE)).select(*_SALE, lit("source").alias("side"))
    return _totals_by_side(gold.union(source), "gold", "source")


def restatements(envelopes: DataFrame, cut_off_day: str) -> DataFrame:
    """The products whose totals at a cut-off were altered by changes that arrived after it.

    The replica as it was reported and as it should have been come from one pass over the log.
    """
    committed = envelopes.filter(col("source.ts_ms") < epoch_ms(cut_off_day))
    on_time = (col("EventEnqueuedUtcTime") < cut_off_day).alias("on_time")
    changes = silver.valid_changes(committed, on_time)
    both = stack(lit(2), lit("reported"), "last_where", lit("restated"), "last")
    sides = last_and_last_where(changes, silver.ORDER, col("on_time")).select(
        both.alias("side", "line")
    )
    lines = sides.filter(~col("line")[DELETED]).select("side", "line.*")
    return (
        _totals_by_side(lines, "reported", "restated")
        .filter(~col("agrees"))
        .drop("agrees")
    )


def _totals_by_side(lines: DataFrame, left: str, right: str) -> DataFrame:
    def quantity(side: str) -> Column:
        return zeroifnull(F.sum(when(col("side") == side, col("quantity"))))

    def value(side: str) -> Column:
        return zeroifnull(total_cents(col("side") == side))

    totals = lines.groupBy("productno").agg(
        *(quantity(side).alias(f"{side}_quantity") for side in (left, right)),
        *(value(side).alias(f"{side}_value") for side in (left, right)),
    )
    same_quantity = col(f"{left}_quantity") == col(f"{right}_quantity")
    same_value = col(f"{left}_value") == col(f"{right}_value")
    return totals.withColumn("agrees", same_quantity & same_value)
