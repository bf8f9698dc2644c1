"""Views of the replica through time, derived from the change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lag,
    lit,
    stack,
    struct,
    substring,
    when,
)

from rowtide.functions.clock import utc_day, utc_time
from rowtide.functions.columns import any_of
from rowtide.functions.money import RUNNING_PARTS, running_parts, running_value
from rowtide.layers import bronze, silver
from rowtide.layers.silver import ORDER
from rowtide.layers.timeline import along_timeline, hot_ids
from rowtide.operators.changes import DELETED, last_and_last_where, latest_changes
from rowtide.operators.diff import side_by_side
from rowtide.operators.ordered import following, previous, running_sum
from rowtide.schemas import ROW_FIELDS, SILVER, VALUE_FIELDS

_DECLARED_ROW = [name for name in SILVER.names if name in ROW_FIELDS]


def as_of(envelopes: DataFrame, instant_ms: int) -> DataFrame:
    """The replica as the source stood at an instant, with the time each row was ``changed_at``."""
    rows = silver.current_rows(envelopes.filter(col("source.ts_ms") <= instant_ms))
    return silver.as_declared(rows, utc_time("source_ts_ms").alias("changed_at"))


def compacted_log(envelopes: DataFrame) -> DataFrame:
    """The last valid change of each id. A delete keeps only its id and its place in the log."""
    latest = latest_changes(silver.valid_changes(envelopes), ORDER)
    return latest.withColumns(
        {n: when(~ORDER.is_delete(), col(n)) for n in VALUE_FIELDS}
    )


def with_soft_deletes(envelopes: DataFrame) -> DataFrame:
    """A replica in which deleted rows stay, flagged, with their last known values."""
    lines = last_and_last_where(
        silver.valid_changes(envelopes), ORDER, ~ORDER.is_delete()
    )
    deleted = col("last")[DELETED]
    rows = lines.select(
        *ORDER.unpacked(col("last_where"), _DECLARED_ROW),
        deleted.alias("is_deleted"),
        when(deleted, utc_time("last.source_ts_ms")).alias("deleted_at"),
    )
    return bronze.with_text_keys(rows)


def versions(envelopes: DataFrame) -> DataFrame:
    """Every version of every line with its period of validity: a type 2 history."""
    timeline = along_timeline(
        silver.valid_changes(envelopes),
        hot_ids(envelopes),
        version=running_sum((~ORDER.is_delete()).cast("bigint")),
        next_ms=following("source_ts_ms"),
    )
    return silver.as_declared(
        timeline.filter(~ORDER.is_delete()),
        "version",
        utc_time("source_ts_ms").alias("valid_from"),
        utc_time("next_ms").alias("valid_to"),
        col("next_ms").isNull().alias("is_current"),
    )


def field_changes(envelopes: DataFrame) -> DataFrame:
    """One row per field that differs between two successive versions of a line."""
    written = when(~ORDER.is_delete(), struct(*VALUE_FIELDS))
    timeline = along_timeline(
        silver.valid_changes(envelopes),
        hot_ids(envelopes),
        change_no=running_sum(lit(1)),
        old=previous(written),
    )
    differences = (
        when(
            ~col("old")[name].eqNullSafe(col(name)),
            struct(
                lit(name).alias("field"),
                _as_text(name, col("old")[name]).alias("old_value"),
                _as_text(name, col(name)).alias("new_value"),
            ),
        )
        for name in VALUE_FIELDS
    )
    fields = timeline.filter(col("old") != written).select(
        "id",
        "change_no",
        utc_time("source_ts_ms").alias("changed_at"),
        inline(array_compact(array(*differences))),
    )
    return fields.select(
        "id", "change_no", "field", "changed_at", "old_value", "new_value"
    )


def _as_text(field: str, value: Column) -> Column:
    return (value.try_cast("decimal(38,2)") if field == "price" else value).cast(
        "string"
    )


def daily_change_feed(envelopes: DataFrame) -> DataFrame:
    """Silver's net changes per day of arrival: inserts, deletes and both sides of each update.

    Each id is first reduced to its last change per load, so the window holds one row per day.
    """
    load_day = substring("EventEnqueuedUtcTime", 1, 10).alias("load_day")
    loads = (
        silver.valid_changes(envelopes, load_day)
        .groupBy("id", "load_day")
        .agg(F.max(ORDER.ranked(silver.CHANGE.names)).alias("new"))
    )
    by_load = Window.partitionBy("id").orderBy("load_day")
    earlier = by_load.rowsBetween(Window.unboundedPreceding, -1)
    old, new = col("old"), col("new")
    applied = loads.withColumn("old", F.max(new).over(earlier)).filter(
        old.isNull() | (new > old)
    )

    was_there = old[DELETED].eqNullSafe(False)
    is_there = ~new[DELETED]
    differs = any_of(~old[name].eqNullSafe(new[name]) for name in VALUE_FIELDS)
    leaves = when(was_there, when(~is_there, "delete").when(differs, "update_before"))
    enters = when(is_there, when(~was_there, "insert").when(differs, "update_after"))
    sides = stack(lit(2), leaves, old, enters, new).alias("change_type", "row")
    feed = applied.select("load_day", "id", sides).filter(
        col("change_type").isNotNull()
    )
    rows = feed.select(
        "load_day", "change_type", *ORDER.unpacked(col("row"), _DECLARED_ROW)
    )
    return bronze.with_text_keys(rows)


def fates(snapshot: DataFrame, final: DataFrame) -> DataFrame:
    """What became of each line between two versions of the replica."""
    paired = side_by_side(
        snapshot.select(*ROW_FIELDS), final.select(*ROW_FIELDS), ["id"]
    )
    op = col("op")
    fate = (
        when(op == "c", "inserted")
        .when(op == "d", "deleted")
        .when(op == "u", "updated")
    )
    return paired.select(
        col("id").cast("string"),
        fate.otherwise("unchanged").alias("fate"),
        col("old.quantity").alias("snapshot_quantity"),
        col("new.quantity").alias("final_quantity"),
    )


def daily_product_totals(envelopes: DataFrame) -> DataFrame:
    """Each product's report totals at the end of every UTC day on which they changed.

    No day's replica is built. Each line's closing state of a day is set against its previous one,
    and the differences are summed along the calendar, which bounds both windows.
    """
    closing = (
        silver.valid_changes(envelopes)
        .groupBy("id", utc_day("source_ts_ms").alias("day"))
        .agg(F.max(ORDER.ranked(silver.CHANGE.names)).alias("last"))
        .select("id", "day", "last.*")
    )
    sale = struct("productno", "quantity", "price")
    states = closing.select("id", "day", when(~col(DELETED), sale).alias("new"))
    states = states.withColumn(
        "old", lag("new").over(Window.partitionBy("id").orderBy("day"))
    )
    sides = stack(lit(2), "new", lit(1), "old", lit(-1)).alias("sale", "sign")
    sign = col("sign")
    steps = states.select("day", sides).filter(col("sale").isNotNull())
    steps = steps.select("day", "sign", "sale.*").select(
        "productno",
        "day",
        sign.alias("line_count"),
        (sign * col("quantity")).alias("total_quantity_sold"),
        *running_parts(sign),
    )
    steps, sums = (
        steps.withColumn("exact_value", F.round("exact_value", 2)),
        steps.columns[2:],
    )
    differences = steps.groupBy("productno", "day").agg(
        *(F.sum(n).alias(n) for n in sums)
    )
    differences = differences.filter(any_of(col(name) != 0 for name in sums))
    calendar = Window.partitionBy("productno").orderBy("day")
    totals = differences.withColumns(
        {name: F.sum(name).over(calendar) for name in sums}
    )
    return totals.withColumn("total_sales_value", running_value()).drop(*RUNNING_PARTS)
