"""Data quality reports on rejected records, their impact on silver, and the accepted data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    length,
    lit,
    max_by,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from rowtide.functions.clock import epoch_ms_to_timestamp
from rowtide.functions.money import (
    line_value,
    outsized_value,
    round_to_cents,
    total_cents,
)
from rowtide.layers import bronze, silver
from rowtide.layers.quality import REQUIRED_FIELDS_GATE, VALID_CHANGE_GATE
from rowtide.layers.silver import ORDER
from rowtide.operators.changes import DELETED, get_latest_and_latest_matching
from rowtide.operators.joins import skew_lookup_join
from rowtide.schemas import REAL, ROW, TEXT, WHOLE
from rowtide.session import truncate_lineage


def compute_rule_metrics(envelopes: DataFrame) -> DataFrame:
    """Compute the checked count, failed count and failure rate for each not-null rule."""
    report = REQUIRED_FIELDS_GATE.report(bronze.flatten(envelopes))
    return report.withColumn("failure_rate", try_divide("failed", "checked"))


def reconcile_row_counts(envelopes: DataFrame) -> DataFrame:
    """Count records by their outcome in the silver load. The counts sum to the input row count."""
    rows = bronze.flatten(envelopes)
    # Null out rejected records so they aggregate into one group before the shuffle.
    is_valid = VALID_CHANGE_GATE.passes()
    grouped_changes = rows.groupBy(
        *(when(is_valid, col(name)).alias(name) for name in rows.columns)
    )
    sort_key = struct(*ORDER.sequence_by, ORDER.is_delete().alias(DELETED))
    counts_by_id = (
        grouped_changes.agg(F.count("*").alias("copies"))
        .groupBy("id")
        .agg(
            F.sum("copies").alias("records"),
            F.count("*").alias("changes"),
            F.max(sort_key)[DELETED].alias("gone"),
        )
    )
    has_id = col("id").isNotNull()
    outcome_counts = {
        "rejected": F.sum(when(~has_id, col("records"))),
        "repeated": F.sum(when(has_id, col("records") - col("changes"))),
        "superseded": F.sum(when(has_id, col("changes") - 1)),
        "deleted": count_if(has_id & col("gone")),
        "current": count_if(has_id & ~col("gone")),
    }
    totals = counts_by_id.agg(
        *(zeroifnull(count).alias(outcome) for outcome, count in outcome_counts.items())
    )
    return totals.unpivot([], list(outcome_counts), "fate", "records")


def find_stale_rows(envelopes: DataFrame) -> DataFrame:
    """Find ids left ``stale`` or ``missing`` in silver because their latest change was rejected."""
    changes = silver.keyed_changes(envelopes).withColumn(
        "valid", REQUIRED_FIELDS_GATE.passes()
    )
    latest = get_latest_and_latest_matching(changes, ORDER, col("valid"))
    return latest.filter(~col("last.valid")).select(
        col("id").cast("string"),
        when(~col("last_where")[DELETED], "stale").otherwise("missing").alias("status"),
        epoch_ms_to_timestamp("last.source_ts_ms").alias("dropped_at"),
        epoch_ms_to_timestamp("last_where.source_ts_ms").alias("applied_at"),
    )


def compute_lost_delete_impact(envelopes: DataFrame) -> DataFrame:
    """Compute how much each product's totals would be overstated if deletes were not applied."""
    latest = get_latest_and_latest_matching(
        silver.valid_changes(envelopes), ORDER, ~ORDER.is_delete()
    )
    deleted_lines = latest.filter(col("last")[DELETED] & col("last_where").isNotNull())
    return (
        deleted_lines.select("last_where.*")
        .groupBy("productno")
        .agg(
            F.count("*").alias("ghost_rows"),
            F.sum("quantity").alias("excess_quantity"),
            total_cents().alias("excess_value"),
        )
    )


def find_price_outliers(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Find lines priced at least ``factor`` times above or below their product's modal price.

    The modal price is the most frequent positive price and must occur at least twice. Ties go to
    the lower price. ``excess_value`` is the line's sales value minus its value at the modal price.
    """
    price = col("price")
    modal_price = col("usual_price")
    lines = truncate_lineage(lines.select("id", "productno", "quantity", "price"))
    price_counts = (
        lines.filter(price > 0)
        .groupBy("productno", "price")
        .count()
        .filter("count > 1")
    )
    modal_prices = price_counts.groupBy("productno").agg(
        max_by(price, struct("count", -price)).alias("usual_price")
    )
    is_outlier = (price >= factor * modal_price) | (factor * price <= modal_price)
    excess = round_to_cents(line_value() - line_value("usual_price"))
    excess = (excess + outsized_value() - outsized_value("usual_price")).alias(
        "excess_value"
    )
    outliers = skew_lookup_join(lines, modal_prices, "productno").filter(is_outlier)
    return outliers.select(*lines.columns, modal_price, excess)


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute null, distinct, blank and range statistics for each row field in a single pass."""
    unpivoted = lines.select(inline(array(*map(_to_typed_struct, ROW))))
    value_counts = unpivoted.groupBy(unpivoted.columns).agg(F.count("*").alias("rows"))
    # Add a placeholder row per column so every column is reported even if the input is empty.
    placeholders = lines.sparkSession.range(1).select(
        explode(lit(ROW.names)).alias("column_name")
    )
    value_counts = value_counts.unionByName(placeholders, allowMissingColumns=True)

    text = col("text")
    number = coalesce("real", col("whole").cast("double"))
    is_null = text.isNull() & number.isNull()
    is_text = col("column_name").isin(
        [field.name for field in ROW if field.dataType == TEXT]
    )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("rows"))))

    return value_counts.groupBy("column_name").agg(
        count_rows_where(is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(is_text, count_rows_where(trim(text) == "")).alias("blank_count"),
        F.max(length(text)).cast("bigint").alias("max_length"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        when(~is_text, count_rows_where(number <= 0)).alias("non_positive"),
    )


def _to_typed_struct(field: StructField) -> Column:
    """Wrap a column in a struct with one field per data type, so large integers stay distinct."""
    typed_cols = (
        (
            col(field.name)
            if field.dataType == data_type
            else lit(None).cast(data_type)
        ).alias(name)
        for name, data_type in (("text", TEXT), ("whole", WHOLE), ("real", REAL))
    )
    return struct(lit(field.name).alias("column_name"), *typed_cols)
