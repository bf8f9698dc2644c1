"""Remove records from all layers to roll back a bad load or erase customer data.

Both operations record the exclusions first, then repair silver and gold, and rewrite bronze last.
Bronze retains the affected rows until that final step, so an interrupted correction can be
completed by rerunning it. Silver must be caught up with bronze, and the pipeline must be stopped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, zeroifnull

from rowtide.layers import quality
from rowtide.layers.exclusions import Exclusions, matches_customers
from rowtide.layers.warehouse import Warehouse
from rowtide.operators.expectations import QualityGate
from rowtide.operators.joins import skew_lookup_join
from rowtide.session import scratch
from rowtide.storage.table import Table
from rowtide.storage.versions import Commit
from rowtide.streaming.evolution import with_evolved_columns
from rowtide.streaming.following import file_version


def withdraw_load(
    warehouse: Warehouse,
    prefix: str,
    quality_gate: QualityGate = quality.VALID_CHANGE_GATE,
) -> None:
    """Roll back records whose enqueue time starts with ``prefix``, such as a date.

    Each affected id is restored to its latest remaining change in bronze, or removed from silver
    if none remains.
    """
    if not prefix:
        raise ValueError("An empty prefix would withdraw every load.")
    exclusions = Exclusions(warehouse.bronze)
    exclusions.withdraw(prefix)
    flagged_df = exclusions.marked(warehouse.bronze.read()).withColumn(
        "id", col("id").cast("bigint")
    )
    with scratch(
        quality_gate.keep(flagged_df.filter("excluded")).select("id").distinct()
    ) as affected_ids_df:
        if not affected_ids_df.isEmpty():
            remaining_df = skew_lookup_join(
                quality_gate.keep(flagged_df.filter("NOT excluded")),
                affected_ids_df,
                "id",
                "left_semi",
            )
            changes_df = with_evolved_columns(remaining_df, warehouse.silver.schema())
            warehouse.silver.restate(affected_ids_df, changes_df, "withdraw")
    _finalize_correction(warehouse, exclusions, "withdraw")


def erase_customers(warehouse: Warehouse, customer_ids: Sequence[int]) -> list[str]:
    """Erase the customers' rows and the full history of their order lines, unless reassigned.

    Each table's commit reports the deleted row count as ``removed``. Older versions written by this
    ``Warehouse`` instance are deleted immediately. Returns the remaining superseded directories for
    the caller to delete.
    """
    exclusions = Exclusions(warehouse.bronze)
    bronze_df = warehouse.bronze.read()
    customer_rows_df = bronze_df.filter(matches_customers(customer_ids))
    if not customer_rows_df.isEmpty():
        line_ids_df = (
            customer_rows_df.select(col("id").cast("bigint")).dropna().distinct()
        )
        silver_df = warehouse.silver.read_near(line_ids_df).dropna(subset="customerno")
        with scratch(
            line_ids_df.join(
                silver_df.filter(~matches_customers(customer_ids)), "id", "left_anti"
            )
        ) as ids_to_erase_df:
            exclusions.erase(
                customer_ids, _get_last_change_times(bronze_df, ids_to_erase_df)
            )
            warehouse.silver.restate(
                ids_to_erase_df, warehouse.silver.read().limit(0), "erase"
            )
        _finalize_correction(warehouse, exclusions, "erase")
    tables = (*warehouse.tables.values(), warehouse.cleaned)
    for table in tables:
        table.clear(retention_ms=0)
    return [
        path
        for table in tables
        for path in table.superseded_folders(for_all_readers=False)
    ]


def _get_last_change_times(bronze_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return each order line's last change time. Later changes are id reuse and may be loaded."""
    history_df = skew_lookup_join(
        bronze_df, ids_df.select(col("id").cast("string")), "id", "left_semi"
    )
    return history_df.groupBy("id").agg(
        zeroifnull(F.max("source_ts_ms")).alias("through_ms")
    )


def _finalize_correction(
    warehouse: Warehouse, exclusions: Exclusions, operation: str
) -> None:
    warehouse.gold.update()
    for table in (warehouse.cleaned, warehouse.bronze):
        _remove_excluded(table, exclusions, operation)
    for downstream_table in (warehouse.silver.table, warehouse.cleaned):
        if warehouse.bronze.readers.reached(downstream_table.folder.name) is not None:
            warehouse.bronze.readers.note(
                downstream_table.folder.name, warehouse.bronze.current().number
            )


def _remove_excluded(table: Table, exclusions: Exclusions, operation: str) -> None:
    """Delete excluded rows by rewriting only the table parts that contain them."""
    base_version = table.current()
    if not base_version.parts:
        return
    versioned_df = table.read(base_version).withColumn(
        "_number", file_version(input_file_name())
    )
    affected_versions_df = (
        exclusions.marked(versioned_df).filter("excluded").select("_number").distinct()
    )
    affected_versions = {number for (number,) in affected_versions_df.collect()}
    if affected_parts := [
        part for part in base_version.parts if part.number in affected_versions
    ]:
        flagged_df = exclusions.marked(table.read(base_version, affected_parts))
        metrics = {"removed": "count_if(excluded)"}
        table.commit(
            Commit(operation, base_version, affected_parts),
            flagged_df,
            metrics,
            "NOT excluded",
        )
