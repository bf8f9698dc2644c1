"""Jobs that use full exports of the source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.functions.clock import epoch_ms
from rowtide.layers import silver
from rowtide.plans.results import create_warehouse
from rowtide.reports import reconciliation
from rowtide.sources.archive import Archive

# Each export is a snapshot of the data committed before 00:00 UTC on its date.
PRIOR_EXPORT_DAY = "2024-04-01"
EXPORT_DAY = "2024-05-20"


def _get_lines_as_of(archive: Archive, as_of_date: str) -> DataFrame:
    return silver.current_rows(
        archive.envelopes().filter(col("source.ts_ms") < epoch_ms(as_of_date))
    )


def dump_bootstrap_catchup(
    spark: SparkSession, data_dir: str, export_date: str = PRIOR_EXPORT_DAY
) -> DataFrame:
    """Bootstrap the silver table from the prior export, then merge the changes committed since."""
    archive = Archive(spark, data_dir)
    export_ms = epoch_ms(export_date)
    warehouse = create_warehouse(spark)
    silver.seed(warehouse.silver, archive.prior_export(), export_ms)
    warehouse.merge_log(archive.envelopes().filter(col("source.ts_ms") >= export_ms))
    return silver.to_silver_schema(warehouse.silver.read())


def silver_resync_from_export(
    spark: SparkSession, data_dir: str, export_date: str = EXPORT_DAY
) -> DataFrame:
    """Resync the silver table from an export, preserving later changes, and return the repairs."""
    archive = Archive(spark, data_dir)
    warehouse = create_warehouse(spark)
    warehouse.merge_log(archive.envelopes())
    before_resync = warehouse.silver.read()
    silver.resync(warehouse.silver, archive.export(), epoch_ms(export_date))
    repairs = reconciliation.find_replica_differences(
        before_resync, warehouse.silver.read()
    )
    return repairs.drop("source_valid")


def dump_diff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes by diffing two exports, for periods without CDC."""
    archive = Archive(spark, data_dir)
    return reconciliation.diff_exports(archive.prior_export(), archive.export())


def replica_reconciliation(
    spark: SparkSession, data_dir: str, export_date: str = EXPORT_DAY
) -> DataFrame:
    """List the rows that differ between the export and the replica as of the export date."""
    archive = Archive(spark, data_dir)
    return reconciliation.find_replica_differences(
        _get_lines_as_of(archive, export_date), archive.export()
    )


def gold_reconciliation(
    spark: SparkSession, data_dir: str, export_date: str = EXPORT_DAY
) -> DataFrame:
    """Reconcile per-product totals as of the export date against the export's control totals."""
    archive = Archive(spark, data_dir)
    return reconciliation.reconcile_control_totals(
        _get_lines_as_of(archive, export_date), archive.export()
    )
