"""Bronze ingestion and maintenance jobs.

When ``target`` is given, the job writes its table to that path. Use ``results.get_commit_metrics``
to read the metrics it recorded.
"""

from pyspark.sql import DataFrame, SparkSession

from rowtide.layers import bronze
from rowtide.session import truncate_lineage, new_workspace_path
from rowtide.sources.archive import DEFAULT_MIN_BATCHES, Archive
from rowtide.sources.landing import LandingZone
from rowtide.storage.table import Table
from rowtide.streaming import evolution
from rowtide.streaming.medallion import start_bronze, start_cleaning

# Order line fields added by schema evolution, mapped to their data types in job output.
EVOLVED_FIELDS = {"discount": "double", "channel": "string", "giftwrap": "boolean"}


def _create_bronze_table(spark: SparkSession, target: str | None = None) -> Table:
    return bronze.bronze_table(spark, target or new_workspace_path(spark, "bronze"))


def _stream_to_bronze(
    spark: SparkSession, zone: LandingZone, target: str | None
) -> Table:
    table = _create_bronze_table(spark, target)
    start_bronze(zone, table).awaitTermination()
    return table


def bronze_ingest_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the JSON landing files into bronze, counting malformed records."""
    table = _stream_to_bronze(spark, Archive(spark, data_dir).json_landing(), target)
    return bronze.to_bronze_schema(table.read())


def bronze_ingest_parquet(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the Parquet landing files into bronze, one row per record."""
    table = _stream_to_bronze(spark, Archive(spark, data_dir).parquet_landing(), target)
    return bronze.to_bronze_schema(table.read())


def bronze_clean_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream bronze through the quality gate into a private table, counting failures by rule."""
    source_table = _create_bronze_table(spark)
    bronze.load(source_table, bronze.bronze_rows(Archive(spark, data_dir).envelopes()))
    cleaned_table = bronze.cleaned_table(
        spark, target or new_workspace_path(spark, "cleaned")
    )
    start_cleaning(source_table, cleaned_table).awaitTermination()
    return bronze.to_bronze_schema(cleaned_table.read())


def bronze_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Batch load all JSON landing files, recording each row's source file for idempotent reruns."""
    table = _create_bronze_table(spark, target)
    bronze.backfill(table, Archive(spark, data_dir).json_landing())
    return bronze.to_bronze_schema(table.read(), "path")


def bronze_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by country and report each partition's row count and time range."""
    table = _create_bronze_table(spark)
    bronze.load(table, bronze.bronze_rows(Archive(spark, data_dir).envelopes()))
    return bronze.partition_counts(table.read())


def bronze_file_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact a streamed bronze table's small files and compare each partition before and after."""
    zone = Archive(spark, data_dir).parquet_landing(DEFAULT_MIN_BATCHES)
    table = _stream_to_bronze(spark, zone, target)
    before_df = table.read()
    report = truncate_lineage(
        bronze.compaction_report(before_df, table.read(table.compact()))
    )
    table.clear(retention_ms=0)
    return report


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the JSON files into bronze with schema evolution and return three evolved columns."""
    table = _create_bronze_table(spark, target)
    zone = Archive(spark, data_dir).json_landing(DEFAULT_MIN_BATCHES)
    evolution.start_learning(zone, table).awaitTermination()
    df = table.read().filter("has_after")
    schema = table.current().schema()
    evolved_columns = {
        name: evolution.get_evolved_field(schema, name, data_type)
        for name, data_type in EVOLVED_FIELDS.items()
    }
    df = bronze.to_bronze_schema(df.withColumns(evolved_columns), *evolved_columns)
    return df.select("id", "op", "operation_date", *evolved_columns)
