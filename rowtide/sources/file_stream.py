"""Structured Streaming file source settings shared by all jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rowtide.session import rebind_to_session, clone_session

# By default Spark silently skips new files over a week older than the newest file it has seen,
# which can drop files copied in with their original modification times.
UNLIMITED_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    files_per_batch: int | None = None,
    max_file_age: str = UNLIMITED_FILE_AGE,
) -> DataStreamReader:
    """Build a recursive stream reader that processes each file once, oldest first.

    The source keeps in memory the names of the files within ``max_file_age`` of the newest one.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=max_file_age)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    max_file_age: str = UNLIMITED_FILE_AGE,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read a folder as a stream, adding ``extra`` columns that may reference ``_metadata``.

    By default Spark lists each file of a batch in a separate task and reads only 32 files per task,
    and every task sends kilobytes to the driver. This packs many files into each task unless the
    session overrides the settings. They are not reader options, so the source uses a cloned session.
    """
    parallelism = spark.sparkContext.defaultParallelism
    default_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        "spark.sql.files.openCostInBytes": "1m",
    }
    if file_format == "binaryFile":
        # No single host holds all of a task's small files, so data locality is of little benefit.
        default_conf["spark.sql.sources.ignoreDataLocality"] = "true"
    reader = build_file_stream_reader(
        clone_session(spark, default_conf), schema, files_per_batch, max_file_age
    )
    return rebind_to_session(
        spark, reader.load(folder, file_format).withColumns(dict(extra or {}))
    )
