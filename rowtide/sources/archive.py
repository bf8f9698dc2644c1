"""Read archived feeds and exports from a data folder and replay them as streams."""

import math
import os
import re
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull
from pyspark.sql.types import StructType

from rowtide.schemas import ENVELOPE, PRUNED_ENVELOPE, ROW, TOPIC_RECORD
from rowtide.session import new_workspace_path
from rowtide.sources.file_stream import read_folder_stream
from rowtide.sources.landing import FILES_PER_BATCH, LandingZone
from rowtide.sources.names import UNSAFE_CHAR_PATTERN
from rowtide.storage.files import Folder

# Minimum number of micro-batches for a replay that exercises state across batches.
DEFAULT_MIN_BATCHES = 3

_MIN_FILES_PER_BATCH = 4
_MAX_ROWS_PER_FILE = 250_000
_LANDING_FILE_SCHEMA = "path string, modified_at timestamp_ntz, content string"


@dataclass(frozen=True)
class Archive:
    """Reader for archived tables, each stored as a Parquet file or folder named ``<name>.parquet``.

    The replay methods deliver the rows in at least ``min_batches`` micro-batches.
    """

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def envelopes(self, schema: StructType = ENVELOPE) -> DataFrame:
        """Read the Parquet landing zone, projected to ``schema``: one row per change delivery."""
        return self._read("change_envelopes", schema)

    def landing_files(self) -> DataFrame:
        """Read the JSON landing zone: one row per file, with its path, mtime, size and content."""
        files_df = _repartition_for_parsing(
            self._read("landing_files", _LANDING_FILE_SCHEMA)
        )
        return files_df.withColumn("size", octet_length("content"))

    def topic_records(self) -> DataFrame:
        """Read the records consumed from the connector's topics."""
        return self._read("topic_records", TOPIC_RECORD)

    def export(self) -> DataFrame:
        """Read the latest full export of the source table."""
        return self._read("source_dump", ROW)

    def prior_export(self) -> DataFrame:
        """Read the previous full export of the source table."""
        return self._read("source_dump_prior", ROW)

    def parquet_landing(
        self, min_batches: int = 1, name: str = "change_envelopes"
    ) -> LandingZone:
        """Expose archived envelopes as a landing zone with at least the fields the layers use."""
        path, num_files = _prepare_replay_files(
            self._read(name, PRUNED_ENVELOPE), self._path(name), min_batches
        )
        return LandingZone(
            path, "parquet", _compute_files_per_batch(num_files, min_batches)
        )

    def envelope_stream(self, min_batches: int = DEFAULT_MIN_BATCHES) -> DataFrame:
        """Replay the archived envelopes as a stream."""
        landing_zone = self.parquet_landing(min_batches)
        return landing_zone.envelopes(self.spark, stream=True, schema=PRUNED_ENVELOPE)

    def json_landing(self, min_batches: int = 1) -> LandingZone:
        """Restore the archived JSON files to a new landing zone."""
        folder = new_workspace_path(self.spark, "landing")
        num_files = restore_files(self.landing_files(), folder)
        return LandingZone(
            folder,
            "json",
            _compute_files_per_batch(num_files, min_batches),
            escaped=True,
        )

    def topic_stream(self, min_batches: int = 1) -> DataFrame:
        """Replay the archived topic records as a stream."""
        path, num_files = _prepare_replay_files(
            self.topic_records(), self._path("topic_records"), min_batches
        )
        files_per_batch = _compute_files_per_batch(num_files, min_batches)
        return read_folder_stream(
            self.spark, path, "parquet", TOPIC_RECORD, files_per_batch
        )


def _compute_files_per_batch(num_files: int, min_batches: int) -> int:
    """Return a files-per-batch limit that yields at least ``min_batches`` batches, if possible."""
    max_files = math.ceil(num_files / min_batches)
    if max_files * (min_batches - 1) >= num_files:
        max_files -= 1
    return min(max(max_files, 1), FILES_PER_BATCH)


def _count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names out of the JVM."""
    return len(df._jdf.inputFiles())


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition when there are too few input files for expensive parsing to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df if _count_input_files(df) >= parallelism else df.repartition(parallelism)


def _prepare_replay_files(
    df: DataFrame, path: str, min_batches: int
) -> tuple[str, int]:
    """Return a path holding the rows in at least ``min_batches`` files, and its file count.

    An archive with enough files is streamed in place. Otherwise it is staged as smaller files
    whose modification times are set so that a stream reads them in the original order.
    """
    spark = df.sparkSession
    if (num_files := _count_input_files(df)) >= min_batches:
        return path, num_files
    rows_per_file = min(
        math.ceil(df.count() / (min_batches * _MIN_FILES_PER_BATCH)), _MAX_ROWS_PER_FILE
    )
    staging_folder = Folder(spark, new_workspace_path(spark, "replay"))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_folder.path)
    file_names = [
        name for name in staging_folder.children() if name.endswith(".parquet")
    ]
    for mtime_seconds, name in enumerate(file_names, start=1):
        staging_folder.set_modified(name, 1000 * mtime_seconds)
    return staging_folder.path, len(file_names)


def restore_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``path`` under a folder and return the number of files.

    The result is an ``escaped`` landing zone: characters that would hide a file are
    percent-encoded. Writes run on the executors and are idempotent under task retries.
    Modification times are restored from ``modified_at`` where the file system supports it.
    """
    root = Folder(files_df.sparkSession, folder)
    root.create()
    root_uri = root.uri

    def write_files(batches):
        file_system, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            mtimes_ns = (
                batch["modified_at"]
                .cast(pa.timestamp("ns"))
                .cast(pa.int64())
                .to_pylist()
            )
            for path, content, mtime_ns in zip(
                batch["path"].to_pylist(), batch["content"], mtimes_ns
            ):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"The path {path!r} leaves the landing folder.")
                target_path = f"{base_path}/{re.sub(UNSAFE_CHAR_PATTERN, lambda match: f'%{ord(match[0]):02X}', path)}"
                file_system.create_dir(target_path.rpartition("/")[0])
                with file_system.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                if file_system.type_name == "local":
                    os.utime(target_path, ns=(mtime_ns, mtime_ns))
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts_df = files_df.select("path", "modified_at", "content").mapInArrow(
        write_files, "files bigint"
    )
    return file_counts_df.agg(zeroifnull(F.sum("files"))).first()[0]
