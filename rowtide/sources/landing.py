"""Read change records from a landing zone, a nested folder of Parquet or JSON files.

A JSON file is either a single array of records or JSON Lines, and a folder may mix the two.
Spark's JSON reader needs to know the layout in advance, so small files are read whole and split
here. Large files are first split into chunks, which are then treated like small files.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split,
    substr,
    unix_millis,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from rowtide.functions import json_values
from rowtide.functions.clock import epoch_ms_to_timestamp
from rowtide.schemas import ENVELOPE
from rowtide.sources.file_stream import UNLIMITED_FILE_AGE, read_folder_stream
from rowtide.sources.large_files import read_in_chunks
from rowtide.sources.listing import list_files
from rowtide.storage.files import Folder

FORMATS = ("json", "parquet")
FAULTS = ("broken_array", "bad_element", "bad_line")
# Maximum size of a file that a single task reads and parses as one value.
SPREAD_ABOVE_BYTES = 8 << 20
# Spark collects the names and sizes of a batch's files as one result, which must stay small.
FILES_PER_BATCH = 10_000

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class LandingZone:
    """The location, format and micro-batch size of incoming change files.

    Batches default to at most ``FILES_PER_BATCH`` files, so a backlog spans several batches.
    A stream tracks the names of the files within ``max_file_age`` of the newest and skips older
    ones. Like all Spark readers, it treats names starting with ``.`` or ``_`` as uploads in
    progress. In an ``escaped`` zone the names are percent-encoded, so no file is hidden.
    """

    folder: str
    file_format: str = "json"
    files_per_batch: int | None = None
    max_file_age: str = UNLIMITED_FILE_AGE
    escaped: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"The landing format must be in {FORMATS}, not {self.file_format!r}."
            )

    def listing(self, spark: SparkSession, only_hidden: bool = False) -> DataFrame:
        """List all files, including empty and hidden ones, with the ``list_files`` schema."""
        Folder(spark, self.folder).create()
        files_df = list_files(spark, self.folder, only_hidden=only_hidden)
        return files_df.withColumn("path", self._given(col("path")))

    def paths(self, spark: SparkSession) -> DataFrame:
        """Return the ``path`` of every loadable file without opening any of them."""
        return self._load(spark, "binaryFile", _BINARY_FILE).select("path")

    def files(
        self,
        spark: SparkSession,
        stream: bool = False,
        only: DataFrame | None = None,
        numbered: bool = False,
    ) -> DataFrame:
        """Read the non-empty files as chunks, in the format of ``large_files.read_in_chunks``.

        Each chunk has its file's relative ``path`` and ``modified_at``. A small file is one chunk.
        """
        files_df = self._load(spark, "binaryFile", _BINARY_FILE, stream, only).select(
            "path",
            "stored_path",
            epoch_ms_to_timestamp(unix_millis("modificationTime")).alias("modified_at"),
            "size",
            col("content").cast("string"),
        )
        # Hadoop's local file system cannot open a file name containing a colon.
        needs_chunked_read = (col("size") > SPREAD_ABOVE_BYTES) | col(
            "stored_path"
        ).contains(":")
        large_files_df = files_df.filter(needs_chunked_read).drop("content")
        chunks_df = read_in_chunks(
            large_files_df, Folder(spark, self.folder).uri, numbered
        )
        digest = concat(lit("0 "), sha2("content", 256))
        small_files_df = _as_single_chunk(
            files_df.filter(~needs_chunked_read)
        ).withColumn("digest", digest)
        return small_files_df.unionByName(chunks_df).drop("stored_path", "size")

    def envelopes(
        self,
        spark: SparkSession,
        stream: bool = False,
        schema: StructType = ENVELOPE,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read the typed records, projected to ``schema``, with their source file's ``path``.

        JSON input adds a ``fault`` column, which is set for each entry that is not a valid record.
        ``only`` restricts the result to the files listed in its ``path`` column.
        """
        if self.file_format == "parquet":
            return self._load(spark, "parquet", schema, stream, only).drop(
                "stored_path", "size"
            )
        return parse_json_envelopes(self.files(spark, stream, only), schema)

    def _load(
        self,
        spark: SparkSession,
        file_format: str,
        schema: StructType | str,
        stream: bool = False,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Load the rows with their source file's ``path``, ``stored_path`` and ``size``."""
        root = Folder(spark, self.folder)
        root.create()
        file_uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
        stored_path = substr(
            _strip_uri_scheme(file_uri), length(_strip_uri_scheme(lit(root.path))) + 2
        )
        size = col("_metadata.file_size")
        metadata_columns = {
            "path": self._given(stored_path),
            "stored_path": stored_path,
            "size": size,
        }
        if stream:
            limits = self.files_per_batch or FILES_PER_BATCH, self.max_file_age
            df = read_folder_stream(
                spark, self.folder, file_format, schema, *limits, extra=metadata_columns
            )
        else:
            df = spark.read.load(
                self.folder, file_format, schema, recursiveFileLookup=True
            )
            df = df.withColumns(metadata_columns)
        return df if only is None else df.join(only, "path", "left_semi")

    def _given(self, stored_path: Column) -> Column:
        return url_decode(stored_path) if self.escaped else stored_path


def _strip_uri_scheme(uri: Column) -> Column:
    return regexp_replace(uri, r"^[^:/]+:/+", "")


def layout() -> Column:
    """Detect the JSON layout of ``content`` from its first non-whitespace character."""
    first_char = regexp_extract("content", r"\S", 0)
    return (
        when(first_char == "", "empty")
        .when(first_char == "[", "array")
        .otherwise("lines")
    )


def _as_single_chunk(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"layout": layout(), "start": lit(0), "skipped": lit(0), "unparsed": lit(False)}
    )


def split_entries(
    files: DataFrame, parse: Callable[[str], Column], keep_blank: bool = False
) -> DataFrame:
    """Split the ``content`` of each file or chunk into its array elements or non-blank lines.

    If whole files have a ``size`` column, entries of large ones are repartitioned before parsing.
    Each entry keeps the file's other columns and adds its ``text`` and 1-based ``position``.
    ``parse`` converts the text to a ``record``; if that is null, ``fault`` gives the error type.
    A malformed array yields a single entry at position 0, taken from its first chunk.

    With ``keep_blank``, blank lines, empty arrays and the remaining chunks of a malformed array
    yield entries with a null ``record`` and ``fault``, so no file or text is lost.
    """
    if "layout" not in files.columns:
        files = _as_single_chunk(files)
    passthrough_columns = [
        name for name in files.columns if name not in ("size", "content")
    ]
    if "size" in files.columns:
        is_large = col("size") > SPREAD_ABOVE_BYTES
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = _split_content(
            files.filter(is_large), passthrough_columns
        ).repartition(parallelism, "index")
        entries_df = _split_content(files.filter(~is_large), passthrough_columns).union(
            repartitioned_df
        )
    else:
        entries_df = _split_content(files, passthrough_columns)
    in_array = col("in_array")
    is_malformed = col("broken")
    text = col("text")
    is_entry = (
        when(is_malformed, col("start") == 0)
        .when(in_array, col("index").isNotNull())
        .otherwise(text.rlike(r"\S"))
    )
    if not keep_blank:
        entries_df = entries_df.filter(is_entry)
    fault = (
        when(is_malformed, "broken_array")
        .when(in_array, "bad_element")
        .otherwise("bad_line")
    )
    position = when(is_malformed, 0).otherwise(col("skipped") + col("index") + 1)
    return json_values.with_parsed_column(entries_df, "record", parse("text")).select(
        *passthrough_columns,
        position.cast("bigint").alias("position"),
        "text",
        "record",
        when(col("record").isNull() & is_entry, fault).alias("fault"),
    )


def _split_content(files: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    # A chunk of a malformed array may happen to be a valid array on its own.
    entries = when(col("unparsed"), None)
    entries = entries.when(col("in_array"), json_values.array_elements("content"))
    return (
        files.withColumn("in_array", col("layout") == "array")
        .withColumn("parts", entries.otherwise(split("content", r"\r?\n")))
        .withColumns(
            {
                "broken": col("parts").isNull(),
                "parts": coalesce("parts", array("content")),
            }
        )
        .select(
            *passthrough_columns,
            "in_array",
            "broken",
            posexplode_outer("parts").alias("index", "text"),
        )
    )


def parse_entries(
    files: DataFrame, schema: StructType, keep_blank: bool = False
) -> DataFrame:
    """Split files into entries and parse each with ``schema``. An empty schema only checks syntax."""
    return split_entries(
        files, lambda text: json_values.decode_object(text, schema), keep_blank
    )


def parse_json_envelopes(files: DataFrame, schema: StructType = ENVELOPE) -> DataFrame:
    """Return one row per entry with its ``path`` and typed fields, or nulls and a ``fault``."""
    return parse_entries(files, schema).select("record.*", "path", "fault")


def repair_malformed_arrays(files: DataFrame) -> DataFrame:
    """Return the malformed array files, each truncated to the elements before its first error.

    Ingestion skips these files entirely, even though an interrupted upload corrupts only the end.
    """
    is_malformed = (layout() == "array") & json_values.array_elements(
        "content"
    ).isNull()
    return json_values.with_parsed_column(
        files.filter(is_malformed),
        "content",
        json_values.repair_truncated_array("content"),
    )
