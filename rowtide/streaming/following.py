"""Table-to-table streaming that tracks reader progress so consumed loads can be cleaned up."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.functions.columns import align_to_schema
from rowtide.storage.files import Folder
from rowtide.storage.table import Table
from rowtide.storage.versions import Batch
from rowtide.streaming import runner


def file_version(path: Column | str) -> Column:
    """Extract the version of the commit that wrote a data file from its path."""
    return regexp_extract(path, r"/_version=(\d+)/_origin=", 1).cast("int")


def start_table_stream(
    source: Table,
    schema: StructType,
    target: Table,
    write_batch: Callable[[DataFrame, Batch], object],
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream ``source`` with ``schema``, committing each row to ``target`` once via ``write_batch``.

    The stream records its progress in the source table, so a compacted load is deleted only after
    all streams have consumed it. A stream that first starts after a compaction cannot rely on the
    old loads: it bootstraps from a snapshot in one batch, then reads later loads incrementally.
    """
    stream_name = f"loads-{source.current().generation}"
    reader = target.folder.name
    checkpoint = target.checkpoint(stream_name)
    source.readers.note(reader, 0)
    has_started = stream_name in target.current().progress or Folder(
        source.spark, checkpoint
    ).exists("")
    if not has_started and (snapshot := source.current()).rewritten_in:
        write_batch(
            align_to_schema(source.read(snapshot), schema),
            Batch(stream_name, snapshot.number),
        )
    snapshot_version = target.current().progress.get(stream_name, 0)
    source.readers.note(reader, snapshot_version)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        write_batch(batch_df.drop("_file", "_written"), batch)
        last_consumed = source.readers.reached(reader)
        latest = source.current()
        if latest.rewritten_in > last_consumed:
            consumed = _get_consumed_version(
                source, last_consumed, batch_df, is_whole=files_per_batch is None
            )
            source.readers.note(reader, consumed)

    metadata_fields = {
        "_file": "_metadata.file_path",
        "_written": "_metadata.file_modification_time",
    }
    metadata_cols = {name: col(field) for name, field in metadata_fields.items()}
    stream_df = source.read_stream(files_per_batch, schema, metadata_cols)
    if snapshot_version:
        stream_df = stream_df.filter(file_version("_file") > snapshot_version)
    return runner.start(stream_df, checkpoint, process_batch, interval)


def _get_consumed_version(
    source: Table, last_consumed: int, batch_df: DataFrame, is_whole: bool
) -> int:
    """Return the source version up to which all loads are consumed after this micro-batch.

    If ``is_whole``, the batch contains all files that were available. Otherwise it contains the oldest
    ones, and a load counts as consumed only if committed before the batch's newest file was written.
    """
    files = batch_df.select("_file", "_written").distinct()
    max_exprs = F.max(file_version("_file")), F.max(unix_millis("_written"))
    max_version, max_written_ms = files.agg(*max_exprs).first()
    for number in range(last_consumed + 1, source.current().number + 1):
        version = source.version(number)
        if version.operation == "append" and version.counts["written"]:
            if number > (max_version or 0) or not (
                is_whole or version.committed_ms < max_written_ms
            ):
                break
        last_consumed = number
    return last_consumed
