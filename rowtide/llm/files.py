"""Read and write folders of files in formats that Spark has no writer for.

Each task writes one uniquely named file. A manifest, written last, lists the files from successful
task attempts, so orphaned files from a lost executor are never read.
"""

import json
import uuid
from collections.abc import Callable
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rowtide.llm.arrays import Batches
from rowtide.storage.files import Folder

MANIFEST = "manifest.json"


def write_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    write_fn: Callable[[Batches, pa.NativeFile], int],
) -> None:
    """Write each non-empty partition to a file using ``write_fn``, which returns the item count.

    The manifest records each file's ``name``, item count (``items``) and global ``start`` offset.
    """
    target = Folder(df.sparkSession, folder)
    if target.exists(MANIFEST):
        raise FileExistsError(f"{target.path} already holds a set of files.")
    target.create()
    uri = target.uri

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}{suffix}"
        with file_system.open_output_stream(
            f"{base_path}/{name}", None, 1 << 20
        ) as stream:
            item_count = write_fn(chain([first_batch], batches), stream)
        yield pa.record_batch({"name": [name], "items": [item_count]})

    written_files = df.mapInArrow(write_partition, "name string, items long").collect()
    entries, start = [], 0
    for name, item_count in sorted(written_files):
        entries.append({"name": name, "start": start, "items": item_count})
        start += item_count
    target.write_text(MANIFEST, json.dumps(entries, indent=1))


def read_files(
    spark: SparkSession,
    folder: str,
    read_fn: Callable[[pa.NativeFile, dict], Batches],
    schema: str,
) -> DataFrame:
    """Build a DataFrame by calling ``read_fn`` on each file and its manifest entry, one task each."""
    source = Folder(spark, folder)
    uri = source.uri
    entries = json.loads(source.read_text(MANIFEST))
    manifest = spark.sparkContext.broadcast(entries)

    def read_partition(batches: Batches) -> Batches:
        file_system, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            entry = manifest.value[file_index]
            with file_system.open_input_file(f"{base_path}/{entry['name']}") as stream:
                yield from read_fn(stream, entry)

    file_indices_df = spark.range(len(entries), numPartitions=max(len(entries), 1))
    return file_indices_df.mapInArrow(read_partition, schema)
