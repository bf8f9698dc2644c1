"""List large folders recursively on the executors, including empty files that Spark omits."""

import re

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowtide.session import truncate_lineage
from rowtide.sources.names import HIDDEN_PATH_PATTERN, WRITER_MARKER_PATTERN
from rowtide.storage.files import Folder

FOLDERS_PER_TASK = 1000

_ENTRY_SCHEMA = (
    "path string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
)


def list_files(
    spark: SparkSession,
    folder: str,
    folders_per_task: int = FOLDERS_PER_TASK,
    only_hidden: bool = False,
) -> DataFrame:
    """List files recursively with their relative ``path``, ``modified_at`` and ``size_bytes``.

    ``hidden`` flags the files that Spark's readers skip. Only writer markers are excluded.
    Each task lists at most ``folders_per_task`` folders and returns the unvisited ones, which are
    repartitioned across the cluster for the next pass.
    """
    root_uri = Folder(spark, folder).uri
    arrow_schema = pa.schema(
        [
            ("path", pa.string()),
            ("modified_at", pa.timestamp("us")),
            ("size_bytes", pa.int64()),
            ("is_folder", pa.bool_()),
        ]
    )

    def walk_folders(batches):
        file_system, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        folder_queue = [path for batch in batches for path in batch["path"].to_pylist()]
        num_visited = 0
        # A landing zone that is a single file has no children to list.
        if file_system.get_file_info(base_path).is_file:
            folder_queue = []
        while num_visited < min(len(folder_queue), folders_per_task):
            selector = pyarrow.fs.FileSelector(
                f"{base_path}/{folder_queue[num_visited]}".rstrip("/")
            )
            num_visited += 1
            file_rows = []
            for entry in file_system.get_file_info(selector):
                if re.fullmatch(WRITER_MARKER_PATTERN, entry.base_name):
                    continue
                path = entry.path[len(base_path) + 1 :]
                if entry.is_file:
                    file_rows.append((path, entry.mtime_ns // 1000, entry.size, False))
                else:
                    folder_queue.append(path)
            if file_rows:
                yield pa.record_batch(list(zip(*file_rows)), schema=arrow_schema)
        unvisited_folders = [
            {"path": path, "is_folder": True} for path in folder_queue[num_visited:]
        ]
        yield pa.RecordBatch.from_pylist(unvisited_folders, schema=arrow_schema)

    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    listing_df = None
    while True:
        entries_df = folders_df.mapInArrow(walk_folders, _ENTRY_SCHEMA).withColumn(
            "hidden", col("path").rlike(HIDDEN_PATH_PATTERN)
        )
        entries_df = truncate_lineage(
            entries_df.filter("is_folder OR hidden") if only_hidden else entries_df
        )
        listing_df = (
            entries_df if listing_df is None else listing_df.unionByName(entries_df)
        )
        folders_df = entries_df.filter("is_folder").select("path")
        if folders_df.isEmpty():
            return listing_df.filter(~col("is_folder")).drop("is_folder")
        folders_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
