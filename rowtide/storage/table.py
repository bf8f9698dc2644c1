"""A Parquet table with atomic, versioned commits.

Plain Parquet folders expose partially written batches and do not track which batches they contain.
Here each commit is staged in a hidden folder and published with a single rename::

    <table>/_version=7/commit.json
    <table>/_version=7/_origin=rewrite/_bucket=3/country_part=Norway/part-00000.parquet

``commit.json`` lists the folders that make up that version, and a read is a plain scan of them.
Published files are immutable, so readers and retried tasks see a consistent snapshot. The file
system must support atomic folder renames, as HDFS and hierarchical object stores do.
"""

import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from rowtide.functions.clock import DAY_MS, now_ms
from rowtide.functions.columns import align_to_schema, build_cast_exprs
from rowtide.operators.tally import MetricExpressions, ObservedMetrics
from rowtide.sources.file_stream import read_folder_stream
from rowtide.storage import labels
from rowtide.storage.buckets import SINGLE_BUCKET
from rowtide.storage.files import Folder
from rowtide.storage.readers import ReaderRegistry
from rowtide.storage.versions import (
    BUCKET_COLUMN,
    Batch,
    Commit,
    Part,
    Version,
    version_folder,
)

RESET_ALLOWED = "reset.allowed"
COMPACT_BELOW_BYTES = 1 << 30
# How long a stream tracks a file name after the file is written. No load takes this long to commit.
LOAD_RETENTION = "7d"

_LOG = logging.getLogger(__name__)
_COMMIT_FILE = "commit.json"
_PAST = "_past"
_HISTORY_SCHEMA = (
    "number int, generation int, operation string, batch bigint, counts map<string,bigint>, "
    "started_ms bigint, committed_ms bigint"
)


class ResetRefusedError(RuntimeError):
    """Raised on an attempt to reset a table that is protected against resets."""


class WriteConflictError(RuntimeError):
    """Raised when a concurrent write conflicts with this commit."""


class Table:
    """A table that is appended to or rewritten, exactly once per batch.

    Files are partitioned by the ``bucket_by`` expression and then by the string column
    ``partition_by``, with a separate partition for rows matching ``hidden_when``. Each file is
    sorted by ``sort_by``.

    A superseded folder is deleted after ``retention_ms`` if this instance wrote it and none of the
    table's ``readers`` still needs it. ``append`` and ``replace`` forward extra keyword arguments
    to ``commit``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        bucket_by: str | None = None,
        partition_by: str | None = None,
        hidden_when: str = "false",
        sort_by: str | None = None,
        properties: Mapping[str, str] | None = None,
        retention_ms: int = DAY_MS,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.readers = ReaderRegistry(self.folder)
        # Callbacks, keyed by name, that run after every commit made by this instance.
        self.listeners: dict[str, Callable[[], object]] = {}
        self.partition_by = partition_by
        self.retention_ms = retention_ms
        self._hidden_when = hidden_when
        self._sort_by = sort_by
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self._empty = Version(
            bucket_by=bucket_by,
            schemas=(declared_schema.toNullable().json(),),
            properties=dict(properties or {}),
        )
        self._latest = self._empty
        self._superseded: list[tuple[int, int, Part]] = []
        self._clearing = threading.RLock()

    def version(self, number: int) -> Version:
        """Return the metadata of a version. Version 0 is the table before its first commit."""
        if number == 0:
            return self._empty
        return Version.from_json(
            self.folder.read_text(f"{self._found(number)}/{_COMMIT_FILE}")
        )

    def current(self) -> Version:
        """Return the latest version, using exponential search to avoid listing the full history."""
        latest = self._latest
        number, step = latest.number, 1
        while step:
            if self._found(number + step):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != latest.number:
            latest = self._latest = self.version(number)
        return latest

    @property
    def label_column(self) -> str:
        """The name of the partition column that holds the encoded ``partition_by`` value."""
        return f"{self.partition_by}_part"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream writing to this table. A reset changes it."""
        return f"{self.folder.path}/_checkpoints/{self.current().generation}/{name}"

    def history(self) -> DataFrame:
        """Return one row per commit with its operation, batch, counts and timestamps."""
        if self.current().number == 0:
            return self.spark.createDataFrame([], _HISTORY_SCHEMA)
        prefixes = ["", f"{_PAST}/"] if self.folder.exists(_PAST) else [""]
        commit_paths = [
            f"{self.folder.path}/{prefix}{version_folder('*')}/{_COMMIT_FILE}"
            for prefix in prefixes
        ]
        return self.spark.read.schema(_HISTORY_SCHEMA).json(commit_paths)

    def read(
        self, version: Version | None = None, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally restricted to the given parts."""
        version = version or self.current()
        return self._scan(version, version.parts if parts is None else parts, "")

    def read_partition(self, value: str | None) -> DataFrame:
        """Read the rows for one ``partition_by`` value, scanning only that partition's folders."""
        version = self.current()
        label = self.spark.range(1).select(labels.encode_label(lit(value))).first()[0]
        subpath = f"/{self.label_column}={label}"
        parts = [
            part for part in version.parts if self.folder.exists(part.folder + subpath)
        ]
        return self._scan(version, parts, subpath)

    def parts_near(self, rows: DataFrame, version: Version | None = None) -> list[Part]:
        """Return the parts of the buckets that ``rows`` fall in."""
        version = version or self.current()
        if not version.parts or version.bucket_by in (None, SINGLE_BUCKET):
            return list(version.parts)
        bucket_rows = rows.select(expr(version.bucket_by)).distinct().collect()
        return version.parts_of({bucket for (bucket,) in bucket_rows})

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the buckets that ``rows`` fall in."""
        version = self.current()
        return self.read(version, self.parts_near(rows, version))

    def read_stream(
        self,
        files_per_batch: int | None = None,
        schema: StructType | None = None,
        extra_columns: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Stream the appended rows. Only committed loads are read, never compaction output.

        ``extra_columns`` may reference the file ``_metadata`` column.
        """
        version = self.current()
        load_glob = (
            f"{self.folder.path}/{version_folder('*')}/_origin={version.load_origin}"
        )
        schema = schema or version.schema()
        limits = (files_per_batch, LOAD_RETENTION)
        return read_folder_stream(
            self.spark, load_glob, "parquet", schema, *limits, extra=extra_columns
        )

    def create(self) -> Version:
        """Create the empty table with its schema and properties if it does not exist."""
        base = self.current()
        return base if base.number else self.commit(Commit("create", base))

    def append(
        self, rows: DataFrame, batch: Batch | None = None, **commit_options
    ) -> Version:
        """Append rows. Replaying a committed batch is a no-op."""
        return self.commit(
            Commit("append", self.current(), batch=batch), rows, **commit_options
        )

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        base: Version | None = None,
        **commit_options,
    ) -> Version:
        """Atomically overwrite the table. Pass ``base`` if ``rows`` derive from that version."""
        base = base or self.current()
        replace_commit = Commit(
            "replace", base, base.parts, batch, sets={"removed_in": base.number + 1}
        )
        return self.commit(replace_commit, rows, **commit_options)

    def compact(
        self, below_bytes: int = COMPACT_BELOW_BYTES, min_parts: int = 2
    ) -> Version:
        """Compact each bucket's small parts into one if there are at least ``min_parts``.

        Appends and streams can run concurrently.
        """
        base = self.current()
        small_parts_by_bucket = defaultdict(list)
        for part in base.parts:
            if part.size_bytes < below_bytes:
                small_parts_by_bucket[part.bucket].append(part)
        parts = [
            part
            for group in small_parts_by_bucket.values()
            if len(group) >= min_parts
            for part in group
        ]
        if not parts:
            return base
        return self.commit(
            Commit("compact", base, parts), self.read(base, parts).hint("rebalance")
        )

    def alter(self, schema: StructType) -> Version:
        """Add or widen columns without rewriting files. Older rows are aligned on read."""
        base = self.current()
        schemas = (*base.schemas, schema.toNullable().json())
        return self.commit(Commit("alter", base, sets={"schemas": schemas}))

    def check_resettable(self) -> None:
        """Raise ``ResetRefusedError`` if the stored table properties disallow resets."""
        if self.current().properties.get(RESET_ALLOWED) == "false":
            raise ResetRefusedError(
                f"The table at {self.folder.path} has {RESET_ALLOWED}=false and refuses a full "
                "refresh. Ordinary runs keep it up to date."
            )

    def reset(self) -> Version:
        """Start a new generation with no rows, stream progress or schema changes.

        It uses this instance's ``bucket_by``, so rebuild the table to change its bucketing.
        """
        self.check_resettable()
        base = self.current()
        reset_fields = (
            "rewritten_in",
            "bucket_by",
            "schemas",
            "progress",
            "void_through",
        )
        version_updates = {name: getattr(self._empty, name) for name in reset_fields}
        version_updates |= {
            "generation": base.generation + 1,
            "removed_in": base.number + 1,
        }
        return self.commit(Commit("reset", base, base.parts, sets=version_updates))

    def commit(
        self,
        commit: Commit,
        rows: DataFrame | None = None,
        measures: MetricExpressions | None = None,
        keep: str = "true",
    ) -> Version:
        """Write and publish the rows matching ``keep``, unless the batch is already committed.

        The commit records ``measures`` over all input rows, including those filtered out.
        """
        if commit.base.includes(commit.batch):
            return commit.base
        with self.folder.staging() as staging_dir:
            target_dir, metrics, bucket_sizes = (
                f"{staging_dir}/_origin={commit.origin}",
                {},
                {},
            )
            if rows is not None:
                metrics = self._write(
                    rows, commit.base, target_dir, measures or {}, keep
                )
                bucket_sizes = (
                    self._sizes(target_dir, commit.base) if metrics["written"] else {}
                )
            version = self._publish(staging_dir, commit, bucket_sizes, metrics)
        _LOG.info("%s: %s %s", self.folder.path, commit.operation, version.counts)
        with self._clearing:
            self._superseded += [
                (version.number, now_ms(), part) for part in commit.replaced
            ]
            for listener in self.listeners.values():
                listener()
            self.clear()
        return version

    def clear(self, retention_ms: int | None = None) -> None:
        """Delete superseded folders written by this instance once their retention has expired.

        Commits with no data folders left are archived, so streams do not list the full history.
        """
        cutoff_ms = now_ms() - (
            self.retention_ms if retention_ms is None else retention_ms
        )
        with self._clearing:
            if not self._superseded or self._superseded[0][1] > cutoff_ms:
                return
            min_reader_version = self.readers.oldest(self.current().number)
            pending = []
            for superseded_in, superseded_ms, part in self._superseded:
                if superseded_in > min_reader_version or superseded_ms > cutoff_ms:
                    pending.append((superseded_in, superseded_ms, part))
                elif self.folder.discard(part.folder) and not self._data_folders(
                    part.number
                ):
                    self.folder.move(version_folder(part.number), _PAST)
            self._superseded = pending

    def superseded_folders(self, for_all_readers: bool = True) -> list[str]:
        """List the data folders that are no longer in use, for a retention job to delete."""
        oldest_version = self.current()
        if for_all_readers:
            oldest_version = self.version(self.readers.oldest(oldest_version.number))
        referenced_folders = {part.folder for part in oldest_version.parts}
        return sorted(
            f"{self.folder.path}/{folder}"
            for folder in self._data_folders("*")
            if folder not in referenced_folders
            and int(folder.split("/")[0].split("=")[1]) <= oldest_version.number
        )

    def _found(self, number: int) -> str | None:
        """Return the relative path of a commit's folder, or None if there is no such commit."""
        candidate_paths = version_folder(number), f"{_PAST}/{version_folder(number)}"
        return next(filter(self.folder.exists, candidate_paths), None)

    def _data_folders(self, number: int | str) -> list[str]:
        bucket_glob = f"/{BUCKET_COLUMN}=*" if self.current().bucket_by else ""
        return self.folder.matching(f"{version_folder(number)}/_origin=*{bucket_glob}")

    def _scan(self, version: Version, parts: Sequence[Part], subpath: str) -> DataFrame:
        """Read the parts, or ``subpath`` within each, aligned to the version's schema."""
        schema = version.schema()
        paths_by_schema = defaultdict(list)
        for part in parts:
            paths_by_schema[part.schema_index].append(
                f"{self.folder.path}/{part.folder}{subpath}"
            )
        if not paths_by_schema:
            return self.spark.sql(
                f"SELECT {', '.join(build_cast_exprs([], schema))} WHERE false"
            )
        scans = (
            self.spark.read.schema(version.schema(index)).parquet(
                *paths, recursiveFileLookup=True
            )
            for index, paths in paths_by_schema.items()
        )
        return reduce(
            DataFrame.union, (align_to_schema(scan, schema) for scan in scans)
        )

    def _write(
        self,
        rows: DataFrame,
        base: Version,
        target_dir: str,
        measures: MetricExpressions,
        keep: str,
    ) -> dict[str, int]:
        """Write rows as partitioned Parquet and return the metrics observed during the write."""
        partition_columns = (
            {BUCKET_COLUMN: expr(base.bucket_by)} if base.bucket_by else {}
        )
        if self.partition_by:
            label = labels.encode_label(col(self.partition_by))
            hidden_label = when(expr(self._hidden_when), labels.HIDDEN_LABEL)
            partition_columns[self.label_column] = hidden_label.otherwise(label)
        rows = rows.withColumns(partition_columns)
        if partition_columns:
            # Unlike repartition, rebalance splits skewed partitions. It also limits how much each
            # write task sorts, whereas a scan can assign millions of rows to a single task.
            rows = rows.hint("rebalance", *partition_columns)
        observation = ObservedMetrics(
            rows, {**measures, "written": f"count_if({keep})"}
        )
        rows = observation.rows.filter(keep)
        if self._sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, self._sort_by)
        writer = align_to_schema(
            rows, base.schema(), *partition_columns
        ).write.partitionBy(*partition_columns)
        writer.parquet(f"{self.folder.path}/{target_dir}")
        return observation.result()

    def _sizes(self, target_dir: str, base: Version) -> dict[int | None, int]:
        """Return the number of bytes written to each bucket."""
        if not base.bucket_by:
            return {None: self.folder.size(target_dir)}
        folders = self.folder.matching(f"{target_dir}/{BUCKET_COLUMN}=*")
        return {
            int(folder.rpartition("=")[2]): self.folder.size(folder)
            for folder in folders
        }

    def _publish(
        self, staging_dir: str, commit: Commit, bucket_sizes: dict, metrics: dict
    ) -> Version:
        """Publish a staged commit as the next version, retrying if another writer claims it."""
        while commit.can_follow(latest := self.current()):
            version = commit.applied_to(latest, bucket_sizes, metrics)
            self.folder.write_text(f"{staging_dir}/{_COMMIT_FILE}", version.to_json())
            if self.folder.publish(staging_dir, version_folder(version.number)):
                self._latest = version
                return version
        raise WriteConflictError(
            f"{self.folder.path} changed during the {commit.operation}."
        )
