"""Metadata for a table version, and the commit that produces the next version."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql.types import StructType

from rowtide.functions.clock import now_ms

# The origin of files that compact or replace rows. Streams read only loads, which append rows.
REWRITE = "rewrite"
BUCKET_COLUMN = "_bucket"


class Batch(NamedTuple):
    """A numbered unit of work from one writer, such as a micro-batch of a streaming query."""

    writer: str
    number: int
    # Processing start time, if processing began before the commit was prepared.
    started_ms: int | None = None


@dataclass(frozen=True)
class Part:
    """The Parquet files written by one commit, limited to one bucket if the table is bucketed."""

    number: int
    origin: str
    bucket: int | None
    size_bytes: int
    # Index of the files' schema in the table's schema history.
    schema_index: int

    @property
    def folder(self) -> str:
        """The folder containing the files, relative to the table root."""
        folder = f"{version_folder(self.number)}/_origin={self.origin}"
        return (
            folder if self.bucket is None else f"{folder}/{BUCKET_COLUMN}={self.bucket}"
        )


@dataclass(frozen=True)
class Version:
    """A snapshot of a table's metadata after a commit, with a summary of that commit."""

    number: int = 0
    # Incremented on each reset. Streams and checkpoints are scoped to one generation.
    generation: int = 0
    # The latest commit in this generation that replaced any part.
    rewritten_in: int = 0
    # The latest commit that removed rows without replacing them with newer ones.
    removed_in: int = 0
    parts: tuple[Part, ...] = ()
    bucket_by: str | None = None
    # Schema history for this generation, as JSON, with the current schema last.
    schemas: tuple[str, ...] = ()
    properties: dict[str, str] = field(default_factory=dict)
    # The latest committed batch number for each writer.
    progress: dict[str, int] = field(default_factory=dict)
    # For a replica, the source log position up to which a truncate invalidated all changes.
    void_through: list | None = None
    # Custom metadata stored by the table's owner, preserved across resets.
    notes: dict[str, list] = field(default_factory=dict)

    operation: str | None = None
    batch: int | None = None
    counts: dict[str, int] = field(default_factory=dict)
    started_ms: int | None = None
    committed_ms: int | None = None

    @property
    def load_origin(self) -> str:
        """The origin of files appended in this generation."""
        return f"load-{self.generation}"

    def includes(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return batch is not None and self.progress.get(batch.writer, -1) >= batch.number

    def parts_of(self, buckets: Collection[int]) -> list[Part]:
        """Return the parts that belong to the given buckets."""
        return [part for part in self.parts if part.bucket in buckets]

    def schema(self, index: int = -1) -> StructType:
        """Return the schema at ``index`` in the schema history, by default the current one."""
        return StructType.fromJson(json.loads(self.schemas[index]))

    def to_json(self) -> str:
        """Serialize the version as a single line of JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Version":
        """Deserialize a version written by ``to_json``."""
        record = json.loads(text)
        record["parts"] = tuple(Part(**part) for part in record["parts"])
        record["schemas"] = tuple(record["schemas"])
        return cls(**record)


@dataclass(frozen=True)
class Commit:
    """An ``operation`` prepared against the ``base`` version, with the parts that it replaces."""

    operation: str
    base: Version
    replaced: Sequence[Part] = ()
    batch: Batch | None = None
    # Counts computed before the write.
    counts: Mapping[str, int] = field(default_factory=dict)
    # Additional fields to set on the new version.
    sets: Mapping[str, object] = field(default_factory=dict)
    prepared_ms: int = field(default_factory=now_ms)

    @property
    def origin(self) -> str:
        """The origin of the files that the commit writes."""
        return self.base.load_origin if self.operation == "append" else REWRITE

    def can_follow(self, latest: Version) -> bool:
        """Return whether this commit can be applied on top of ``latest`` without a conflict.

        A commit derived from the table's rows conflicts with any concurrent commit.
        """
        return latest == self.base or (
            self.operation in ("append", "compact", "alter", "inspect")
            and latest.generation == self.base.generation
            and latest.notes == self.base.notes
            and (self.operation != "alter" or latest.schemas == self.base.schemas)
            and not latest.includes(self.batch)
            and set(self.replaced) <= set(latest.parts)
        )

    def applied_to(
        self,
        latest: Version,
        bucket_sizes: Mapping[int | None, int],
        metrics: Mapping[str, int],
    ) -> Version:
        """Build the next version, given the bytes written per bucket and the write metrics."""
        batch = self.batch
        number = latest.number + 1
        replaced_parts = set(self.replaced)
        schema_index = len(self.base.schemas) - 1
        added_parts = (
            Part(number, self.origin, *bucket_and_size, schema_index)
            for bucket_and_size in bucket_sizes.items()
        )
        version = replace(
            latest,
            number=number,
            rewritten_in=number if replaced_parts else latest.rewritten_in,
            parts=(
                *(part for part in latest.parts if part not in replaced_parts),
                *added_parts,
            ),
            progress=latest.progress | ({batch.writer: batch.number} if batch else {}),
            operation=self.operation,
            batch=batch.number if batch else None,
            counts={**self.counts, **metrics},
            started_ms=(
                batch.started_ms if batch and batch.started_ms else self.prepared_ms
            ),
            committed_ms=now_ms(),
        )
        return replace(version, **self.sets)


def version_folder(number: int | str) -> str:
    """Return a commit's folder name. Spark reads ``key=value`` folders despite a leading ``_``."""
    return f"_version={number}"
