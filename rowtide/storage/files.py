"""File system operations used by tables, for any file system that Spark can access."""

import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        qualified_path = self._fs.makeQualified(root)
        self.path: str = qualified_path.toString()
        # Arrow-compatible URI, for tasks that access files directly.
        self.uri = re.sub(r"^s3[an]:", "s3:", qualified_path.toUri().toASCIIString())
        self._published: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """A short identifier made of the folder's base name and a checksum of its path."""
        return f"{self.path.rpartition('/')[2]}-{zlib.crc32(self.path.encode()):08x}"

    def java_uri(self, name: str):
        """Return a subfolder's Java URI, as used by the Spark catalog."""
        return self._at(name).toUri()

    def create(self, name: str = "") -> None:
        """Create the folder or a subfolder if it does not exist."""
        if not self.exists(name):
            self._fs.mkdirs(self._at(name))

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths matching a glob pattern whose segments may end in ``*``."""
        matches = [""] if self.exists("") else []
        for segment in pattern.split("/"):
            if segment.endswith("*"):
                entries = (
                    (parent, child)
                    for parent in matches
                    for child in self.children(parent)
                )
                matches = [
                    f"{parent}/{child}"
                    for parent, child in entries
                    if child.startswith(segment[:-1])
                ]
            else:
                matches = list(
                    filter(self.exists, (f"{name}/{segment}" for name in matches))
                )
        return [name[1:] for name in matches]

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in a subfolder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        with closing(self._fs.create(self._at(name))) as stream:
            stream.write(text.encode())

    def mark(self, name: str) -> None:
        """Create an empty marker file that this instance can later ``discard``."""
        self.write_text(name, "")
        self._published.add(name)

    def set_modified(self, name: str, epoch_ms: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._at(name), epoch_ms, -1)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new staging folder name that Spark readers ignore; delete it unless published."""
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._at(staging_dir), True)

    def publish(self, staging_dir: str, name: str) -> bool:
        """Atomically rename a staging folder to ``name``. Return False if it already exists."""
        if self.exists(name):
            return False
        if not self._fs.rename(self._at(staging_dir), self._at(name)):
            raise OSError(f"Could not rename {self.path}/{staging_dir} to {name}.")
        # If the target was created concurrently, the rename moves the source inside it instead.
        if self.exists(f"{name}/{staging_dir}"):
            self._fs.rename(self._at(f"{name}/{staging_dir}"), self._at(staging_dir))
            return False
        self._published.add(name)
        return True

    def discard(self, name: str) -> bool:
        """Delete a path, but only if this instance created it or its top-level folder."""
        is_owned = not self._published.isdisjoint((name, name.partition("/")[0]))
        return is_owned and self._fs.delete(self._at(name), True)

    def move(self, name: str, target_dir: str) -> None:
        """Move a subfolder into ``target_dir``."""
        self.create(target_dir)
        self._fs.rename(self._at(name), self._at(f"{target_dir}/{name}"))
