"""Progress markers that prevent cleanup of folders a table's long-lived readers still need."""

from urllib.parse import quote

from rowtide.storage.files import Folder

_MARKERS_FOLDER = "_readers"


class ReaderRegistry:
    """Tracks the version that each stream, derived table and catalog entry has reached.

    A marker is an empty file named ``<reader>/<version>``, so it is never seen partially written.
    """

    def __init__(self, table_folder: Folder):
        self._folder = table_folder

    def reached(self, reader: str) -> int | None:
        """Return the latest version recorded for a reader, or None if there is none."""
        return max(self._numbers(quote(reader, safe="")), default=None)

    def note(self, reader: str, version: int) -> None:
        """Record that a reader no longer needs data superseded at or before ``version``."""
        encoded_name = quote(reader, safe="")
        recorded_versions = self._numbers(encoded_name)
        if version > max(recorded_versions, default=-1):
            self._folder.mark(f"{_MARKERS_FOLDER}/{encoded_name}/{version}")
            for stale_version in recorded_versions:
                self._folder.discard(
                    f"{_MARKERS_FOLDER}/{encoded_name}/{stale_version}"
                )

    def oldest(self, latest_version: int) -> int:
        """Return the slowest reader's version, or ``latest_version`` if there are no readers."""
        encoded_names = (
            self._folder.children(_MARKERS_FOLDER)
            if self._folder.exists(_MARKERS_FOLDER)
            else []
        )
        return min(
            (max(self._numbers(name), default=0) for name in encoded_names),
            default=latest_version,
        )

    def _numbers(self, encoded_name: str) -> list[int]:
        marker_dir = f"{_MARKERS_FOLDER}/{encoded_name}"
        return (
            list(map(int, self._folder.children(marker_dir)))
            if self._folder.exists(marker_dir)
            else []
        )
