"""A persistent index of a store's files, so that jobs can avoid repeating a full listing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from sessionveil.operators.ordered import latest_per_key
from sessionveil.sinks.versioned import VersionedTable
from sessionveil.sources.listing import list_files
from sessionveil.storage import Location, checkpoint

COLUMNS = ("file_path", "modified_at", "content_bytes")
_INDEX_SCHEMA = (
    "file_path string, modified_at timestamp, content_bytes bigint, version bigint"
)


def stamp() -> Column:
    """Return a file's fingerprint: the modification time and size reported by a listing."""
    return struct("modified_at", "content_bytes")


def has_file_changed() -> Column:
    """Check whether a file's fingerprint differs from ``before``, even if older or smaller."""
    return ~stamp().eqNullSafe(col("before"))


class FileIndex:
    """Tracks the last seen ``modified_at`` and ``content_bytes`` for each path.

    The index is updated incrementally from the requested folders, such as today's, and stores only
    their changes. Bronze files are never deleted, so entries are never removed.
    """

    def __init__(self, location: Location):
        self._table = VersionedTable(location, _INDEX_SCHEMA, _get_latest_per_file)

    def read(self) -> DataFrame:
        return self._table.read().select(*COLUMNS)

    def extend(self, store: Location, folders: Sequence[str]) -> DataFrame:
        """List only ``folders``, then index and return their new and modified files."""
        changed_files = self.changed_in(store, folders).select(*COLUMNS)
        if not changed_files.isEmpty():
            self.note(changed_files)
        return changed_files

    def changed_in(self, store: Location, folders: Sequence[str]) -> DataFrame:
        """Find new or modified files in ``folders``, with the indexed fingerprint in ``before``."""
        prefix_filters = (
            col("file_path").startswith(folder.strip("/")) for folder in folders
        )
        indexed_files = self.read().filter(reduce(or_, prefix_filters, lit(False)))
        previous_fingerprints = indexed_files.select(
            "file_path", stamp().alias("before")
        )
        listed_files = list_files(store, folders).join(
            previous_fingerprints, "file_path", "left"
        )
        return checkpoint(listed_files.filter(has_file_changed()))

    def note(self, files: DataFrame) -> None:
        """Commit the fingerprints of ``files`` as the next version. Paths must be unique."""
        version = self.next_version()
        self._table.commit(
            version, files.select(*COLUMNS, expr(f"{version}L AS version"))
        )

    def next_version(self) -> int:
        return self._table.next_version()


def _get_latest_per_file(rows: DataFrame) -> DataFrame:
    # Sort by path so that reads filtered by folder can skip most of a stored snapshot.
    return latest_per_key(rows, ["file_path"], "version").sortWithinPartitions(
        "file_path"
    )
