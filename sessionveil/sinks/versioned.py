"""Parquet tables that are updated by appending immutable folders."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sessionveil.storage import Location, scratch_folder


class _TableState(NamedTuple):
    """The latest snapshot and the changes committed after it."""

    folders: list[Location]
    next_version: int
    is_merged: bool


class VersionedTable:
    """A table built from commits numbered from 0, such as the micro-batches of a stream.

    The table is merge-on-read: a commit stores only its own rows under ``changes/``, and readers
    combine them with ``merge_fn``, whose result must not depend on how its input was previously
    merged. Every ``snapshot_every`` commits, the full table is written to ``snapshots/`` instead,
    to keep reads cheap.

    A folder becomes visible once it is marked complete, so an interrupted commit leaves the
    previous state readable and retries are idempotent. Concurrent writers are not supported.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        snapshot_every: int = 16,
    ):
        self._changes = location / "changes"
        self._snapshots = location / "snapshots"
        self._spark = location.spark
        self._schema = schema
        self._merge = merge_fn
        self._snapshot_every = snapshot_every
        self._seen_snapshot = 0

    def next_version(self) -> int:
        return self._state().next_version

    def read(self) -> DataFrame:
        """Read the table as of its latest complete commit."""
        state = self._state()
        return self._load(state) if state.is_merged else self._merge(self._load(state))

    def read_commit(self, version: int) -> DataFrame:
        """Read a commit's changes, or the full table if the commit was a snapshot."""
        folder = self._snapshots if self._has_snapshot(version) else self._changes
        return (folder / _format_version(version)).read(self._schema)

    def commit(self, version: int, changes: DataFrame) -> bool:
        """Commit ``changes``, which must be pre-merged. Returns False if the version exists."""
        state = self._state()
        if version < state.next_version:
            return False
        if version > state.next_version:
            raise ValueError(
                f"{self._changes} needs version {state.next_version}, not {version}"
            )
        if version % self._snapshot_every:
            (self._changes / _format_version(version)).save(changes)
        else:
            snapshot = (
                self._merge(self._load(state).unionByName(changes))
                if version
                else changes
            )
            (self._snapshots / _format_version(version)).save(snapshot)
        return True

    def commit_each(self, changes: DataFrame, partition_col: str) -> int:
        """Commit once per ``partition_col`` value, in lexicographic order, and return the count.

        A single job stages the rows for all commits, and the partitions are then moved into place
        sequentially. They remain under ``changes/``, where ``logged_changes`` reads them, and a
        snapshot is written if enough commits have accumulated.
        """
        first_version = self.next_version()
        with scratch_folder(self._spark, inside=self._changes) as staging:
            staging.save(
                changes.hint("rebalance", partition_col), partitionBy=partition_col
            )
            partitions = staging.names(f"{partition_col}=")
            for version, partition in enumerate(partitions, start=first_version):
                (staging / partition).mark_complete()
                (staging / partition).move_to(self._changes / _format_version(version))
        state = self._state()
        if len(state.folders) > self._snapshot_every:
            (self._snapshots / _format_version(state.next_version - 1)).save(
                self._merge(self._load(state))
            )
        return len(partitions)

    def logged_changes(self) -> DataFrame:
        """Read the unmerged rows of all commits made by ``commit_each``."""
        return self._changes.read(self._schema, recursive=True)

    def _state(self) -> _TableState:
        """Resolve the table state by scanning forward from the last snapshot seen.

        This avoids listing the full history in a long-running stream.
        """
        version = self._seen_snapshot
        if not (version and self._has_snapshot(version)):
            snapshot_versions = map(int, reversed(self._snapshots.names()))
            version = next(filter(self._has_snapshot, snapshot_versions), 0)
        state = _TableState([], version, is_merged=True)
        while True:
            version = state.next_version
            if self._has_snapshot(version):
                self._seen_snapshot = version
                state = _TableState(
                    [self._snapshots / _format_version(version)],
                    version + 1,
                    is_merged=True,
                )
            elif (
                change_folder := self._changes / _format_version(version)
            ).is_complete():
                state = _TableState(
                    [*state.folders, change_folder], version + 1, is_merged=False
                )
            else:
                return state

    def _has_snapshot(self, version: int) -> bool:
        return (self._snapshots / _format_version(version)).is_complete()

    def _load(self, state: _TableState) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(str, state.folders))


def _format_version(version: int) -> str:
    return f"{version:010d}"
