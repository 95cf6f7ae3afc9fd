"""List and read all files in a store on the executors, including those Spark's readers skip.

Spark ignores empty files and names that start with ``_`` or ``.``, and keeps its file listing on
the driver. Here the listing is a DataFrame, so it can be persisted, compared and filtered.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, timestamp_millis, try_validate_utf8

from sessionveil.sources.tables import create_small_table
from sessionveil.storage import Location, checkpoint
from sessionveil.workers import to_record_batch, resolve_file_system, ship_package

# After this many entries, a task returns its unvisited paths to be redistributed across tasks.
ENTRIES_PER_TASK = 10_000
FILES_PER_TASK = 10_000

_ENTRY_SCHEMA = (
    "file_path string, modified_millis bigint, content_bytes bigint, pending boolean"
)
_READERS_PER_TASK = 16


class _Entry(NamedTuple):
    file_path: str
    modified_millis: int = 0
    content_bytes: int | None = None
    pending: bool = False


class _Store:
    """Executor-side access to a file store. Paths are relative to the store's root."""

    def __init__(self, uri: str):
        self._files, root = resolve_file_system(uri)
        self._root = root.rstrip("/")

    def walk(self, paths: Sequence[str], budget: int) -> Iterator[_Entry]:
        """List ``paths`` recursively. Past ``budget`` entries, mark unvisited paths ``pending``."""
        folders: list[str] = []
        for path in paths:
            yield from self._visit(path, None, folders)
        initial_folders = set(folders)
        while folders:
            folder = folders.pop()
            if budget <= 0 and folder not in initial_folders:
                yield _Entry(folder, pending=True)
                continue
            for name, info in self._children(folder):
                budget -= 1
                if self._is_checksum(folder, name):
                    continue
                path = f"{folder}/{name}"
                if (
                    escaped_path := path.encode(errors="backslashreplace").decode()
                ) != path:
                    yield _Entry(escaped_path)
                elif budget <= 0 and info is None:
                    yield _Entry(path, pending=True)
                else:
                    yield from self._visit(path, info, folders)

    def content(self, path: str) -> bytes | None:
        try:
            with self._files.open_input_stream(
                f"{self._root}/{path}", compression=None
            ) as file:
                return file.read()
        except OSError:
            return None

    def _visit(
        self, path: str, info: FileInfo | None, folders: list[str]
    ) -> Iterator[_Entry]:
        try:
            info = info or self._files.get_file_info(f"{self._root}/{path}")
        except OSError:
            yield _Entry(path)
            return
        if info.type == FileType.Directory:
            folders.append(path)
        elif info.type == FileType.File:
            yield _Entry(path, (info.mtime_ns or 0) // 10**6, info.size)

    def _children(self, folder: str) -> Iterator[tuple[str, FileInfo | None]]:
        """List a folder: with metadata if remote, or names only (much faster) if mounted."""
        folder = f"{self._root}/{folder}"
        if not isinstance(self._files, LocalFileSystem):
            file_infos = self._files.get_file_info(
                FileSelector(folder, allow_not_found=True)
            )
            yield from ((info.base_name, info) for info in file_infos)
        elif os.path.isdir(folder):
            with os.scandir(folder) as entries:
                for entry in entries:
                    is_broken_link = entry.is_symlink() and not os.path.exists(
                        entry.path
                    )
                    yield entry.name, (
                        FileInfo("", FileType.File) if is_broken_link else None
                    )

    def _is_checksum(self, folder: str, name: str) -> bool:
        """Return whether this is the Hadoop checksum sidecar of an existing file."""
        if not (name.startswith(".") and name.endswith(".crc")):
            return False
        return self._files.get_file_info(f"{self._root}/{folder}/{name[1:-4]}").is_file


def list_files(store: Location, folders: Sequence[str]) -> DataFrame:
    """Return ``file_path``, ``modified_at`` and ``content_bytes`` for all files under ``folders``.

    Each folder is listed once, by a task that recurses until it has seen ``ENTRIES_PER_TASK``
    entries. Remaining paths are repartitioned for the next pass, so a small store needs one task
    and a large one uses all cores. The files of a very large mounted folder are redistributed too,
    whereas a remote folder is listed by a single task. A file with unreadable metadata or a
    non-UTF-8 name is listed with a null size and a modification time of 0.
    """
    spark = store.spark
    uri = store.qualified()
    budget = ENTRIES_PER_TASK
    ship_package(spark)

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _Store(uri).walk(batch["file_path"].to_pylist(), budget)
            while chunk := list(islice(entries, FILES_PER_TASK)):
                yield to_record_batch(chunk, _ENTRY_SCHEMA)

    paths = {folder.strip("/") for folder in folders}
    roots = sorted(
        path
        for path in paths
        if not any(path.startswith(f"{other}/") for other in paths)
    )
    pending_df = create_small_table(spark, "file_path string", file_path=roots)
    pending_count, pass_dfs = max(1, len(roots)), []
    while pending_count:
        num_tasks = min(pending_count, spark.sparkContext.defaultParallelism)
        pass_dfs.append(
            checkpoint(
                pending_df.repartition(num_tasks).mapInArrow(
                    walk_partition, _ENTRY_SCHEMA
                )
            )
        )
        pending_df = pass_dfs[-1].filter("pending").select("file_path")
        pending_count = pending_df.count()
    modified_at = timestamp_millis("modified_millis").alias("modified_at")
    files_df = reduce(DataFrame.union, pass_dfs).filter("NOT pending")
    return files_df.select("file_path", modified_at, "content_bytes")


def add_file_contents(store: Location, listing: DataFrame) -> DataFrame:
    """Add ``file_text`` for each ``file_path``, or null if the file is unreadable or not UTF-8.

    Only the listing is shuffled, and files are fetched only if the column is used. Each task reads
    several files concurrently. ``listing`` is counted first, so it should be materialised.
    """
    uri = store.qualified()
    ship_package(store.spark)

    def fetch_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(_READERS_PER_TASK) as pool:
            read_files = partial(pool.map, _Store(uri).content)
            for paths in batches:
                for start in range(0, len(paths), 8 * _READERS_PER_TASK):
                    chunk = paths[start : start + 8 * _READERS_PER_TASK].to_pylist()
                    yield pa.array(read_files(chunk), pa.binary())

    num_files = listing.count()
    parallelism = store.spark.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(parallelism, num_files // _READERS_PER_TASK),
        math.ceil(num_files / FILES_PER_TASK),
    )
    # Nondeterministic because files can change. This also stops Spark refetching them for a filter.
    content = arrow_udf(fetch_contents, "binary").asNondeterministic()("file_path")
    repartitioned_df = listing.repartition(num_tasks, "file_path")
    return repartitioned_df.withColumn(
        "file_text", try_validate_utf8(content.cast("string"))
    )
