"""Read a Parquet table as a stream of bounded batches, ordered by one of its columns.

Spark's file source can only split a backlog by file, in write order, so a job that depends on row
order would have to process the whole backlog at once. Here, each batch is instead a range of the
ordering column, planned from Parquet footer statistics.

Each range is persisted as a small batch descriptor under ``tickets/`` before it is used. A file
stream over the descriptors yields one micro-batch for each, so Spark's checkpoint tracks progress
and a replay reads the same rows.
"""

from __future__ import annotations

import json
import logging
import time
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from sessionveil.schemas import TABLE_SCHEMAS
from sessionveil.sources.tables import create_file_stream_reader, create_small_table
from sessionveil.storage import Location
from sessionveil.workers import (
    to_record_batch,
    resolve_file_system,
    ship_package,
    has_arrow_file_system,
)

log = logging.getLogger(__name__)

BATCH_ROWS = 200_000_000
# Above this file count, footers are read on the executors instead of the driver.
DRIVER_FOOTERS = 32

_FIRST, _LAST = -(2**63), 2**63 - 1
_ROW_GROUP_SCHEMA = "file string, number int, rows bigint, low bigint, high bigint"
_BATCH_DESCRIPTOR_SCHEMA = "file string, number int, lower bigint, upper bigint"
_REGISTERED_FILES_MANIFEST = "_files.json"


class _RowGroup(NamedTuple):
    file: str
    number: int
    rows: int
    low: int
    high: int


class OrderedBacklog:
    """Splits a table into batches of about ``BATCH_ROWS`` by a bigint or timestamp ``order_col``.

    Files may be written in any order. Files that arrive after a call to ``admit`` go into later
    batches, regardless of their values. Nulls sort first, and ties stay in the same batch. If the
    files overlap so much that each batch would scan far more than its own rows, they are sorted
    once and written to ``state``. The same applies to files that only Spark's readers can open, in
    which case ``state`` must be accessible to Arrow.

    Columns and nested fields omitted from ``schema`` are neither read nor sorted.
    """

    def __init__(self, table: Location, schema: str, order_col: str, state: Location):
        self._spark = table.spark
        self._table = table
        self._schema = StructType.fromDDL(schema)
        self._order = order_col
        self._tickets = state / "tickets"
        self._sorted = state / "sorted"
        self._admitted: dict[str, list[str]] = {}

    def admit(self) -> int:
        """Atomically publish batch descriptors for all new files and return the batch count."""
        existing_folders = self._tickets.names("from-")
        for name in set(existing_folders) - set(self._admitted):
            self._admitted[name] = json.loads(
                (self._tickets / name / _REGISTERED_FILES_MANIFEST).read_text()
            )
        files = sorted(
            set(self._files_of(self._table)).difference(*self._admitted.values())
        )
        if not files:
            return 0
        first_batch_id = (
            int((self._tickets / existing_folders[-1]).names("0")[-1]) + 1
            if existing_folders
            else 0
        )
        name = f"from-{_format_descriptor_id(first_batch_id)}"
        groups = self._row_groups(files) if _can_open(files[0]) else None
        if groups is None or _has_excessive_overlap(groups):
            sorted_df = self._read(files).orderBy(self._order)
            (self._sorted / name).save(
                sorted_df, maxRecordsPerFile=str(BATCH_ROWS // 2 + 1)
            )
            groups = self._row_groups(self._files_of(self._sorted / name))
        if not groups:
            return 0
        descriptors = _tickets(groups)

        def write_descriptors(folder: Location) -> None:
            (folder / _REGISTERED_FILES_MANIFEST).write_text(json.dumps(files))
            mtime_ms = 0
            for batch_id, descriptor in enumerate(descriptors, start=first_batch_id):
                mtime_ms = _write_with_later_mtime(
                    folder / _format_descriptor_id(batch_id), descriptor, mtime_ms
                )

        self._tickets.republish(name, write_descriptors)
        return len(descriptors)

    def batches(self) -> DataFrame:
        """Return a stream with one micro-batch per descriptor. Use ``rows`` to read its data."""
        if not self._tickets.exists():
            self._tickets.mark_complete()
        reader = create_file_stream_reader(self._spark).options(
            maxFilesPerTrigger=1, recursiveFileLookup=True
        )
        return reader.schema(_BATCH_DESCRIPTOR_SCHEMA).json(self._tickets.uri)

    def keys(self, *columns: str, copies_by: str | None = None) -> DataFrame:
        """Stream the selected columns of each batch's rows, for keyed stateful processing.

        Defaults to all columns in the schema. Rows read in the same Arrow batch are deduplicated on
        the bigint column ``copies_by``, which avoids hot keys when the remaining duplicates are
        dropped downstream.
        """
        columns, order_col = columns or self._schema.names, self._order
        schema = StructType([self._schema[name] for name in columns])
        arrow_schema = to_arrow_schema(schema)
        read_columns = sorted({*_iter_leaf_paths(schema), order_col})

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in (row for batch in batches for row in batch.to_pylist()):
                with _open(split["file"]) as file:
                    for rows in file.iter_batches(
                        row_groups=[split["number"]], columns=read_columns
                    ):
                        sort_keys = _to_int64(rows[order_col]).to_numpy()
                        filtered = rows.filter(
                            (sort_keys >= split["lower"])
                            & (sort_keys <= split["upper"])
                        )
                        if copies_by:
                            dedup_keys = _to_int64(filtered[copies_by]).to_numpy()
                            filtered = filtered.take(
                                np.unique(dedup_keys, return_index=True)[1]
                            )
                        yield filtered.select(columns).cast(arrow_schema)

        ship_package(self._spark)
        splits = self.batches().repartition(self._spark.sparkContext.defaultParallelism)
        return splits.mapInArrow(read_splits, schema)

    def rows(self, batch_id: int) -> DataFrame:
        """Read a micro-batch's rows, pruning files and row groups outside its range."""
        splits = self._ticket(batch_id)
        df = self._read(sorted({split["file"] for split in splits}))
        order_col = col(self._order)
        lower, upper = (lit(splits[0][bound]) for bound in ("lower", "upper"))
        if isinstance(self._schema[self._order].dataType, TimestampType):
            lower = timestamp_micros(lower)
            upper = timestamp_micros(upper)
        if splits[0]["lower"] > _FIRST:
            df = df.where(order_col >= lower)
        return (
            df.where(order_col.isNull() | (order_col <= upper))
            if splits[0]["upper"] < _LAST
            else df
        )

    def most_rows(self, batch_id: int) -> int:
        """Return the total row count of all row groups that a micro-batch overlaps."""
        return sum(split["rows"] for split in self._ticket(batch_id))

    def _ticket(self, batch_id: int) -> list[dict]:
        name = _format_descriptor_id(batch_id)
        folder = max(
            entry for entry in self._tickets.names("from-") if entry <= f"from-{name}"
        )
        return list(
            map(json.loads, (self._tickets / folder / name).read_text().splitlines())
        )

    def _read(self, files: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*files)

    def _files_of(self, table: Location) -> list[str]:
        return list(map(unquote, self._read([table.uri]).inputFiles()))

    def _row_groups(self, files: Sequence[str]) -> list[_RowGroup]:
        """Collect one metadata entry per row group, comparable in number to Spark's input splits.

        Row data is only read on executors, so files without statistics are always processed there,
        regardless of file count.
        """
        order_col = self._order
        if len(files) <= DRIVER_FOOTERS and all(
            _has_statistics(file, order_col) for file in files
        ):
            return [
                group
                for file in files
                for group in _read_row_group_metadata(file, order_col)
            ]

        def read_metadata(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file in (
                file for batch in batches for file in batch["file"].to_pylist()
            ):
                yield to_record_batch(
                    list(_read_row_group_metadata(file, order_col)), _ROW_GROUP_SCHEMA
                )

        ship_package(self._spark)
        files_df = create_small_table(self._spark, "file string", file=files)
        repartitioned = files_df.repartition(
            self._spark.sparkContext.defaultParallelism
        )
        return [
            _RowGroup(*row)
            for row in repartitioned.mapInArrow(
                read_metadata, _ROW_GROUP_SCHEMA
            ).collect()
        ]


def open_table_backlog(
    data_dir: str, name: str, order_col: str, state: Location, schema: str | None = None
) -> OrderedBacklog | None:
    """Open a table in ``data_dir`` as a backlog under a stream's ``state`` and register all files.

    Returns None if Arrow can access neither the table nor ``state``. The caller must then process
    all new files as a single batch.
    """
    table = Location(state.spark, data_dir) / f"{name}.parquet"
    can_plan = has_arrow_file_system(table) or has_arrow_file_system(state)
    state_entries = state.names()
    if state_entries and ("backlog" in state_entries) != can_plan:
        raise ValueError(
            f"{state} was fed in another way, so its rows would be counted again"
        )
    if not can_plan:
        log.warning(
            "Arrow reaches neither %s nor %s, so batches are not bounded", table, state
        )
        return None
    backlog = OrderedBacklog(
        table, schema or TABLE_SCHEMAS[name], order_col, state / "backlog"
    )
    backlog.admit()
    return backlog


def _iter_leaf_paths(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}.{path}" for path in _iter_leaf_paths(field.dataType)
            )
        else:
            yield field.name


def _format_descriptor_id(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _write_with_later_mtime(file: Location, text: str, prev_mtime_ms: int) -> int:
    """Write a file with an mtime after ``prev_mtime_ms``, as Spark reads files in mtime order."""
    file.write_text(text)
    while (mtime_ms := file.modified_millis()) <= prev_mtime_ms:
        time.sleep(0.005)
        file.write_text(text)
    return mtime_ms


def _open(uri: str) -> pq.ParquetFile:
    file_system, path = resolve_file_system(uri)
    return pq.ParquetFile(
        path, filesystem=file_system, coerce_int96_timestamp_unit="us"
    )


def _can_open(uri: str) -> bool:
    try:
        _open(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _to_int64(values: pa.Array) -> pa.Array:
    if pa.types.is_timestamp(values.type):
        values = values.cast(pa.timestamp("us", values.type.tz), safe=False)
    return values.cast(pa.int64()).fill_null(_FIRST)


def _get_row_group_bounds(
    file: pq.ParquetFile, order_col: str
) -> dict[int, pa.Array | None]:
    """Map each non-empty row group to its min and max, or None if footer statistics are missing."""
    column_index = [column.path for column in file.schema].index(order_col)
    bounds = {}
    data_type = file.schema_arrow.field(order_col).type
    for group_index in range(file.num_row_groups):
        group = file.metadata.row_group(group_index)
        stats = group.column(column_index).statistics
        if stats and stats.has_min_max and stats.has_null_count:
            min_value = None if stats.null_count else stats.min_raw
            bounds[group_index] = pa.array([min_value, stats.max_raw], data_type)
        elif group.num_rows:
            bounds[group_index] = None
    return bounds


def _has_statistics(uri: str, order_col: str) -> bool:
    with _open(uri) as file:
        return all(
            bounds is not None
            for bounds in _get_row_group_bounds(file, order_col).values()
        )


def _read_row_group_metadata(uri: str, order_col: str) -> Iterator[_RowGroup]:
    """Yield metadata per non-empty row group, scanning ``order_col`` if statistics are missing."""
    with _open(uri) as file:
        for group_index, bounds in _get_row_group_bounds(file, order_col).items():
            group = file.metadata.row_group(group_index)
            values = (
                file.read_row_group(group_index, [order_col])[order_col]
                if bounds is None
                else bounds
            )
            min_max = pc.min_max(_to_int64(values)).as_py()
            yield _RowGroup(
                uri, group_index, group.num_rows, min_max["min"], min_max["max"]
            )


def _compute_batch_upper_bounds(groups: Sequence[_RowGroup]) -> list[int]:
    """Compute upper bounds, closing a batch once row groups ending in it total ``BATCH_ROWS``."""
    upper_bounds, row_count = set(), 0
    for group in sorted(groups, key=lambda group: group.high):
        row_count += group.rows
        if row_count >= BATCH_ROWS:
            upper_bounds.add(group.high)
            row_count = 0
    return [*sorted(upper_bounds - {max(group.high for group in groups)}), _LAST]


def _max_rows_scanned(groups: Sequence[_RowGroup]) -> int:
    """Return the maximum number of rows any batch scans across the row groups it overlaps."""
    upper_bounds = _compute_batch_upper_bounds(groups)
    row_deltas = [0] * (len(upper_bounds) + 1)
    for group in groups:
        row_deltas[bisect_left(upper_bounds, group.low)] += group.rows
        row_deltas[bisect_left(upper_bounds, group.high) + 1] -= group.rows
    return max(accumulate(row_deltas))


def _has_excessive_overlap(groups: Sequence[_RowGroup]) -> bool:
    row_counts = [group.rows for group in groups]
    return bool(row_counts) and _max_rows_scanned(groups) > 3 * max(
        BATCH_ROWS, *row_counts
    )


def _tickets(groups: Sequence[_RowGroup]) -> list[str]:
    """Build a descriptor for each batch, with one JSON line per row group that it overlaps."""
    upper_bounds = _compute_batch_upper_bounds(groups)
    lower_bounds = [_FIRST, *(upper + 1 for upper in upper_bounds)]
    descriptors = [[] for _ in upper_bounds]
    for group in groups:
        for batch in range(
            bisect_left(upper_bounds, group.low),
            bisect_left(upper_bounds, group.high) + 1,
        ):
            split = {
                **group._asdict(),
                "lower": lower_bounds[batch],
                "upper": upper_bounds[batch],
            }
            descriptors[batch].append(json.dumps(split))
    return ["\n".join(lines) for lines in descriptors]
