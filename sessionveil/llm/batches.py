"""Arrow batch and NumPy buffer utilities for operators that run Python on the executors."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from sessionveil.workers import ship_package

# Intermediate arrays are a few dozen times larger than the input text, so process it in small slices.
BATCH_SLICE_BYTES = 2 * 2**20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

_WORKER_CACHES = []


def worker_cache(build: Callable) -> Callable:
    """Cache a function's latest result per worker until a different operator call starts there."""
    _WORKER_CACHES.append(lru_cache(maxsize=1)(build))
    return _WORKER_CACHES[-1]


@lru_cache(maxsize=1)
def _reset_caches_on_new_call(call: str) -> None:
    """Clear caches and release memory when Spark reuses a worker for a different operator call."""
    for cache in _WORKER_CACHES:
        cache.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    # Trim the C heap, which retains memory freed by NumPy and the tokenizers.
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    call_id = uuid.uuid4().hex

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        _reset_caches_on_new_call(call_id)
        return func(batches)

    return df.mapInArrow(apply, schema)


def map_values(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of its input batches."""
    ship_package(spark)
    call_id = uuid.uuid4().hex

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _reset_caches_on_new_call(call_id)
        return (
            func(batch_slice)
            for values in batches
            for batch_slice in iter_batch_slices(values)
        )

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    return arrow_udf(apply, schema).asNondeterministic()


def iter_batch_slices(batch: Rows, size_col: str | None = None) -> Iterator[Rows]:
    """Split a batch into consecutive slices of about ``BATCH_SLICE_BYTES``.

    Size is measured in text bytes for a string or struct column, and in elements for a list column.
    """
    values = batch[size_col] if size_col else batch
    is_list = pa.types.is_list(values.type)
    sizes = (
        pc.list_value_length(values).fill_null(0).to_numpy()
        if is_list
        else _text_bytes(values)
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BATCH_SLICE_BYTES))
        + 1
    )
    boundaries = [0, *split_points.tolist(), len(batch)]
    return (batch[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def _text_bytes(values: pa.Array) -> np.ndarray:
    """Return the total byte length of the strings in each value, including nested ones."""
    if pa.types.is_struct(values.type):
        return sum(map(_text_bytes, values.flatten()))
    if pa.types.is_list(values.type):
        return totals(_text_bytes(values.values), values.offsets.to_numpy())
    if pa.types.is_primitive(values.type):
        return np.zeros(len(values), np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy()


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer ``keys`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group_starts = np.flatnonzero(
            group_start_mask(*(batch[key].to_numpy() for key in keys))
        )
        continues_group = pending and all(
            pending[-1][key][-1] == batch[key][0] for key in keys
        )
        if len(group_starts) > 1 or (pending and not continues_group):
            yield pa.concat_batches([*pending, batch[: group_starts[-1]]])
            pending = []
        pending.append(batch[group_starts[-1] :])
    if pending:
        yield pa.concat_batches(pending)


def group_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. This is the inverse of ``buffers``."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_values(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
