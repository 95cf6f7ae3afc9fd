"""Partition a corpus into size-balanced shards without splitting groups (minimax partitioning).

Groups are sorted, and each shard is a contiguous range of them. A binary search finds the minimum
capacity at which a greedy pass, filling shards sequentially, fits every group.

The search is exact but does not need to collect the full list of groups. It works on the total
sizes of segments of that list, and uses Spark to subdivide only those near the boundaries that
decide a feasibility check. It estimates where those boundaries fall, so one pass resolves many of
them, and merges segments that no longer need fine resolution.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    from_json,
    get,
    greatest,
    length,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from sessionveil.llm.batches import sizes_to_offsets
from sessionveil.llm.frames import packed, materialize, unpack_rows, encode_utf8
from sessionveil.operators.ordered import OrderedGroups
from sessionveil.sources.tables import create_small_table
from sessionveil.storage import scratch_folder

# Per-record overhead on top of the text, such as a length prefix.
RECORD_BYTES = 8
# Limits the number of shard boundaries, and therefore the data collected or broadcast.
MAX_SHARDS = 65_536
STRETCHES_PER_PASS = 262_144
# Above this many segments (32 bytes each), those far from shard boundaries are merged.
STRETCHES_HELD = 2**21

# Positions have 63 bits, of which the top ten identify a sector. Segments never span sectors.
_SECTOR_SHIFT = 53
_SLICE_ROWS = 256
_MIN_PARTS = 32
# Summary of the groups in an inclusive range of positions.
_SEGMENT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("first", "last", "size", "groups")]
)


def record_size(text: Column | str = "text") -> Column:
    return length(encode_utf8(text)).cast("bigint") + RECORD_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    group: Column | str | None = None,
    size: Column | str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a contiguous, zero-based ``slot`` within the shard.

    Rows with the same ``group`` key (the text by default) get consecutive slots in one shard,
    ordered by id. ``size`` defaults to ``record_size``. Groups are sorted by a seeded 63-bit hash,
    which randomizes the corpus order; groups whose hashes collide are treated as one. The exception
    is oversized groups, which fill an even share on their own and come first, largest to smallest.

    The result minimizes the maximum shard size for that order. The search is rerun on the remainder
    after each full shard, so one oversized group doesn't inflate the other shards.

    Null text is treated as empty, null keys form one group, and a size that is null or below 1
    counts as 1. Null ids sort first, duplicate rows each get a slot, and long texts are never
    split. With fewer groups than shards, trailing shards are empty. Empty input produces empty
    output.

    The input is scanned three times and shuffled once, in slices, so no task has to process an
    entire shard or oversized group. Pass a materialized table, and prune its columns if only the
    assignment is needed.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"expected 1 to {MAX_SHARDS} shards")
    group_hash = xxhash64(lit(seed), encode_utf8("text") if group is None else group)
    row_size = greatest(record_size() if size is None else size, lit(1))
    keyed_df = docs.select(
        "doc_id",
        shiftrightunsigned(group_hash, 1).alias("position"),
        row_size.cast("bigint").alias("size"),
        packed(docs),
    )
    with scratch_folder(docs.sparkSession) as folder:
        members_df = materialize(keyed_df.drop("row"), folder)
        sizes_df = members_df.groupBy("position").agg(F.sum("size").alias("size"))
        groups = materialize(sizes_df.sortWithinPartitions("position"), folder)
        oversized = _find_oversized_groups(groups, n_shards)
        starts = _ShardBoundaryIndex(
            _move_oversized_first(groups, oversized)
        ).shard_starts(n_shards)

        def with_shard(df: DataFrame) -> DataFrame:
            return _move_oversized_first(df, oversized).withColumn(
                "shard", _shard_number(starts)
            )

        sort_keys = ["position", "doc_id"]
        slices = OrderedGroups.fit(
            with_shard(members_df), ["shard"], sort_keys, slice_rows=_SLICE_ROWS
        )
    ranked_df = slices.row_number(with_shard(keyed_df), "number")
    return unpack_rows(
        ranked_df, size=col("size"), shard=col("shard"), slot=col("number") - 1
    )


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, as Parquet under ``shard=<n>/``.

    Reading a shard's files in filename order returns its rows in slot order.
    """
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _find_oversized_groups(groups: DataFrame, n_shards: int) -> list[int]:
    """Return the positions of groups that fill an even share once larger groups are excluded."""
    remaining_size = groups.agg(F.sum("size")).first()[0]
    oversized = []
    for position, size in groups.orderBy(desc("size"), "position").take(n_shards - 1):
        if size * (n_shards - len(oversized)) < remaining_size:
            break
        oversized.append(position)
        remaining_size -= size
    return oversized


def _move_oversized_first(rows: DataFrame, oversized: Sequence[int]) -> DataFrame:
    if not oversized:
        return rows
    new_positions = list(range(-len(oversized), 0))
    schema = "position bigint, ahead bigint"
    lookup_df = create_small_table(
        rows.sparkSession, schema, position=oversized, ahead=new_positions
    )
    joined_df = rows.join(broadcast(lookup_df), "position", "left")
    return joined_df.withColumn("position", coalesce("ahead", "position")).drop("ahead")


def _shard_number(starts: Sequence[int]) -> Column:
    """Binary search the sorted ``starts`` for the index of the last value <= ``position``."""
    starts_array = from_json(lit(str(list(starts))), "array<bigint>")

    def advance(shard: Column, stride: Column) -> Column:
        can_advance = get(starts_array, shard + stride) <= col("position")
        return when(can_advance, shard + stride).otherwise(shard)

    strides = [2**bit for bit in reversed(range(max(1, len(starts).bit_length())))]
    return aggregate(lit(strides), lit(0), advance)


class _ShardBoundaryIndex:
    """Index that summarizes the sorted groups as segments, refined on demand during the search.

    An offset is the cumulative size of all preceding data. A shard's waste is the capacity left
    unused because the next group doesn't fit. The expected waste is only a search heuristic.
    """

    def __init__(self, groups: DataFrame):
        self._groups = groups
        # A shard's limit falls in a group with probability proportional to size, halfway on average.
        waste = expr("bigint(sum(double(size) * size) / sum(size) / 2)")
        self._usual_waste = groups.filter("position >= 0").agg(waste).first()[0] or 1
        self._lay_out(_measure(groups, shiftright("position", _SECTOR_SHIFT)))

    def shard_starts(self, n_shards: int) -> list[int]:
        """Return the position of each shard's first group."""
        starts, offset, capacity = [], 0, self._total
        while offset < self._total:
            capacity = self._smallest_capacity(offset, n_shards - len(starts), capacity)
            while self._sharpen_cuts(offset, n_shards - len(starts), capacity):
                continue
            for end in self._greedy_cuts(offset, capacity, waste=capacity):
                starts.append(int(self._stretches["first"][self._stretch_at(offset)]))
                is_full, offset = end - offset == capacity, end
                if is_full:
                    break
        return starts

    def _smallest_capacity(self, offset: int, n_shards: int, upper_bound: int) -> int:
        """Find the minimum capacity by exponential search from an estimate, then binary search."""
        lower_bound = (self._total - offset - 1) // n_shards
        candidate = min(lower_bound + self._usual_waste, upper_bound - 1)
        step = self._usual_waste // isqrt(n_shards) + 1
        while upper_bound - lower_bound > 1:
            if not lower_bound < candidate < upper_bound:
                candidate = (lower_bound + upper_bound) // 2
            if self._suffices(offset, n_shards, candidate):
                upper_bound = candidate
                candidate = candidate - step
            else:
                lower_bound = candidate
                candidate = candidate + step
            step *= 2
        return upper_bound

    def _suffices(self, offset: int, n_shards: int, capacity: int) -> bool:
        """Check whether a greedy pass fits all remaining groups at this capacity.

        Splitting only between segments gives a pessimistic bound, and splitting anywhere within
        them gives an optimistic one.
        """

        def fits_all_groups(waste: int) -> bool:
            return self._total in islice(
                self._greedy_cuts(offset, capacity, waste), n_shards
            )

        while not fits_all_groups(waste=capacity):
            if not fits_all_groups(waste=0):
                return False
            self._sharpen_cuts(offset, n_shards, capacity)
        return True

    def _greedy_cuts(self, offset: int, capacity: int, waste: int) -> Iterator[int]:
        """Yield shard end offsets until nothing fits, assuming ``waste`` in unrefined segments."""
        while offset < self._total:
            end = min(offset + capacity, self._total)
            if end < self._total:
                idx = self._stretch_at(end)
                segment_start = int(self._edges[idx])
                end = (
                    max(segment_start, end - waste)
                    if self._is_divisible[idx]
                    else segment_start
                )
            if end <= offset:
                return
            yield (offset := end)

    def _sharpen_cuts(self, offset: int, n_shards: int, capacity: int) -> bool:
        """Refine segments near estimated boundaries in one pass. Return False if all are exact.

        Estimation errors accumulate like a random walk, so later boundaries get wider margins.
        """
        waste = min(self._usual_waste, capacity // 2)
        starts = np.array(
            [offset, *islice(self._greedy_cuts(offset, capacity, waste), n_shards - 1)]
        )
        limits = starts[starts + capacity < self._total] + capacity
        indices = self._stretch_at(limits)
        n_estimates = np.cumsum(
            self._is_divisible[indices] & (self._edges[indices] < limits)
        )
        if not n_estimates.any():
            return False
        estimates = limits[n_estimates > 0]
        margins = (3 * waste * np.sqrt(n_estimates[n_estimates > 0] - 1)).astype(
            np.int64
        )
        in_margin = self._covered(
            self._stretch_at(estimates - margins), self._stretch_at(estimates + margins)
        )
        in_margin[: self._stretch_at(estimates[0])] = False
        candidates = np.flatnonzero(in_margin & self._is_divisible)

        budget = max(STRETCHES_PER_PASS, _MIN_PARTS**2)
        n_parts = max(_MIN_PARTS, budget // len(candidates))
        selected = candidates[
            np.cumsum(self._stretches["groups"][candidates].clip(max=n_parts)) <= budget
        ]
        subsegments = self._parts_of(self._stretches[selected], n_parts)
        self._lay_out(
            np.concatenate([np.delete(self._stretches, selected), subsegments])
        )
        if len(self._stretches) > STRETCHES_HELD:
            self._merge_far_from(np.append(limits, offset))
        return True

    def _parts_of(self, segments: np.ndarray, n_parts: int) -> np.ndarray:
        segments_df = create_small_table(
            self._groups.sparkSession,
            "first bigint, last bigint, groups bigint",
            **{name: segments[name].copy() for name in ("first", "last", "groups")},
        )
        # Size the range join bins to the widest segment, so each group has only a few candidates.
        shift = min(
            _SECTOR_SHIFT,
            int((segments["last"] - segments["first"]).max()).bit_length(),
        )
        bins = sequence(shiftright("first", shift), shiftright("last", shift))
        candidates_df = self._groups.withColumn(
            "cell", shiftright("position", shift)
        ).join(broadcast(segments_df.withColumn("cell", explode(bins))), "cell")
        width = f"IF(groups <= {n_parts}, 1, (last - first) DIV {n_parts} + 1)"
        subsegment_key = expr(f"position - (position - first) % {width}")
        return _measure(
            candidates_df.filter("position BETWEEN first AND last"), subsegment_key
        )

    def _merge_far_from(self, places: np.ndarray) -> None:
        indices = self._stretch_at(places)
        radius = STRETCHES_HELD // (4 * len(places))
        is_run_start = self._covered(indices - radius, indices + radius + 1)
        is_run_start[1:] |= np.diff(self._stretches["first"] >> _SECTOR_SHIFT) != 0
        is_run_start[0] = True
        merged = self._stretches[is_run_start]
        run_starts = np.flatnonzero(is_run_start)
        for name, reducer in (
            ("last", np.maximum),
            ("size", np.add),
            ("groups", np.add),
        ):
            merged[name] = reducer.reduceat(self._stretches[name], run_starts)
        self._lay_out(merged)

    def _stretch_at(self, places: np.ndarray | int) -> np.ndarray:
        return self._edges.searchsorted(places, "right") - 1

    def _covered(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Return a mask of the segments whose index falls in any of the given closed intervals."""
        n_segments = len(self._stretches)
        deltas = np.zeros(n_segments + 1, np.int32)
        np.add.at(deltas, lows.clip(0, n_segments), 1)
        np.add.at(deltas, (highs + 1).clip(0, n_segments), -1)
        return deltas.cumsum()[:n_segments] > 0

    def _lay_out(self, segments: np.ndarray) -> None:
        self._stretches = segments.take(segments["first"].argsort(kind="stable"))
        self._is_divisible = self._stretches["groups"] > 1
        self._edges = sizes_to_offsets(self._stretches["size"])
        self._total = int(self._edges[-1])


def _measure(groups: DataFrame, stretch: Column) -> np.ndarray:
    aggregations = F.min("position"), F.max("position"), F.sum("size"), count("*")
    stats = groups.groupBy(stretch).agg(*aggregations).toArrow()
    segments = np.empty(len(stats), _SEGMENT_DTYPE)
    for name, column in zip(_SEGMENT_DTYPE.names, stats.columns[1:]):
        segments[name] = column.to_numpy()
    return segments
