"""Deduplicate blocks of lines by aligning each document pairwise with earlier documents."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    md5,
    octet_length,
    replace,
    split,
    struct,
    transform,
    unhex,
    when,
)

from sessionveil.llm.batches import iter_batch_slices, map_batches
from sessionveil.llm.frames import (
    DOCUMENT_KEYS,
    attach,
    pack_with_document_keys,
    materialize,
    select_texts,
    unpack_rows,
    with_group_totals,
    remove_at_positions,
)
from sessionveil.llm.patience import find_common_blocks
from sessionveil.storage import checkpoint, scratch_folder

_RUNS_SCHEMA = (
    "doc_id bigint, version int, runs array<struct<run: binary, start: int, stop: int>>"
)
_RUNS_ARROW_TYPE = pa.list_(
    pa.struct({"run": pa.binary(), "start": pa.int32(), "stop": pa.int32()})
)
_REMOVALS_SCHEMA = (
    "doc_id bigint, version int, removed array<int>, overlaps array<bigint>"
)


def remove_aligned_blocks(docs: DataFrame, *, min_block_chars: int = 50) -> DataFrame:
    """Remove blocks of lines from ``text`` that align with an earlier (lower-id) document.

    Candidate pairs are found by matching runs of lines that are long enough to remove: the shortest
    such runs, pairs of adjacent lines, and the whole text. Short lines, such as a lone brace, never
    create a pair on their own. Each run is matched to the earliest document containing it, so every
    shared block gets a candidate and there are no more pairs than runs, no matter how many
    documents share a run.

    Each pair is aligned with patience diff on the 128-bit hashes of only the lines in its matched
    runs, so the cost is also linear in the number of lines. Aligned blocks of at least
    ``min_block_chars`` characters, excluding blank lines, are removed from the later document.
    Comparisons use the original input texts, and the earliest document containing a line keeps it.
    A block that is reordered relative to all its candidates is kept. Adds ``n_lines`` (before
    removal), ``removed_lines`` (zero-based) and ``overlaps`` (the ids those lines aligned with).

    No rows are dropped, empty input produces empty output, and null text stays null. Rows with a
    null id are excluded from matching. Rows that share an id are not deduplicated against each
    other, and duplicate rows get the same result.
    """
    min_chars = max(min_block_chars, 1)
    with scratch_folder(docs.sparkSession) as folder:
        profiles = materialize(_build_line_profiles(select_texts(docs)), folder)
        matches = materialize(_match_earlier_runs(profiles, min_chars), folder)
        matched = profiles.join(matches.hint("merge"), DOCUMENT_KEYS)
        removals = checkpoint(
            map_batches(matched, partial(_align, min_chars=min_chars), _REMOVALS_SCHEMA)
        )

    text = col("row.text")
    deduplicated = array_join(
        remove_at_positions(split(text, "\n"), col("removed")), "\n"
    )
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return unpack_rows(
        attach(pack_with_document_keys(docs), removals, DOCUMENT_KEYS, "left"),
        text=when(col("removed").isNull(), text).otherwise(deduplicated),
        n_lines=when(text != "", newline_count + 1).otherwise(0).cast("bigint"),
        removed_lines=coalesce("removed", array().cast("array<int>")),
        overlaps=coalesce("overlaps", array().cast("array<bigint>")),
    )


def _build_line_profiles(texts: DataFrame) -> DataFrame:
    """Compute each document's line hashes and line lengths. Blank lines have length 0."""

    def count_chars(line: Column) -> Column:
        return when(line.rlike(r"\S"), F.length(line)).otherwise(0)

    doc_lines = texts.filter("text IS NOT NULL").select(
        *DOCUMENT_KEYS, split("text", "\n").alias("lines")
    )
    return doc_lines.select(
        *DOCUMENT_KEYS,
        transform("lines", lambda line: unhex(md5(line))).alias("hashes"),
        transform("lines", count_chars).alias("chars"),
    ).dropDuplicates(DOCUMENT_KEYS)


def _match_earlier_runs(profiles: DataFrame, min_chars: int) -> DataFrame:
    """Locate each document's runs in earlier documents. There are only a few matches per line."""
    runs = map_batches(profiles, partial(_hash_runs, min_chars=min_chars), _RUNS_SCHEMA)
    shared_runs = with_group_totals(
        runs.select(*DOCUMENT_KEYS, inline("runs")),
        ["run"],
        [*DOCUMENT_KEYS, "start"],
        "holders > 1",
        holders=(F.sum, lit(1)),
        first=(F.min, struct(*DOCUMENT_KEYS, col("start").alias("there"))),
    )
    match = struct("first.doc_id", "first.version", "first.there", "start", "stop")
    duplicates = shared_runs.filter("first.doc_id < doc_id")
    return duplicates.groupBy(*DOCUMENT_KEYS).agg(collect_list(match).alias("matches"))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return (
        row
        for index in range(len(batch))
        for row in batch[index : index + 1].to_pylist()
    )


def _hash_runs(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Compute the 128-bit hashes of each document's runs, used to find candidate pairs."""
    for chunk in (
        chunk for batch in batches for chunk in iter_batch_slices(batch, "hashes")
    ):
        runs = (
            [
                (
                    xxhash.xxh3_128_digest(b"".join(profile["hashes"][start:stop])),
                    start,
                    stop,
                )
                for start, stop in _runs(profile["chars"], min_chars)
            ]
            for profile in _rows(chunk)
        )
        yield chunk.select(DOCUMENT_KEYS).append_column(
            "runs", pa.array(runs, _RUNS_ARROW_TYPE)
        )


def _runs(lengths: list[int], min_chars: int) -> list[tuple[int, int]]:
    """Return the ``(start, stop)`` line ranges of candidate runs with at least ``min_chars``.

    Candidates are the whole text, each pair of adjacent lines, and the shortest runs that start or
    end at each line, which together cover any block of ``min_chars``. Blank lines only count
    inside a run.
    """
    non_blank = [line for line, length in enumerate(lengths) if length]
    offsets = [0, *accumulate(lengths)]
    runs = {
        (0, len(lengths)),
        *((prev, curr + 1) for prev, curr in pairwise(non_blank)),
    }
    for line in non_blank:
        if (stop := bisect_left(offsets, offsets[line] + min_chars)) <= len(lengths):
            runs.add((line, stop))
        if (start := bisect_right(offsets, offsets[line + 1] - min_chars) - 1) >= 0:
            runs.add((start, line + 1))
    return [
        (start, stop)
        for start, stop in runs
        if offsets[stop] - offsets[start] >= min_chars
    ]


def _align(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Find each document's lines in shared blocks of at least ``min_chars``, and the ids matched."""
    names = [*DOCUMENT_KEYS, "removed", "overlaps"]
    for chunk in (
        chunk for batch in batches for chunk in iter_batch_slices(batch, "matches")
    ):
        removed, overlaps = [], []
        for profile in _rows(chunk):
            blocks = [
                (earlier_id, block)
                for earlier_id, block in _find_shared_blocks(
                    profile["hashes"], profile["matches"]
                )
                if sum(profile["chars"][block.start : block.stop]) >= min_chars
            ]
            removed.append(sorted({line for _, block in blocks for line in block}))
            overlaps.append(sorted({earlier_id for earlier_id, _ in blocks}))
        arrays = pa.array(removed, pa.list_(pa.int32())), pa.array(
            overlaps, pa.list_(pa.int64())
        )
        yield pa.record_batch([*chunk.select(DOCUMENT_KEYS).columns, *arrays], names)


def _find_shared_blocks(
    hashes: list[bytes], matches: list[dict]
) -> Iterator[tuple[int, range]]:
    """Yield the earlier document's id and this document's line range for each aligned block.

    Lines in a matched run are identical in both documents, so the earlier one need not be fetched.
    """
    pairs = defaultdict(lambda: ({}, {}))
    for earlier_id, version, earlier_start, start, stop in map(dict.values, matches):
        earlier_lines, current_lines = pairs[earlier_id, version]
        earlier_lines.update(enumerate(hashes[start:stop], earlier_start))
        current_lines.update(enumerate(hashes[start:stop], start))
    for (earlier_id, _), (earlier_lines, current_lines) in pairs.items():
        old = _insert_gap_sentinels(earlier_lines)
        new = _insert_gap_sentinels(current_lines)
        line_numbers = list(new)
        for block in find_common_blocks(list(old.values()), list(new.values())):
            yield earlier_id, range(
                line_numbers[block.start], line_numbers[block[-1]] + 1
            )


def _insert_gap_sentinels(known: dict[int, bytes]) -> dict[int, object]:
    """Sort the known lines by line number and insert a non-matching sentinel in each gap."""
    line_numbers = sorted(known)
    gaps = {
        prev + 1: object() for prev, curr in pairwise(line_numbers) if curr > prev + 1
    }
    return dict(sorted((known | gaps).items()))
