"""Remove repeated passages across a corpus using sharded Aho-Corasick automata.

A single automaton of all repeated passages would not fit on one machine, and scanning every
document on every shard would be quadratic. Text is therefore routed only to the shard that can
match it:

1. Each window of words has an anchor (minimizer): its n-gram with the smallest hash. Identical
   windows have the same anchor. Adjacent windows usually share an anchor and form a segment.
2. A segment with a unique anchor cannot contain a repeat. The remaining segments are deduplicated
   across all documents and sharded by anchor.
3. Each shard finds its repeated passages, compiles them into an automaton, and scans its segments
   to locate every occurrence by exact word match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sessionveil.llm.batches import (
    iter_batch_slices,
    map_batches,
    group_start_mask,
    align_batches_to_groups,
)
from sessionveil.llm.frames import (
    DOCUMENT_KEYS,
    attach,
    bound,
    pack_with_document_keys,
    salted_join,
    materialize,
    select_texts,
    unpack_rows,
    with_group_totals,
)
from sessionveil.llm.words import Words, window_hashes, window_argmin
from sessionveil.storage import checkpoint, scratch_folder

ANCHOR_WORDS = 10
# The automaton searches a node's children linearly, so words are encoded in a small alphabet.
_SYMBOL_BITS = 6

_RUNS_SCHEMA = "anchor bigint, doc_id bigint, version int, first int, windows int, places int, mark int"
_REPEATED_SPANS_SCHEMA = "shard bigint, variant bigint, start int, end int"


def remove_repeated_passages(docs: DataFrame, *, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including the first and those within a single document. Repeats are
    detected on the original input. Retained words keep their trailing whitespace. Adds ``n_words``
    (before removal) and ``n_removed``. No rows are dropped, and texts without repeats are unchanged.

    Null texts stay null. Rows with a null id are excluded from matching and keep their text. Rows
    that share an id are separate documents, so every window of a duplicate row counts as a repeat.
    Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    with scratch_folder(docs.sparkSession) as folder:
        texts = select_texts(docs)
        binary_texts = texts.withColumn("text", col("text").cast("binary"))
        runs = materialize(
            map_batches(binary_texts, partial(_runs, window=window), _RUNS_SCHEMA),
            folder,
        )
        segments = materialize(
            _stretches(
                texts, materialize(_find_candidate_segments(runs), folder), window
            ),
            folder,
        )
        repeated_spans = materialize(_locate_repeated_spans(segments, window), folder)
        retained_spans = checkpoint(_compute_retained_spans(segments, repeated_spans))
    return _cut(
        attach(pack_with_document_keys(docs), retained_spans, DOCUMENT_KEYS, "left")
    )


def _runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment with its anchor, its position and a 6-bit hash of its words."""
    anchor_words = min(ANCHOR_WORDS, window)
    for chunk in (
        chunk for batch in batches for chunk in iter_batch_slices(batch, "text")
    ):
        words = Words(chunk["text"])
        starts = np.flatnonzero(words.remaining >= window)
        if not len(starts):
            continue
        ngram_hashes = window_hashes(words.hashes, anchor_words)
        anchor_positions = window_argmin(ngram_hashes, window - anchor_words + 1)[
            starts
        ]
        run_starts = np.flatnonzero(
            group_start_mask(ngram_hashes[anchor_positions], words.owners[starts])
        )
        first = starts[run_starts]
        n_windows = np.diff(run_starts, append=len(starts))
        row_indices = words.owners[first]
        prefix_sums = np.cumsum(words.hashes)
        content_hashes = (
            prefix_sums[first + n_windows + window - 2]
            - prefix_sums[first]
            + words.hashes[first]
        )
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_positions[run_starts]].view(np.int64),
                "doc_id": chunk["doc_id"].take(row_indices),
                "version": chunk["version"].take(row_indices),
                "first": (first - words.bounds[row_indices]).astype(np.int32),
                "windows": n_windows.astype(np.int32),
                "places": np.add.reduceat(
                    group_start_mask(anchor_positions), run_starts, dtype=np.int32
                ),
                "mark": (content_hashes >> np.uint64(58)).astype(np.int32),
            }
        )


def _find_candidate_segments(runs: DataFrame) -> DataFrame:
    """Collect each document's segments whose anchor occurs more than once in the corpus.

    An anchor is flagged as a hot key (``crowded``) if its segments cover all 64 ``mark`` values,
    which takes about 300 distinct segments.
    """
    candidate_runs = with_group_totals(
        runs,
        ["anchor"],
        ["doc_id", "first"],
        "occurrences > 1",
        occurrences=(F.sum, "places"),
        marks=(bit_or, expr("shiftleft(1L, mark)")),
    )
    run = struct("anchor", "first", "windows", (col("marks") == -1).alias("crowded"))
    return candidate_runs.groupBy(*DOCUMENT_KEYS).agg(collect_set(run).alias("runs"))


def _stretches(texts: DataFrame, candidates: DataFrame, window: int) -> DataFrame:
    """Extract the text of each candidate segment and assign its shard key.

    A hot anchor would skew its shard, so each of its windows is sharded by its own hash instead.
    """

    def extract_segments(words: Column) -> Column:
        def with_words(run: Column) -> Column:
            segment_words = F.slice(
                words, run["first"] + 1, run["windows"] + window - 1
            )
            return run.withField("words", segment_words)

        return transform("runs", with_words)

    words = regexp_extract_all("text", lit(r"\S+"), 0)
    segments = attach(texts, candidates, DOCUMENT_KEYS).select(
        *DOCUMENT_KEYS, inline(bound(words, extract_segments))
    )
    offsets = sequence(lit(0), when(col("crowded"), col("windows") - 1).otherwise(0))
    window_words = F.slice("words", col("skip") + 1, window)
    exploded = segments.withColumn("skip", explode(offsets)).withColumns(
        {
            "text": array_join(
                when(col("crowded"), window_words).otherwise(col("words")), " "
            ),
            "first": col("first") + col("skip"),
        }
    )
    shard_key = when(col("crowded"), xxhash64(lit(1), "text")).otherwise(col("anchor"))
    variant = xxhash64("text").alias("variant")
    return exploded.select(
        shard_key.alias("shard"), variant, "text", *DOCUMENT_KEYS, "first"
    )


def _locate_repeated_spans(segments: DataFrame, window: int) -> DataFrame:
    """Find the repeated word spans in each distinct segment."""
    distinct_segments = segments.groupBy("shard", "variant", "text").agg(
        count("*").alias("copies")
    )
    shards = distinct_segments.repartition("shard").sortWithinPartitions("shard")

    def locate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in iter_batch_slices(batch, "text")
        )
        return (
            _locate_in_shard(shard, window)
            for shard in align_batches_to_groups(chunks, "shard")
        )

    return map_batches(shards, locate_spans, _REPEATED_SPANS_SCHEMA)


def _locate_in_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(shard["text"])
    copy_counts = shard["copies"].to_numpy()[words.owners]
    starts, ends = _find_verified_occurrences(
        words, copy_counts, *_find_repeated_passages(words, copy_counts, window)
    )

    start_counts = np.bincount(starts, minlength=len(words) + 1)
    covered = (
        np.cumsum(start_counts - np.bincount(ends, minlength=len(words) + 1))[:-1] > 0
    )
    edges = np.append(
        np.flatnonzero(group_start_mask(covered, words.owners)), len(words)
    )
    starts = edges[:-1][covered[edges[:-1]]]
    ends = edges[1:][covered[edges[:-1]]]
    row_indices = words.owners[starts]
    return pa.record_batch(
        {
            "shard": shard["shard"].take(row_indices),
            "variant": shard["variant"].take(row_indices),
            "start": (starts - words.bounds[row_indices]).astype(np.int32),
            "end": (ends - words.bounds[row_indices]).astype(np.int32),
        }
    )


def _find_repeated_passages(
    words: Words, copy_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of one occurrence of each repeated passage, detected by hash.

    A passage is a maximal chain of repeated windows that always occur together. It therefore
    repeats as a whole, and every repeated window belongs to exactly one passage.
    """

    def count_ngrams(width: int) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(words.remaining >= width)
        hashes = window_hashes(words.hashes, width)[positions]
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        counts = np.zeros(len(words))
        is_first = np.zeros(len(words), bool)
        counts[positions] = np.bincount(inverse, copy_counts[positions])[inverse]
        is_first[positions[first_indices]] = True
        return counts, is_first

    (window_counts, is_first), (extended_counts, _) = count_ngrams(
        window
    ), count_ngrams(window + 1)
    is_repeated = window_counts > 1
    is_chained = (
        is_repeated
        & (extended_counts == window_counts)
        & (extended_counts == np.roll(window_counts, -1))
    )
    chain_starts = np.flatnonzero(is_repeated & ~np.roll(is_chained, 1))
    chain_ends = np.flatnonzero(is_repeated & ~is_chained)
    return (
        chain_starts[is_first[chain_starts]],
        chain_ends[is_first[chain_starts]] + window,
    )


def _find_verified_occurrences(
    words: Words, copy_counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all occurrences of the candidate passages that an exact match confirms as repeats."""
    if not len(starts):
        return starts, ends
    symbols_per_word = int(words.ids.max()).bit_length() // _SYMBOL_BITS + 1
    symbols = (
        words.ids[:, None] >> _SYMBOL_BITS * np.arange(symbols_per_word)
        & 2**_SYMBOL_BITS - 1
    )
    # The first symbol of each word uses a separate alphabet, so a match can't start mid-word.
    symbols[:, 0] += 2**_SYMBOL_BITS
    encoded = (symbols + 1).astype(np.uint8).tobytes().decode("latin-1")

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        automaton.add_word(
            encoded[start * symbols_per_word : end * symbols_per_word], passage_id
        )
    automaton.make_automaton()
    end_indices, passage_ids = np.array(list(automaton.iter(encoded))).T

    lengths = (ends - starts)[passage_ids]
    match_starts = (end_indices + 1) // symbols_per_word - lengths
    in_bounds = words.remaining[match_starts] >= lengths
    is_verified = in_bounds & (
        np.bincount(passage_ids, copy_counts[match_starts] * in_bounds)[passage_ids] > 1
    )
    return match_starts[is_verified], match_starts[is_verified] + lengths[is_verified]


def _compute_retained_spans(
    segments: DataFrame, repeated_spans: DataFrame
) -> DataFrame:
    """Return each document's word ranges outside the repeated spans. The last range has a null end."""
    joined = salted_join(
        segments.drop("text"), repeated_spans, ["shard", "variant"], ["doc_id", "first"]
    )
    span = struct(
        *((col("first") + col(edge)).alias(edge) for edge in ("start", "end"))
    )
    spans = joined.groupBy(*DOCUMENT_KEYS).agg(collect_set(span).alias("spans"))
    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    gaps = zip_with(
        array_prepend(sort_array("spans.end"), 0),
        sort_array("spans.start"),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    valid_gaps = F.filter(
        gaps, lambda gap: gap["end"].isNull() | (gap["start"] < gap["end"])
    )
    return spans.select(*DOCUMENT_KEYS, valid_gaps.alias("gaps"))


def _cut(df: DataFrame) -> DataFrame:
    text = col("row.text")

    def build_result(
        retained_text: Column, n_words: Column, n_removed: Column
    ) -> Column:
        counts = (
            n_words.cast("bigint").alias("n_words"),
            n_removed.cast("bigint").alias("n_removed"),
        )
        return struct(retained_text.alias("text"), *counts)

    def remove_repeats(words: Column) -> Column:
        def slice_words(gap: Column) -> Column:
            end = coalesce(gap["end"], size(words))
            return F.slice(words, gap["start"] + 1, end - gap["start"])

        def join_words(retained: Column) -> Column:
            return build_result(
                array_join(retained, ""), size(words), size(words) - size(retained)
            )

        return bound(flatten(transform("gaps", slice_words)), join_words)

    unchanged = build_result(
        text, coalesce(regexp_count(text, lit(r"\S+")), lit(0)), lit(0)
    )
    cleaned = bound(regexp_extract_all(text, lit(r"\S+\s*"), 0), remove_repeats)
    result = df.withColumn(
        "cut", when(col("gaps").isNull(), unchanged).otherwise(cleaned)
    )
    return unpack_rows(
        result, **{name: col("cut")[name] for name in ("text", "n_words", "n_removed")}
    )
