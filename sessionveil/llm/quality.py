"""Quality filters that reject short or repetitive documents."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sessionveil.llm.batches import to_bytes_list, map_values, expand_ranges, totals
from sessionveil.llm.frames import encode_utf8, with_struct_fields
from sessionveil.llm.suffix_array import maximal_repeats
from sessionveil.llm.words import Words, is_space

SYMBOLS = b"#*$%&|<>"
_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, repeat_fraction double, longest_repeat bigint,
    repeat_spans array<struct<start: bigint, length: bigint>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for repetition within a document. Lengths are in words."""

    min_words: int = 20
    min_repeat: int = 8
    max_repeat_word_percent: int = 30
    max_repeat_fraction: float = 0.25
    max_longest_repeat: int = 250


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to every row, without a shuffle.

    Maximal repeats are found with a word-level suffix array. All occurrences of repeats with at
    least ``min_repeat`` words are merged into ``repeat_spans`` (0-based word positions).

    - ``n_words``: word count. ``word_chars``: code points in words. ``n_symbols``: occurrences of
      ``SYMBOLS``. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` and ``repeat_fraction``: word count and fraction of ``word_chars`` covered
      by the spans. ``longest_repeat``: words in the longest repeat, even if below ``min_repeat``.
    - ``base_failed``: too few words, or too high a percentage of repeated words.
    - ``kept``: not ``base_failed``, and within ``max_repeat_fraction`` and ``max_longest_repeat``.

    Null and blank texts get zero metrics and are rejected. Rows are evaluated independently, so ids
    are ignored and duplicate rows get the same result. Empty input returns an empty DataFrame.
    Memory usage is proportional to the longest document.
    """
    compute_metrics = map_values(
        docs.sparkSession, partial(_measure, rules=rules), _RESULT_SCHEMA
    )
    return with_struct_fields(docs, compute_metrics(encode_utf8("text")))


def _measure(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words = Words(texts)
    starts, lengths = maximal_repeats(words.owners << 32 | words.ids, words.remaining)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    meets_min_length = lengths >= rules.min_repeat
    starts, lengths = _merge_spans(
        starts[meets_min_length], lengths[meets_min_length], words.owners
    )
    repeat_mask = np.zeros(len(words), bool)
    repeat_mask[expand_ranges(starts, lengths)] = True

    code_point_mask = ~is_space(words.data) & (words.data & 0xC0 != 0x80)
    chars_per_word = np.add.reduceat(code_point_mask, words.starts, dtype=np.int64)
    word_chars = totals(chars_per_word, words.bounds)
    n_repeat_words = totals(repeat_mask, words.bounds)
    repeat_fraction = totals(chars_per_word * repeat_mask, words.bounds) / np.maximum(
        word_chars, 1
    )
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_word_percent * words.counts
    )
    within_limits = (repeat_fraction <= rules.max_repeat_fraction) & (
        longest_repeat <= rules.max_longest_repeat
    )

    text_bytes = to_bytes_list(texts)
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[words.owners[starts]], lengths], ["start", "length"]
    )
    span_offsets = np.searchsorted(starts, words.bounds).astype(np.int32)
    columns = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.array([_count_symbols(text) for text in text_bytes], np.int64),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in text_bytes], np.int64
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": within_limits & ~base_failed,
        "repeat_fraction": repeat_fraction,
        "longest_repeat": longest_repeat,
        "repeat_spans": pa.ListArray.from_arrays(span_offsets, spans),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _merge_spans(
    starts: np.ndarray, lengths: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per text. Spans never nest, so ends are sorted too."""
    ends = starts + lengths
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (
        doc_indices[starts[1:]] != doc_indices[starts[:-1]]
    )
    return starts[is_new_span], ends[np.roll(is_new_span, -1)] - starts[is_new_span]


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))
