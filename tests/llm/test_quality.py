from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionveil.llm.quality import judge_repetition
from sessionveil.llm.suffix_array import suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    random_words,
    random_sentence,
    split_words,
)


def _repeated_positions(words, width):
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(width)
    }


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    order, lcp = suffix_array(
        np.array(symbols, np.int64), np.arange(len(symbols), 0, -1)
    )
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert order.tolist() == expected
    for left, right, length in zip(expected, expected[1:], lcp.tolist()):
        assert symbols[left : left + length] == symbols[right : right + length]
        assert symbols[left : left + length + 1] != symbols[right : right + length + 1]


def test_repetition_metrics_match_brute_force(spark):
    repetitive_texts = [
        " ".join(random_words(seed, 20 + seed, vocabulary=2)) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        random_sentence(0, 50),
        random_sentence(0, 50),
    ]
    rows_by_id = collect_by_id(judge_repetition(create_docs_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        row, words = rows_by_id[doc_id], split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        repeated_positions = _repeated_positions(words, 8)
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(char in "#*$%&|<>" for char in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated_positions)
        spans = [
            range(span.start, span.start + span.length) for span in row.repeat_spans
        ]
        assert [position for span in spans for position in span] == sorted(
            repeated_positions
        )
        assert row.longest_repeat == 0 or _repeated_positions(words, row.longest_repeat)
        assert not _repeated_positions(words, row.longest_repeat + 1)
        assert row.base_failed == (
            len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        )
        assert not (row.kept and row.base_failed)


def test_each_threshold_rejects_independently(spark):
    def build_text_with_repeat(repeat_length, filler_length):
        return f"{random_sentence(1, repeat_length)} {random_sentence(2, filler_length)} {random_sentence(1, repeat_length)}"

    texts = [
        random_sentence(3, 20),
        build_text_with_repeat(10, 200),
        build_text_with_repeat(14, 72),
        build_text_with_repeat(251, 5_000),
    ]
    rows_by_id = collect_by_id(
        judge_repetition(create_docs_df(spark, [*texts, random_sentence(3, 19)]))
    )
    assert [rows_by_id[doc_id].kept for doc_id in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert [rows_by_id[doc_id].base_failed for doc_id in range(5)] == [False] * 4 + [
        True
    ]


def test_long_document_is_measured_without_truncation(spark):
    text = f"{random_sentence(1, 40)} {random_sentence(2, 600_000)} {random_sentence(1, 40)}"
    (row,) = judge_repetition(create_docs_df(spark, [text])).drop("text").collect()
    assert (row.n_words, row.n_repeat_words, row.longest_repeat) == (600_080, 80, 40)
