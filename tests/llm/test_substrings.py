import random
from collections import Counter

import duckdb
import pytest

from sessionveil.llm.queries import (
    REPEATED_PASSAGE_REMOVAL_SQL,
    repeated_passage_removal,
)
from sessionveil.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    random_words,
    random_sentence,
    split_words,
)
from tests.support import assert_same_table


def _check_duplicate_substrings(spark, texts, window):
    def extract_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for text in texts for ngram in extract_ngrams(split_words(text))
    )
    rows_by_id = collect_by_id(
        remove_repeated_passages(create_docs_df(spark, texts), window=window)
    )
    for doc_id, text in enumerate(texts):
        row, words = rows_by_id[doc_id], split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert removed_positions or row.text == text


def test_overlapping_passages_match_brute_force(spark):
    source_words = random_words(0, 3_000)
    rng = random.Random(1)

    def sample_passage():
        start = rng.randrange(len(source_words))
        return " ".join(
            source_words[start : start + rng.choice([20, 34, 35, 36, 60, 150])]
        )

    texts = [
        f"{sample_passage()}\n{random_sentence(seed, seed % 40)}\t{sample_passage()}"
        for seed in range(1, 50)
    ]
    text_with_repeat = f"{random_sentence(-1, 35)} between {random_sentence(-1, 35)}"
    periodic_texts = ["a b c " * 13, "x y " * 18]
    _check_duplicate_substrings(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *texts,
            text_with_repeat,
            *periodic_texts,
            random_sentence(99, 400_000),
        ],
        35,
    )


@pytest.mark.parametrize("window", [1, 12])
def test_small_vocabulary_matches_brute_force(spark, window):
    texts = [
        " ".join(random_words(seed, seed, vocabulary=2)) + f" u{seed}"
        for seed in range(70)
    ]
    _check_duplicate_substrings(spark, texts, window)


def test_high_frequency_phrase_matches_brute_force(spark):
    phrase = random_sentence(0, 30)
    suffixes = (
        random_sentence(5_000 + (n // 2 if n < 100 else n), 25) for n in range(900)
    )
    texts = [
        f"{random_sentence(n, 25)} {phrase} {suffix}"
        for n, suffix in enumerate(suffixes, start=1)
    ]
    _check_duplicate_substrings(spark, texts, 35)


def test_handles_null_and_duplicate_doc_ids(spark):
    shared_text = random_sentence(1, 40)
    preserved_text = random_sentence(2, 40)
    rows = [
        (None, preserved_text),
        (1, preserved_text),
        (2, shared_text),
        (2, shared_text),
        (3, f"keep {shared_text}"),
        (3, "other"),
    ]
    actual = (
        remove_repeated_passages(create_docs_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (None, preserved_text),
        (1, preserved_text),
        (2, ""),
        (2, ""),
        (3, "keep "),
        (3, "other"),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_query_matches_reference_sql(spark, generated):
    connection = duckdb.connect()
    connection.read_parquet(f"{generated.path}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(REPEATED_PASSAGE_REMOVAL_SQL).to_arrow_table()
    assert_same_table(repeated_passage_removal(spark, generated.path), expected)
