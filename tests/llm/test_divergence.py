import random
import re
from collections import Counter, defaultdict

import pytest

from sessionveil.llm import queries
from sessionveil.llm.divergence import audit_sources, smoothed_share
from tests.llm.corpora import EDGE_CASE_TEXTS, run_duckdb_query, add_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, rows

SCHEMA = "lang string, source string, text string"


def _tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def _smoothed_term_frequencies(counts, vocabulary):
    total = sum(counts[term] + 2 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}


def _reference_audit(docs, min_documents, top_terms):
    """Compute the audit by brute force over all terms and sources, without cells or tiling."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = []
    for lang, source, text in docs:
        term_counts[lang or ""][source or ""].update(_tokenize(text))
        doc_freqs[lang or ""].update(set(_tokenize(text)))
    for lang, source_counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        source_freqs = {
            source: _smoothed_term_frequencies(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        overall_freqs = _smoothed_term_frequencies(
            sum(source_counts.values(), Counter()), vocabulary
        )
        for source, p in source_freqs.items():
            pair_scores = {
                other: sum(
                    (p[term] - q[term]) ** 2 // (p[term] + q[term])
                    for term in vocabulary
                )
                for other, q in source_freqs.items()
                if other != source
            }
            term_scores = {
                term: (p[term] - q) ** 2 // (p[term] + q)
                for term, q in overall_freqs.items()
                if source_counts[source][term] and p[term] > q
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )
                result += [
                    (lang, source, part, item, score, rank)
                    for rank, (item, score) in enumerate(ranked[:limit], start=1)
                ]
    return result


def _corpus():
    rng = random.Random(0)
    words = [a + b for a in "abCDé￮\U0001f600" for b in ("", "x", "Y", "É", " ", "zz")]
    docs = [
        (
            rng.choice(["en", "en", "de", None, ""]),
            rng.choice(["hot"] * 5 + [None, "", "é", "\U0001f600", "￮", *"abcde"]),
            rng.choice(" _1\n").join(rng.choices(words, range(42, 0, -1), k=i % 12)),
        )
        for i in range(600)
    ]
    edge_case_docs = [("en", "odd", text) for text in EDGE_CASE_TEXTS] * 3
    out_of_vocab_docs = [
        ("en", "silent", "123"),
        ("xx", "a", "rare"),
        ("xx", "b", None),
        ("yy", "a", "solo"),
    ]
    return [
        *docs,
        *edge_case_docs,
        *out_of_vocab_docs,
        ("de", "long", "ax ÉÉ " * 500_000),
    ]


@pytest.mark.parametrize(
    "tiles", [{}, {"tile_terms": 9, "tile_sources": 3}], ids=["one", "many"]
)
def test_audit_matches_brute_force_regardless_of_tile_size(spark, tiles):
    docs = _corpus()
    docs_df = add_conflicting_columns(
        spark.createDataFrame(docs, SCHEMA), "term", "count", "value"
    )
    result_df = audit_sources(docs_df, min_documents=3, top_terms=5, **tiles)
    assert_same_rows(rows(result_df), _reference_audit(docs, 3, 5))


def test_tied_terms_are_ranked_in_utf8_byte_order(spark):
    # In UTF-16 the emoji would sort before U+E000 and U+FFEE.
    tied_terms = ["b", "a", "z", "é", "￮", "", "\U0001f600"]
    docs = [
        ("en", "one", " ".join(["top"] * 9 + tied_terms * 2)),
        ("en", "two", "other " * 50),
    ]
    result_df = audit_sources(
        spark.createDataFrame(docs, SCHEMA), min_documents=1, top_terms=7
    )
    terms_df = result_df.filter("source = 'one' AND part = 'term'").orderBy("rank")
    assert [row.item for row in terms_df.collect()] == [
        "top",
        "a",
        "b",
        "z",
        "é",
        "",
        "￮",
    ]
    assert_same_rows(rows(result_df), _reference_audit(docs, 1, 7))


def test_cells_with_equal_scores_are_ranked_together(spark):
    # The sources are so similar that the scores of several cells round down to 0.
    shared_text = "".join(
        f"{term} " * count for term, count in zip("dacb", (3, 5, 7, 2))
    )
    docs = [
        ("en", "one", shared_text + "z " * 40_000),
        ("en", "two", shared_text + "d a c b " * 2),
    ]
    docs.append(("en", "two", "z " * 40_003))
    result_df = audit_sources(
        spark.createDataFrame(docs, SCHEMA), min_documents=1, top_terms=3
    )
    expected = _reference_audit(docs, 1, 3)
    assert [row[3:5] for row in expected if row[1:3] == ("one", "term")] == [
        (t, 0) for t in "abc"
    ]
    assert_same_rows(rows(result_df), expected)


def test_smoothed_share_is_exact_when_product_exceeds_64_bits(spark):
    count = 3 * 10**13 + 1
    total = 7 * 10**14 + 3
    vocab_size = 10**8
    counts_df = spark.createDataFrame(
        [(count, total, vocab_size)], "count long, total long, terms long"
    )
    expected = 1 + 10**9 * (count + 2) // (total + 2 * vocab_size)
    assert rows(counts_df.select(smoothed_share("count", "total"))) == [(expected,)]


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, generated):
    expected = run_duckdb_query(generated.path, queries.SOURCE_DIVERGENCE_SQL)
    assert_same_table(queries.source_divergence(spark, generated.path), expected)
