import hashlib

import pytest
from pyspark.sql.functions import coalesce, lit

from sessionveil.llm.merkle import fingerprint_documents, diff_snapshots
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    random_words,
    random_sentence,
    add_conflicting_columns,
)

PARAGRAPHS = [random_sentence(seed, 12) for seed in range(40)]


def _root(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += hash_node("paragraph", paragraph)
        if not paragraph or sections[-1][-1] in "048c":
            sections.append("")
    return hash_node(
        "root",
        "".join(hash_node("section", section) for section in sections if section),
    )


def test_merkle_roots_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(PARAGRAPHS),
        "\n".join(map(str, range(100_000))),
    ]
    result_df = fingerprint_documents(create_docs_df(spark, texts))
    actual = collect_by_id(result_df.select("doc_id", "fingerprint"))
    assert [actual[i].fingerprint for i in range(len(texts))] == list(map(_root, texts))
    assert len({row.fingerprint for row in actual.values()}) == len(texts) - 1
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_reports_draft_similarity_and_first_edit(spark):
    full_text = "\n".join(PARAGRAPHS)
    pairs = [
        (None, ""),
        ("aaa\nbbbbb", "aaa\nc"),
        ("a", "b"),
        ("a", "a\nb"),
        *((full_text, full_text.replace(PARAGRAPHS[i], "new")) for i in range(40)),
        *((full_text, "\n".join(PARAGRAPHS[:i])) for i in range(1, 40)),
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, draft string")
    actual = collect_by_id(fingerprint_documents(docs_df, draft="draft"))
    assert [actual[i].near_draft for i in range(4)] == pytest.approx(
        [1, 8 / 16, 0, 4 / 6]
    )
    first_edits = [actual[i].draft_first_edit for i in range(len(pairs))]
    assert first_edits == [None, 1, 0, 1, *range(40), *range(1, 40)]


def test_snapshot_diff_locates_changed_paragraphs(spark):
    edited = ["inserted", *PARAGRAPHS[:20], "changed", *PARAGRAPHS[21:]]
    old_df = create_docs_df(
        spark, ["\n".join(PARAGRAPHS), "same", "gone", (None, "nameless")]
    )
    new_df = create_docs_df(spark, ["\n".join(edited), "same"])
    diff_df = diff_snapshots(
        fingerprint_documents(old_df), fingerprint_documents(new_df)
    )
    actual = diff_df.select(
        coalesce("doc_id", lit(-1)), "change", "paragraph"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (-1, "removed", 0),
        (0, "added", 0),
        (0, "added", 21),
        (0, "removed", 20),
        (2, "removed", 0),
    ]


def _phrases(text):
    delimiters, phrases = " \t\n\r.,;:!?。", set()

    def find_run_end(line, start, max_chars, is_delimiter):
        end = start
        while (
            end < min(len(line), start + max_chars)
            and (line[end] in delimiters) == is_delimiter
        ):
            end += 1
        return end

    for paragraph in (text or "").split("\n"):
        line, end = paragraph + "\n", 0
        while (start := end) < len(line):
            for _ in range(4):
                if line[end] not in delimiters:
                    end = find_run_end(line, end, 32, is_delimiter=False)
                    end += line[end] == " "
            end = find_run_end(line, end, 8, is_delimiter=True)
            phrases.add(line[start:end])
    return phrases


def test_similarity_matches_reference(spark):
    def count_chars(phrases):
        return sum(map(len, phrases))

    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(random_words(seed, seed, vocabulary=30)) for seed in range(60)),
    ]
    texts += [
        "😀" * 300,
        "😀" * 200 + "." * 30,
        "日本。語、 a  b\tc",
        "日本。a, b\tc",
        "." * 30,
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(zip(texts, texts[1:]))]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, draft string")
    actual = collect_by_id(fingerprint_documents(docs_df, draft="draft"))
    for doc_id, *pair in rows:
        text_phrases, draft_phrases = map(_phrases, pair)
        expected = (
            2
            * count_chars(text_phrases & draft_phrases)
            / (count_chars(text_phrases) + count_chars(draft_phrases))
        )
        assert actual[doc_id].near_draft == pytest.approx(expected)


@pytest.mark.parametrize("gap", [". ", " ", ""])
def test_similarity_reflects_unchanged_fraction_of_long_paragraph(spark, gap):
    def build_paragraph(n_unchanged):
        return gap.join(
            f"é{i + 50_000 * (i >= n_unchanged):05d}" for i in range(40_000)
        )

    rows = [
        (n_unchanged, build_paragraph(40_000), build_paragraph(n_unchanged))
        for n_unchanged in (0, 10_000, 20_000, 39_999)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, draft string")
    result_df = fingerprint_documents(docs_df, draft="draft").select(
        "doc_id", "near_draft"
    )
    for n_unchanged, similarity in result_df.collect():
        assert similarity < 1 and similarity == pytest.approx(
            n_unchanged / 40_000, abs=0.01
        )


def test_inserted_word_changes_phrases_only_up_to_next_punctuation(spark):
    text = ". ".join(PARAGRAPHS)
    docs_df = spark.createDataFrame(
        [(text, f"inserted {text}")], "text string, draft string"
    )
    assert 0.95 < fingerprint_documents(docs_df, draft="draft").first().near_draft < 1


def test_snapshot_diff_handles_duplicate_rows_and_empty_input(spark):
    duplicates_df = fingerprint_documents(create_docs_df(spark, [(1, "a"), (1, "a")]))
    duplicates_df = add_conflicting_columns(duplicates_df, "hash", "section", "change")
    empty_df = fingerprint_documents(create_docs_df(spark, []))
    assert (
        list(map(tuple, diff_snapshots(empty_df, duplicates_df).collect()))
        == [(1, "added", 0, 0, 2)] * 2
    )
    assert (
        diff_snapshots(duplicates_df, duplicates_df).isEmpty()
        and diff_snapshots(empty_df, empty_df).isEmpty()
    )
