"""End-to-end pipeline tests and checks of the input contract shared by all operators."""

from functools import partial

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from sessionveil.llm.lines import remove_aligned_blocks
from sessionveil.llm.merkle import fingerprint_documents
from sessionveil.llm.minhash import group_near_duplicates
from sessionveil.llm.quality import judge_repetition
from sessionveil.llm.sentence_pieces import encode_pieces
from sessionveil.llm.substrings import remove_repeated_passages
from sessionveil.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL,
    WORD_TOKENIZER,
    collect_by_id,
    create_docs_df,
    random_sentence,
)
from tests.support import file_contents

# Operators keyed by one of their output columns.
OPERATORS = {
    "kept": judge_repetition,
    "n_tokens": partial(count_tokens, tokenizer=WORD_TOKENIZER),
    "fingerprint": fingerprint_documents,
    "n_removed": remove_repeated_passages,
    "n_lines": remove_aligned_blocks,
    "component_id": group_near_duplicates,
    "ids": partial(encode_pieces, model=SENTENCEPIECE_MODEL),
}
CONFLICTING_COLUMN_NAMES = [
    "row",
    "version",
    "result",
    "_salt",
    "first",
    "gaps",
    "removed",
    "a.b",
    "with `tick`",
]


def _write_documents(spark, rows, folder):
    docs_df = create_docs_df(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "source": lit("s"), "kept": lit("extra")}
    )
    docs_df.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("result", OPERATORS)
def test_operators_preserve_extra_columns_and_overwrite_output_columns(spark, result):
    extra_columns = [
        lit("mine").alias(name) for name in (*CONFLICTING_COLUMN_NAMES, result.upper())
    ]
    rows = [(1, "some text"), (1, "some text"), (None, "more"), (2, None)]
    actual = OPERATORS[result](
        create_docs_df(spark, rows).select("*", *extra_columns)
    ).collect()
    assert len(actual) == 4
    assert all(
        row[name] == "mine" for row in actual for name in CONFLICTING_COLUMN_NAMES
    )
    assert all(row[result] != "mine" and result.upper() not in row for row in actual)


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_no_rows(spark, result):
    assert OPERATORS[result](create_docs_df(spark, [])).collect() == []


def test_pipeline_applies_all_stages_and_resumes_from_existing_output(
    spark, tmp_path, output
):
    line = random_sentence(1, 30)
    passage = random_sentence(2, 60)
    body = random_sentence(3, 200)
    rows = [
        (0, f"{line}\n{random_sentence(10, 30)}"),
        (1, "spam and eggs " * 30),
        (2, f"{random_sentence(11, 30)}\n{line}"),
        (3, f"{line}\n{random_sentence(10, 30)}"),
        *[(4, body)] * 2,
        (5, f"{body} edited"),
        (6, f"{random_sentence(12, 90)} {passage}"),
        (7, f"{passage} {random_sentence(13, 90)}"),
        (8, random_sentence(15, 150_000)),
        (None, random_sentence(14, 25)),
        *((100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    folder = _write_documents(spark, rows, tmp_path)
    packed_df = corpus_pipeline.run(spark, folder, str(output))

    stage_dfs = [spark.read.parquet(str(path)) for path in sorted(output.iterdir())]
    assert all(df.columns == corpus_pipeline.COLUMNS for df in stage_dfs[:-1])
    expected_ids = {None, 0, 2, 4, 6, 7, 8}
    ids_by_stage = [{row.doc_id for row in df.collect()} for df in stage_dfs[:-1]]
    assert ids_by_stage == [
        expected_ids | {3, 5},
        expected_ids | {5},
        expected_ids,
        expected_ids,
    ]
    retained = collect_by_id(stage_dfs[-2])
    assert [retained[i].text.strip() for i in (2, 4, 7)] == [
        random_sentence(11, 30),
        body,
        random_sentence(13, 90),
    ]
    assert all(row.n_chars == len(row.text) for row in retained.values())
    assert {row.doc_id for row in packed_df.collect()} == expected_ids

    contents_before = file_contents(output)
    corpus_pipeline.run(spark, folder, str(output))
    assert file_contents(output) == contents_before


@pytest.mark.parametrize("stage", ["line_dedup", "substring_dedup"])
def test_dedup_stage_rewrites_each_text_once(spark, tmp_path, stage):
    folder = _write_documents(spark, [random_sentence(1, 50)] * 2, tmp_path)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder)
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("array_join(")
        == 1
    )


@pytest.mark.parametrize("stage", ["line_dedup", "substring_dedup"])
def test_drops_documents_made_too_short_by_dedup(spark, tmp_path, stage):
    shared_text = random_sentence(1, 60)
    texts = [
        f"{shared_text}\n\t{random_sentence(n_words, n_words)} "
        for n_words in (40, 19, 20)
    ]
    folder = _write_documents(spark, [*texts, "short but not cut", None], tmp_path)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    retained = collect_by_id(
        dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder)
    )
    assert set(retained) == {0, 2, 3, 4} and retained[
        2
    ].text.strip() == random_sentence(20, 20)


def test_empty_corpus_produces_no_packed_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_documents(spark, [], tmp_path)).count() == 0
    )
