import hashlib
import io
from unittest.mock import Mock

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sessionveil.llm import queries, seekable
from sessionveil.llm.infilling import (
    Sentinels,
    fill_in_middle,
    frame_documents,
    restore_order,
)
from sessionveil.llm.seekable import FramedText, compress_texts, decompress_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    random_sentence,
    run_duckdb_query,
    add_conflicting_columns,
)
from tests.support import assert_same_table

TEXTS = st.text("a<>PSé€\U0001f600", max_size=40)


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _decode_framed(framed):
    return b"".join(framed.stream()).decode()


def _reference_example(doc_id, text, seed=1):
    """Compute the expected form, prefix length, middle length and output by string slicing."""
    draws = [
        int(_sha256(f"{seed}:{doc_id}")[offset : offset + 8], 16)
        for offset in (0, 8, 16, 24)
    ]
    if (
        not text
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
        or draws[2] % 100 >= 90
    ):
        return "plain", None, None, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    if draws[3] % 100 < 20:
        return "spm", start, end - start, suffix + prefix + middle
    return "psm", start, end - start, prefix + suffix + middle


@settings(deadline=None)
@given(TEXTS, st.integers(4, 12), st.lists(st.integers(0, 40), max_size=4))
def test_framed_text_split_and_find_match_string_operations(text, frame_bytes, offsets):
    framed = FramedText.of(text.encode(), frame_bytes)
    bounds = [0, *sorted(min(offset, len(text)) for offset in offsets), len(text)]
    parts = framed.split(*bounds[1:-1])
    assert list(map(_decode_framed, parts)) == [
        text[start:stop] for start, stop in zip(bounds, bounds[1:])
    ]
    joined = FramedText.joined(parts)
    assert (
        joined.sha256() == _sha256(text)
        and joined.ends[-1:] == [len(text)][: len(text)]
    )
    markers = ["<P>", "é€", "a"]
    positions = joined.find(*(marker.encode() for marker in markers))
    assert positions == [
        text.index(marker) if marker in text else None for marker in markers
    ]


def test_split_decompresses_only_affected_frames(monkeypatch):
    framed = FramedText.of(random_sentence(1, 10_000).encode(), 100)
    monkeypatch.setattr(seekable, "_opened", Mock(wraps=seekable._opened))
    for offsets, expected_count in [((150, 40_050), 2), ((110, 190), 1), ((0, 300), 0)]:
        seekable._opened.reset_mock()
        joined = FramedText.joined(framed.split(*offsets))
        assert seekable._opened.call_count == expected_count
        assert len(set(framed.frames) - set(joined.frames)) == expected_count


def test_examples_from_stored_frames_match_string_slicing(spark, output):
    sentinel_like_texts = ["<P", "a<S>b", "<M", "M>", "<<S", "x" * 6 + "<M>", "<p>"]
    texts = [*EDGE_CASE_TEXTS, *sentinel_like_texts, "é€\U0001f600" * 20] * 8 + [
        random_sentence(1, 50_000)
    ]
    frame_documents(create_docs_df(spark, texts), frame_bytes=7).write.parquet(
        str(output)
    )
    for seed in (1, 2):
        examples_df = fill_in_middle(
            spark.read.parquet(str(output)), seed=seed, digests=True
        )
        actual = collect_by_id(decompress_texts(examples_df))
        restored = collect_by_id(decompress_texts(restore_order(examples_df)))
        for doc_id, text in enumerate(text or "" for text in texts):
            row, expected = actual[doc_id], _reference_example(doc_id, text, seed)
            assert (row.form, row.prefix_chars, row.middle_chars, row.text) == expected
            assert (row.n, row.output_sha256) == (len(text), _sha256(row.text))
            assert (row.restored_sha256, restored[doc_id].text) == (_sha256(text), text)
        assert {row.form for row in actual.values()} == {"plain", "psm", "spm"}


def test_example_is_valid_zstandard_stream(spark):
    text = random_sentence(1, 20_000)
    (row,) = fill_in_middle(frame_documents(create_docs_df(spark, [text]))).collect()
    stream = io.BytesIO(b"".join(row.framed.frames))
    reader = zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True)
    assert reader.read().decode() == _reference_example(0, text)[3] != text
    assert row.output_sha256 is None


def test_handles_null_ids_duplicates_extra_columns_and_empty_input(spark):
    docs_df = create_docs_df(
        spark, [(None, "no id"), (1, "some text"), (1, "some text")]
    )
    framed_df = frame_documents(
        add_conflicting_columns(docs_df, "cuts", "FORM", "n", "framed")
    )
    actual = decompress_texts(fill_in_middle(framed_df)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [
        "no id",
        *[_reference_example(1, "some text")[3]] * 2,
    ]
    assert all(row.cuts == row["a.b"] == "mine" != row.form for row in actual)
    assert (
        fill_in_middle(
            frame_documents(create_docs_df(spark, [])), digests=True
        ).collect()
        == []
    )


def test_supports_custom_sentinels_and_rates(spark):
    sentinels = Sentinels("«pre»", "«mid»", "«suf»")
    texts = [f"<P> {random_sentence(seed, 9)}" for seed in range(20)]
    framed_df = frame_documents(
        create_docs_df(spark, [*texts, "a «mid» b"]), sentinels, frame_bytes=4
    )
    examples_df = fill_in_middle(
        framed_df, sentinels, percent=100, suffix_first_percent=100
    )
    actual = collect_by_id(decompress_texts(restore_order(examples_df, sentinels)))
    assert [(actual[i].form, actual[i].text) for i in range(20)] == [
        ("spm", text) for text in texts
    ]
    assert actual[20].form == "plain"
    with pytest.raises(ValueError, match="ambiguous"):
        Sentinels("|p|", "|m|", "|s|")


def test_restore_order_handles_any_framing_and_returns_null_if_malformed(spark):
    # Synthetic data: one valid example and three deliberately malformed ones.
    texts = ["<P>ab<S>ef<M>cd", "<P>ab<M>cd", "x<P>a<S>b<M>c", "<P>a<M>b<S>c"]
    examples_df = compress_texts(
        create_docs_df(spark, texts), frame_bytes=6
    ).withColumn("form", lit("psm"))
    actual = collect_by_id(decompress_texts(restore_order(examples_df)))
    assert [actual[i].text for i in range(4)] == ["abcdef", None, None, None]


def test_query_matches_reference_sql(spark, generated):
    expected = run_duckdb_query(generated.path, queries.INFILLING_EXAMPLES_SQL)
    assert_same_table(queries.infilling_examples(spark, generated.path), expected)
