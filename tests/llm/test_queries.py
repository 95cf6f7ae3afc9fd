"""Compare the queries, as configured, with Python reference implementations on full tables.

Queries that need a longer reference implementation are tested alongside their operator.
"""

import base64
import hashlib
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sessionveil.llm import queries
from tests.llm.corpora import (
    SENTENCEPIECE_MODEL,
    WORD_TOKENIZER,
    collect_by_id,
    create_docs_df,
    read_arrow_table,
    split_words,
)


@pytest.fixture(scope="module")
def texts(generated):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_arrow_table(generated.path).to_pylist()
    }


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def test_repetition_quality(spark, generated, texts):
    rows_by_id = collect_by_id(queries.repetition_quality(spark, generated.path))
    assert set(rows_by_id) == set(texts)
    for doc_id, row in rows_by_id.items():
        words = split_words(texts[doc_id])
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
        assert (row.n_words, row.n_repeat_words) == (
            len(words),
            len(repeated_positions),
        )
        assert row.base_failed == (
            len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        )
        assert not (row.kept and row.base_failed)


def test_token_counts(spark, generated, texts, ids):
    rows_by_id = collect_by_id(queries.document_token_counts(spark, generated.path))
    assert {doc_id: tuple(row)[1:] for doc_id, row in rows_by_id.items()} == {
        doc_id: (len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 2_048)
        for doc_id, token_ids in ids.items()
    }


def test_archived_pages(spark, generated):
    pages = read_arrow_table(generated.path, "pages").to_pylist()
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    last_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]
    actual = queries.archived_pages(spark, generated.path).collect()
    assert sorted(tuple(row)[:5] for row in actual) == expected


def test_packed_documents(spark, generated, ids):
    segments = queries.packed_documents(spark, generated.path).collect()
    packed_token_counts = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        expected_ids = [*ids[segment.doc_id], 1][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
        assert (
            segment.start == packed_token_counts[segment.doc_id]
            and segment.offset + segment.length <= 2_048
        )
        packed_token_counts[segment.doc_id] += segment.length
    assert packed_token_counts == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids.items()
    }
    assert packed_token_counts.total() > 0.98 * 2_048 * len(
        {segment.sequence_id for segment in segments}
    )


def test_very_short_documents_are_packed_with_little_padding(spark, tmp_path):
    create_docs_df(spark, ["a " * 10] * 10_000, 1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    segments_df = queries.packed_documents(spark, str(tmp_path))
    assert (
        11 * 10_000
        > 0.97 * 2_048 * segments_df.select("sequence_id").distinct().count()
    )


def test_near_duplicate_groups(spark, generated, texts):
    shingles_by_id = {}
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
        starts = range(max(len(words) - 4, min(len(words), 1)))
        shingles_by_id[doc_id] = {
            " ".join(words[start : start + 5]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in shingles_by_id}
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingles_by_id.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            left
            and 100 * len(left) >= 85 * len(right)
            and 185 * len(left & right) >= 85 * (len(left) + len(right))
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    rows_by_id = collect_by_id(queries.near_duplicate_groups(spark, generated.path))
    assert {doc_id: row.component_id for doc_id, row in rows_by_id.items()} == labels


def test_sentence_piece_round_trip(spark, generated, texts):
    reference_tokenizer = SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL)
    rows_by_id = collect_by_id(queries.sentence_piece_round_trip(spark, generated.path))
    expected = dict(zip(texts, reference_tokenizer.encode(list(texts.values()))))
    assert {doc_id: row.ids for doc_id, row in rows_by_id.items()} == expected
