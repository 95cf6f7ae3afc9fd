import os
import struct
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from sessionveil.llm.sentence_pieces import (
    PieceModel,
    _Codec,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SENTENCEPIECE_MODEL,
    WORD_TOKENIZER,
    collect_by_id,
    create_docs_df,
    random_sentence,
)

REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL)


def _encode_protobuf_field(field_number, value):
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def _build_unigram_model(byte_fallback):
    """Build a serialized SentencePiece unigram model with synthetic pieces and scores."""
    subwords = ["\u2581", "\u2581ab", "\u2581a", "abc", "bc", "a", "b", "c"]
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256) if byte_fallback]
    pieces += [
        (subword, -1.0 - 0.37 * rank**1.3, 1) for rank, subword in enumerate(subwords)
    ]
    entries = (
        _encode_protobuf_field(1, piece.encode())
        + _encode_protobuf_field(2, score)
        + _encode_protobuf_field(3, piece_type)
        for piece, score, piece_type in pieces
    )
    trainer_spec = _encode_protobuf_field(3, 1) + _encode_protobuf_field(
        35, int(byte_fallback)
    )
    return (
        b"".join(_encode_protobuf_field(1, entry) for entry in entries)
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, b"")
    )


def test_encode_and_decode_match_reference_tokenizer(spark):
    texts = [*EDGE_CASE_TEXTS, random_sentence(1, 100_000)]
    encoded_df = encode_pieces(
        create_docs_df(spark, texts), SENTENCEPIECE_MODEL, round_trip=True
    )
    rows_by_id = collect_by_id(decode_pieces(encoded_df, SENTENCEPIECE_MODEL))
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        expected_ids = REFERENCE_TOKENIZER.encode(text or "")
        assert (row.ids, row.n_tokens) == (expected_ids, len(expected_ids))
        assert (
            row.decoded
            == REFERENCE_TOKENIZER.decode(expected_ids)
            == (text or "").replace("\u2581", " ")
        )
        assert row.round_trip == (row.decoded == (text or ""))
        assert row.parity or "   " in text


def test_rebuilt_tokenizer_matches_reference_on_full_documents(generated):
    texts = pq.read_table(generated.folder / "documents.parquet")["text"].to_pylist()[
        :200
    ]
    with open(SENTENCEPIECE_MODEL, "rb") as file:
        rebuilt_tokenizer = PieceModel.parse(file.read()).tokenizer()
    assert [
        encoding.ids for encoding in rebuilt_tokenizer.encode_batch(texts)
    ] == REFERENCE_TOKENIZER.encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_rebuilt_unigram_model_matches_reference(byte_fallback):
    model_proto = _build_unigram_model(byte_fallback)
    reference_tokenizer = SentencePieceProcessor(model_proto=model_proto)
    codec = _Codec(model_proto)
    texts = ["abc", "  ab   cabc a ", "a éé b", "", " ", "bcbca abab"]
    encoded = codec.encode(pa.array(texts))
    assert encoded.field("ids").to_pylist() == reference_tokenizer.encode(texts)
    assert all(encoded.field("parity").to_pylist())
    expected_texts = [
        reference_tokenizer.decode(token_ids)
        for token_ids in reference_tokenizer.encode(texts)
    ]
    assert codec.decode(encoded.field("ids")).to_pylist() == expected_texts


def test_parity_mismatch_is_flagged_and_uses_original_tokenizer_ids():
    codec = _Codec(_build_unigram_model(True))
    codec.model.scores[codec.model.pieces.index("abc")] = -50.0
    encoded = codec.encode(pa.array(["b a", "b abc"]))
    assert encoded.field("parity").to_pylist() == [True, False]
    assert encoded.field("ids").to_pylist() == codec.original.encode(["b a", "b abc"])


def test_decode_handles_edge_case_token_ids(spark):
    hello_ids = REFERENCE_TOKENIZER.encode("hello")
    partial_utf8_id = REFERENCE_TOKENIZER.piece_to_id("<0xC3>")
    id_lists = [None, [], [1, *hello_ids, 2], [32_000], [-1], [None], [partial_utf8_id]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id bigint, ids array<int>"
    )
    rows_by_id = collect_by_id(decode_pieces(encoded_df, SENTENCEPIECE_MODEL))
    assert [rows_by_id[doc_id].decoded for doc_id in range(7)] == [
        None,
        "",
        "hello",
        None,
        None,
        None,
        "\ufffd",
    ]


def test_parse_rejects_invalid_model():
    with pytest.raises(ValueError):
        PieceModel.parse(b"")


def test_decode_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    token_ids = REFERENCE_TOKENIZER.encode("some text")
    schema = "ids array<int>, row string, DECODED string"
    encoded_df = spark.createDataFrame([(token_ids, "mine", "mine")] * 2, schema)
    actual = decode_pieces(encoded_df, SENTENCEPIECE_MODEL).collect()
    assert list(map(tuple, actual)) == [(token_ids, "mine", "some text")] * 2
    assert decode_pieces(encoded_df.limit(0), SENTENCEPIECE_MODEL).collect() == []


# The thread pool can't be shut down once started, so this must run in a subprocess.
REUSED_WORKER_SCRIPT = """
import os, sys
from pathlib import Path
import pyarrow as pa
from pyspark import TaskContext
from sessionveil.llm.pretokens import json_encoder
from sessionveil.llm.sentence_pieces import _codec

TaskContext._getOrCreate()._cpus = 1
words, pieces = (Path(path).read_bytes() for path in sys.argv[1:])
texts = pa.array(["some words", "and some more"])
json_encoder(words).encode(texts)
before = set(os.listdir("/proc/self/task"))
_codec(pieces, 5).encode(texts)
print(len(set(os.listdir("/proc/self/task")) - before))
"""


@pytest.mark.skipif(
    not os.path.isdir("/proc/self/task"), reason="threads are counted in /proc"
)
def test_reused_worker_starts_requested_threads_after_single_threaded_job():
    command = [
        sys.executable,
        "-c",
        REUSED_WORKER_SCRIPT,
        WORD_TOKENIZER,
        SENTENCEPIECE_MODEL,
    ]
    assert (
        int(
            subprocess.check_output(command, cwd=Path(__file__).parents[2], timeout=120)
        )
        >= 5
    )
