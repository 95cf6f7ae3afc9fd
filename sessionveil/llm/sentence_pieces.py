"""SentencePiece encoding and decoding with ``tokenizers``, validated against ``sentencepiece``.

The model file is parsed directly and converted to a ``tokenizers`` pipeline: normalizer, metaspace
marker, unigram scores or BPE merges, and byte fallback.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from sessionveil.llm.batches import map_values, sizes_to_offsets, totals, worker_cache
from sessionveil.llm.frames import encode_utf8, with_struct_fields
from sessionveil.llm.pretokens import (
    CachedEncoder,
    broadcast_model,
    set_encoder_threads,
)

SPACE_MARKER = "\u2581"
# Enum values for the piece type and model type in SentencePiece's protobuf schema.
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_SURFACE = " ⁇ "
# Replaces the ids of a pre-token that the two libraries encode differently.
_MISMATCH_SENTINEL = 2**32 - 1


@dataclass(frozen=True)
class PieceModel:
    """The fields of a SentencePiece model file that are needed for encoding."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model. The integer keys are protobuf field numbers."""
        model = _parse_protobuf_fields(content)
        entries = [_parse_protobuf_fields(entry) for entry in model[1]]
        trainer = _parse_protobuf_fields(b"".join(model[2]))
        normalizer = _parse_protobuf_fields(b"".join(model[3]))
        algorithm = _last(trainer, 3, _UNIGRAM)
        marker_is_suffix = _last(trainer, 24, False)
        if not entries or algorithm not in (_UNIGRAM, _BPE) or marker_is_suffix:
            raise ValueError(
                "expected a unigram or BPE model that marks the starts of words"
            )
        return cls(
            pieces=[entry[1][-1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", _last(entry, 2, bytes(4)))[0] for entry in entries
            ],
            kinds=[_last(entry, 3, _NORMAL) for entry in entries],
            algorithm=algorithm,
            byte_fallback=bool(_last(trainer, 35, False)),
            character_map=_last(normalizer, 2, b""),
            dummy_prefix=bool(_last(normalizer, 3, True)),
            squeezes_spaces=bool(_last(normalizer, 4, True)),
        )

    def encodes_words_apart(self) -> bool:
        """Return True if no piece or normalization step crosses a word boundary."""
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        may_add_spaces = bool(self.character_map) and not self.squeezes_spaces
        return self.dummy_prefix and not spans_words and not may_add_spaces

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == _UNIGRAM else self._bpe()
        )
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        return tokenizer

    def detokenizer(self) -> Tokenizer:
        """Build a decode-only tokenizer whose vocabulary has spaces in place of space markers."""
        surfaces = [
            _UNKNOWN_SURFACE if kind == _UNKNOWN else piece.replace(SPACE_MARKER, " ")
            for piece, kind in zip(self.pieces, self.kinds)
        ]
        tokenizer = Tokenizer(models.Unigram([(surface, 0.0) for surface in surfaces]))
        tokenizer.decoder = decoders.ByteFallback()
        return tokenizer

    def _unigram(self) -> models.Unigram:
        vocab = list(zip(self.pieces, self.scores))
        return models.Unigram(vocab, self.kinds.index(_UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model that merges every pair forming a piece, ranked by that piece's score."""
        vocab = {piece: token_id for token_id, piece in enumerate(self.pieces)}
        merges = sorted(
            (-score, -split, piece[:split], piece[split:])
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            for split in range(1, len(piece))
            if kind in (_NORMAL, _USER_DEFINED)
            and piece[:split] in vocab
            and piece[split:] in vocab
        )
        return models.BPE(
            vocab,
            [(left, right) for _, _, left, right in merges],
            unk_token=self.pieces[self.kinds.index(_UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _read_varint(content: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while content[position] & 0x80:
        value |= (content[position] & 0x7F) << shift
        shift, position = shift + 7, position + 1
    return value | content[position] << shift, position + 1


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Return a message's values by field number: integers for varints, bytes otherwise."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(tag & 7)
            size, position = (
                (size, position) if size else _read_varint(message, position)
            )
            value = message[position : position + size]
            position = position + size
        fields[tag >> 3].append(value)
    return fields


def _last(fields: dict[int, list], field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default


class _Codec:
    """A worker's converted tokenizer and the reference implementation used to validate it."""

    def __init__(self, content: bytes):
        self.model = PieceModel.parse(content)
        self.original = SentencePieceProcessor(model_proto=content)

    @cached_property
    def _encoder(self) -> CachedEncoder:
        tokenizer = self.model.tokenizer()

        def encode_and_validate(pretokens: list[str]) -> list[list[int]]:
            # Strip each pre-token's leading space, since the model adds its own dummy prefix.
            texts = [text[1:] for text in pretokens]
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            expected = self.original.encode(texts, num_threads=1)
            return [
                ids if (ids := encoding.ids) == expected_ids else [_MISMATCH_SENTINEL]
                for encoding, expected_ids in zip(encodings, expected)
            ]

        can_split = self.model.encodes_words_apart()
        return CachedEncoder(
            encode_and_validate, (lambda data: data == 0x20) if can_split else None
        )

    def encode(self, texts: pa.Array, round_trip: bool = False) -> pa.StructArray:
        texts = texts.cast(pa.binary())
        ids, offsets = self._encoder.encode(
            pc.binary_join_element_wise(b" ", texts, b"")
        )
        parity = totals(ids == _MISMATCH_SENTINEL, offsets) == 0
        if not parity.all():
            rows = np.split(ids, offsets[1:-1])
            for row_idx in np.flatnonzero(~parity):
                text = texts[row_idx].as_py().decode(errors="replace")
                rows[row_idx] = np.array(self.original.encode(text), np.uint32)
            ids = np.concatenate(rows)
            offsets = sizes_to_offsets(np.array(list(map(len, rows))))
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.view(np.int32)
        )
        columns = {"ids": id_lists, "n_tokens": np.diff(offsets), "parity": parity}
        if round_trip:
            columns["round_trip"] = pc.equal(
                self.decode(id_lists).cast(pa.binary()), texts
            )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    @cached_property
    def _decoder(self) -> tuple[Tokenizer, np.ndarray, np.ndarray]:
        is_printable = np.array(self.model.kinds) != _CONTROL
        has_marker = np.array(
            [piece.startswith(SPACE_MARKER) for piece in self.model.pieces]
        )
        return self.model.detokenizer(), is_printable, has_marker

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        tokenizer, is_printable, has_marker = self._decoder
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        in_vocab = (ids >= 0) & (ids < len(is_printable))
        valid = (totals(~in_vocab, offsets) == 0) & id_lists.is_valid().to_numpy(
            zero_copy_only=False
        )
        keep_mask = in_vocab & is_printable[np.where(in_vocab, ids, 0)]
        rows = np.split(ids[keep_mask], sizes_to_offsets(keep_mask)[offsets[1:-1]])[
            : len(id_lists)
        ]
        texts = tokenizer.decode_batch(
            [row.tolist() for row in rows], skip_special_tokens=False
        )
        if self.model.dummy_prefix or self.model.squeezes_spaces:
            texts = [
                text[int(has_marker[row[:1]].any()) :] for text, row in zip(texts, rows)
            ]
        return pa.array(texts, pa.string(), mask=~valid)


@worker_cache
def _codec(content: bytes, threads: int) -> _Codec:
    set_encoder_threads(threads)
    return _Codec(content)


def encode_pieces(
    docs: DataFrame, model: str, *, threads: int = 2, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` and add ``ids``, ``n_tokens`` and ``parity`` columns, without a shuffle.

    ``model`` is the path to a unigram or BPE ``.model`` file. Each worker batch-encodes uncached
    pre-tokens on ``threads`` threads and validates each against the ``sentencepiece`` library.
    ``parity`` is true if all of a text's pre-tokens match. Otherwise encoding falls back to
    ``sentencepiece``, so ``ids`` always match its output. No BOS or EOS token is added.

    If ``round_trip`` is set, the same worker decodes the ids and adds a ``round_trip`` column that
    is true if the result equals the text. Unlike ``decode_pieces``, this needs no second worker.

    Null and empty texts produce no tokens. Row ids are ignored, duplicate rows get identical
    results, and empty input produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    encode_udf = map_values(
        docs.sparkSession,
        lambda texts: _codec(model_broadcast.value, threads).encode(texts, round_trip),
        "ids array<int>, n_tokens bigint, parity boolean"
        + ", round_trip boolean" * round_trip,
    )
    return with_struct_fields(docs, encode_udf(encode_utf8("text")))


def decode_pieces(df: DataFrame, model: str, *, threads: int = 2) -> DataFrame:
    """Decode the ``ids`` column into a new ``decoded`` text column, without a shuffle.

    Control tokens are skipped, and invalid UTF-8 bytes become U+FFFD. The result is null if the
    list is null or contains a null or out-of-vocabulary id. Duplicate rows get identical results,
    and empty input produces empty output.
    """
    model_broadcast = broadcast_model(df.sparkSession, model)
    decode_udf = map_values(
        df.sparkSession,
        lambda ids: _codec(model_broadcast.value, threads).decode(ids),
        "string",
    )
    return df.withColumn("decoded", decode_udf(col("ids")))
