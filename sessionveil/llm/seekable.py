"""Store texts as independent zstandard frames to split and concatenate without full decompression.

A framed text is a struct of ``frames`` and ``ends``, the cumulative code point count at the end of
each frame. The concatenated frames form a standard zstandard stream that any tool can decompress.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sessionveil.llm.batches import map_values, worker_cache
from sessionveil.llm.frames import encode_utf8

FRAMED_SCHEMA = "struct<ends: array<bigint>, frames: array<binary>>"
# Smaller frames are cheaper to split; larger frames compress better.
FRAME_BYTES = 16 * 2**10

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_MAX_CODE_POINT_BYTES = 4


@worker_cache
def _codec() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return (
        zstandard.ZstdCompressor(level=1, write_checksum=True),
        zstandard.ZstdDecompressor(),
    )


def _opened(frame: bytes) -> bytes:
    return _codec()[1].decompress(frame)


def _count_code_points(data: bytes) -> int:
    return (
        len(data) if data.isascii() else len(data.translate(None, _CONTINUATION_BYTES))
    )


@dataclass(frozen=True)
class FramedText:
    """In-memory representation of a framed text within a task. Empty text has no frames."""

    ends: list[int]
    frames: list[bytes]

    @classmethod
    def of(cls, data: bytes, frame_bytes: int = FRAME_BYTES) -> FramedText:
        """Compress UTF-8 bytes in chunks of about ``frame_bytes``, never splitting a code point."""
        boundaries = [0]
        for offset in range(frame_bytes, len(data), frame_bytes):
            lookahead = data[offset : offset + _MAX_CODE_POINT_BYTES - 1]
            boundaries.append(
                offset + len(lookahead) - len(lookahead.lstrip(_CONTINUATION_BYTES))
            )
        return cls._compressed(
            data[start:stop] for start, stop in pairwise([*boundaries, len(data)])
        )

    @classmethod
    def _compressed(cls, pieces: Iterable[bytes]) -> FramedText:
        entries = [
            (_count_code_points(piece), _codec()[0].compress(piece))
            for piece in pieces
            if piece
        ]
        return cls(
            list(accumulate(size for size, _ in entries)),
            [frame for _, frame in entries],
        )

    @classmethod
    def joined(cls, texts: Iterable[FramedText]) -> FramedText:
        """Concatenate the texts without decompressing any frames."""
        ends, frames = [], []
        for text in texts:
            offset = ends[-1] if ends else 0
            ends += [offset + end for end in text.ends]
            frames += text.frames
        return cls(ends, frames)

    def split(self, *places: int) -> list[FramedText]:
        """Split at ascending code point offsets, decompressing only the frames being split."""
        aligned = self._with_edges(places)
        boundaries = [
            0,
            *(bisect_right(aligned.ends, pos) for pos in places),
            len(aligned.frames),
        ]
        return [
            aligned._frames_between(first, stop) for first, stop in pairwise(boundaries)
        ]

    def _start(self, number: int) -> int:
        return self.ends[number - 1] if number else 0

    def _frames_between(self, first: int, stop: int) -> FramedText:
        offset = self._start(first)
        return FramedText(
            [end - offset for end in self.ends[first:stop]], self.frames[first:stop]
        )

    def _with_edges(self, places: Iterable[int]) -> FramedText:
        """Return the same text with a frame boundary at each code point offset in ``places``."""
        offsets_by_frame: dict[int, list[int]] = {}
        for pos in places:
            frame_idx = bisect_right(self.ends, pos)
            if pos > self._start(frame_idx):
                offsets_by_frame.setdefault(frame_idx, []).append(
                    pos - self._start(frame_idx)
                )
        parts, next_idx = [], 0
        for frame_idx, offsets in offsets_by_frame.items():
            data = _opened(self.frames[frame_idx])
            if not data.isascii():
                offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
                    offsets
                ]
            pieces = (
                data[start:stop] for start, stop in pairwise([0, *offsets, len(data)])
            )
            parts += [
                self._frames_between(next_idx, frame_idx),
                self._compressed(pieces),
            ]
            next_idx = frame_idx + 1
        return self.joined([*parts, self._frames_between(next_idx, len(self.frames))])

    def stream(self) -> Iterator[bytes]:
        """Iterate over the decompressed UTF-8 bytes in order, one frame at a time."""
        return map(_opened, self.frames)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for data in self.stream():
            digest.update(data)
        return digest.hexdigest()

    def find(self, *markers: bytes) -> list[int | None]:
        """Return the code point offset of each marker's first match, which may span frames."""
        matches: dict[bytes, int] = {}
        overlap, tail = max(map(len, markers)), b""
        for end, data in zip(self.ends, self.stream()):
            window = tail + data
            for marker in markers:
                if marker not in matches and (byte_offset := window.find(marker)) >= 0:
                    matches[marker] = end - _count_code_points(window[byte_offset:])
            if len(matches) == len(markers):
                break
            tail = window[-overlap:]
        return list(map(matches.get, markers))


def map_rows(
    spark: SparkSession, work: Callable, schema: str, **arguments: Column
) -> Column:
    """Apply ``work(**arguments)`` to each row, deserializing Arrow batches a few rows at a time."""
    return_type = to_arrow_type(DataType.fromDDL(schema))

    def process_batch(batch: pa.StructArray) -> pa.Array:
        return pa.array([work(**row) for row in batch.to_pylist()], return_type)

    aliased_columns = (column.alias(name) for name, column in arguments.items())
    return map_values(spark, process_batch, schema)(struct(*aliased_columns))


def compress_texts(docs: DataFrame, *, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Replace ``text`` with a compressed, storable ``framed`` column, without a shuffle.

    Null and empty texts produce no frames, and very long texts just produce more. Ids are ignored,
    duplicate rows get identical results, and empty input produces empty output.
    """
    if frame_bytes < _MAX_CODE_POINT_BYTES:
        raise ValueError(f"a frame needs room for {_MAX_CODE_POINT_BYTES} bytes")

    def compress(text: bytes) -> dict:
        return vars(FramedText.of(text, frame_bytes))

    framed = map_rows(
        docs.sparkSession, compress, FRAMED_SCHEMA, text=encode_utf8("text")
    )
    return docs.withColumn("framed", framed).drop("text")


def decompress_texts(docs: DataFrame) -> DataFrame:
    """Replace ``framed`` with the decompressed ``text`` column, preserving nulls."""

    def decompress(framed: dict | None) -> bytes | None:
        return framed and b"".join(FramedText(**framed).stream())

    text = map_rows(docs.sparkSession, decompress, "binary", framed=col("framed"))
    return docs.withColumn("text", text.cast("string")).drop("framed")
