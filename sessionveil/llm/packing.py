"""Pack examples into training sequences under multiple constraints (vector bin packing)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sessionveil.llm.batches import iter_batch_slices, map_batches
from sessionveil.llm.frames import encode_utf8
from sessionveil.llm.pretokens import CachedEncoder, json_encoder, broadcast_model

# Number of pieces packed together. A larger pool is slower and barely improves packing density.
POOL_PIECES = 2_048
# Sequences below this fill ratio in every dimension may be repacked with the next pool.
_FILL_THRESHOLD = 0.98

_PIECES_SCHEMA = """
    doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary,
    sequence_id bigint, offset bigint
"""
_PIECES_ARROW_SCHEMA = pa.schema(
    (name, pa.binary() if type_name == "binary" else pa.int64())
    for name, type_name in map(str.split, _PIECES_SCHEMA.split(","))
)


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on tokens, segments (example pieces) and tokens included in the loss."""

    tokens: int = 2_048
    segments: int = 32
    loss_tokens: int = 2_048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


def pack_examples(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one row per example piece.

    An example consists of the token ids of the optional ``prompt`` column, then ``text``, then
    ``end_id``. Prompt tokens are excluded from the loss. An example is split only if it exceeds a
    limit on its own.

    Each piece has ``doc_id``, ``start`` (token offset in the example), ``length``, ``loss_tokens``
    (number of trailing tokens included in the loss), ``doc_tokens``, ``ids`` (little-endian
    32-bit), ``sequence_id`` and ``offset`` (contiguous from 0). Other input columns are dropped.

    Each task packs its own partition one pool at a time, so there is no shuffle and memory is
    bounded. Sequences never span tasks, and a task retry replaces whole sequences. Which
    examples share a sequence therefore depends on the input partitioning.

    Null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are packed
    normally, once per row. Empty input returns an empty DataFrame.
    """
    model = broadcast_model(docs.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_into_pieces(
            batches, json_encoder(model.value), end_id, limits
        )
        sequence_id = TaskContext.get().partitionId() << 32
        for sequences in _pack_pools(pieces, limits):
            rows = []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    rows.append((*piece, sequence_id, offset))
                    offset += piece.length
                sequence_id += 1
            if rows:
                yield pa.record_batch(
                    list(map(list, zip(*rows))), schema=_PIECES_ARROW_SCHEMA
                )

    examples = docs.select(
        col("doc_id").cast("bigint"),
        encode_utf8(prompt or lit("")).alias("prompt"),
        encode_utf8("text").alias("text"),
    )
    return map_batches(examples, pack_partition, _PIECES_SCHEMA)


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: CachedEncoder,
    end_id: int,
    limits: SequenceLimits,
) -> Iterator[_Piece]:
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        for chunk in iter_batch_slices(batch, "text"):
            prompts, texts = (
                _split_by_offsets(*encoder.encode(chunk[name]))
                for name in ("prompt", "text")
            )
            for doc_id, prompt_ids, text_ids in zip(
                chunk["doc_id"].to_pylist(), prompts, texts
            ):
                ids = np.concatenate([prompt_ids, text_ids, end_token], dtype="<u4")
                start = 0
                while start < len(ids):
                    loss_start = max(start, len(prompt_ids))
                    stop = min(
                        len(ids), start + limits.tokens, loss_start + limits.loss_tokens
                    )
                    loss_tokens = max(0, stop - loss_start)
                    id_bytes = ids[start:stop].tobytes()
                    yield _Piece(
                        doc_id, start, stop - start, loss_tokens, len(ids), id_bytes
                    )
                    start = stop


def _split_by_offsets(ids: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    bounds = offsets.tolist()
    return [ids[start:stop] for start, stop in zip(bounds, bounds[1:])]


def _pack_pools(
    pieces: Iterable[_Piece], limits: SequenceLimits
) -> Iterator[list[list[_Piece]]]:
    """Buffer pieces into pools and yield the completed sequences of each pool."""
    capacity = np.array(astuple(limits))

    def pack_pool(pool: list[_Piece]) -> list[tuple[float, list[_Piece]]]:
        demands = np.array(
            [(piece.length, 1, piece.loss_tokens) for piece in pool]
        ).reshape(-1, 3)
        return [
            (fill_ratio, [pool[idx] for idx in indices])
            for fill_ratio, indices in pack_bins_by_dot_product(demands, capacity)
        ]

    pool: list[_Piece] = []
    for piece in pieces:
        pool.append(piece)
        if len(pool) >= POOL_PIECES:
            sequences = sorted(pack_pool(pool), key=lambda x: x[0], reverse=True)
            pool = []
            while (
                sequences
                and sequences[-1][0] < _FILL_THRESHOLD
                and len(pool) < POOL_PIECES // 4
            ):
                pool += sequences.pop()[1]
            yield [sequence for _, sequence in sequences]
    yield [sequence for _, sequence in pack_pool(pool)]


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> list[tuple[float, list[int]]]:
    """Greedily pack bins, returning (fill ratio of the fullest dimension, item indices) for each.

    Among the items that fit, each step picks the one whose demand has the largest dot product with
    the remaining capacity, weighting scarce dimensions higher. Ties go to the lowest index. See
    Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011.
    """
    if (demands > capacity).any():
        raise ValueError("an item is larger than a bin")
    normalized_demands = demands / capacity
    weighted_demands = normalized_demands * normalized_demands.sum(axis=0) / capacity
    demands_by_dim = list(np.ascontiguousarray(demands.T))
    unassigned = np.ones(len(demands), bool)
    bins = []
    while unassigned.any():
        remaining = capacity.copy()
        item_indices = []
        fits = unassigned.copy()
        while fits.any():
            best_idx = int(np.where(fits, weighted_demands @ remaining, -1.0).argmax())
            item_indices.append(best_idx)
            unassigned[best_idx] = fits[best_idx] = False
            remaining -= demands[best_idx]
            for dim_demands, dim_remaining in zip(demands_by_dim, remaining):
                fits &= dim_demands <= dim_remaining
        bins.append((1 - float((remaining / capacity).min()), item_indices))
    return bins
