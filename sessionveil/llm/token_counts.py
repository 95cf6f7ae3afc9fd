"""Exact token counts from a broadcast table of frequent pre-tokens, backed by worker caches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sessionveil.llm.batches import (
    iter_batch_slices,
    hash_values,
    map_batches,
    map_values,
    totals,
)
from sessionveil.llm.frames import encode_utf8, with_struct_fields
from sessionveil.llm.pretokens import (
    MAX_CACHED_BYTES,
    PreTokens,
    json_encoder,
    broadcast_model,
)

TABLE_ENTRIES = 2**18
_EMPTY_SLOT = -1


class TokenCountTable:
    """Open-addressing hash table from 64-bit pre-token hash to token count (10 bytes per slot)."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        capacity = 2 ** (2 * len(keys) - 1).bit_length()
        self._keys = np.zeros(capacity, np.uint64)
        self._lengths = np.full(capacity, _EMPTY_SLOT, np.int16)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._lengths[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._lengths[slots[inserted]] = lengths[inserted]
            keys = keys[~inserted]
            lengths = lengths[~inserted]
            slots = (slots[~inserted] + 1) % capacity

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self._keys))).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or -1 if the key is missing."""
        result = np.full(len(keys), _EMPTY_SLOT, np.int64)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            lengths = self._lengths[slots]
            is_hit = self._keys[slots] == keys[pending]
            result[pending[is_hit]] = lengths[is_hit]
            keep_probing = ~is_hit & (lengths != _EMPTY_SLOT)
            pending = pending[keep_probing]
            slots = (slots[keep_probing] + 1) % len(self._keys)
        return result


def build_token_count_table(
    docs: DataFrame, tokenizer: str, entries: int = TABLE_ENTRIES
) -> TokenCountTable:
    """Build a token count lookup table for up to ``entries`` frequent pre-tokens in the corpus.

    Each task reduces its texts to one top-k summary, and the summaries are tree-aggregated. No
    pre-token occurrences are shuffled, and the data transferred does not grow with a task's input.
    """
    model = broadcast_model(docs.sparkSession, tokenizer)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        separates = json_encoder(model.value).separates
        partial_counts: list[pa.Table] = []
        for batch in batches:
            for texts in iter_batch_slices(batch["text"]):
                pretokens = PreTokens(texts, separates)
                pieces = pa.array(pretokens.distinct, pa.binary())
                counts = pa.table(
                    {"piece": pieces, "count": np.bincount(pretokens.indices)}
                )
                partial_counts.append(
                    counts.filter(
                        pc.less_equal(pc.binary_length(pieces), MAX_CACHED_BYTES)
                    )
                )
                if sum(map(len, partial_counts)) > 4 * entries:
                    partial_counts = [_most_frequent(partial_counts, entries)]
        if partial_counts:
            yield pa.record_batch(
                {"summary": [_serialise_table(_most_frequent(partial_counts, entries))]}
            )

    def merge(left: bytes, right: bytes) -> bytes:
        partial_counts = [
            pa.ipc.open_stream(summary).read_all()
            for summary in (left, right)
            if summary
        ]
        return (
            _serialise_table(_most_frequent(partial_counts, entries))
            if partial_counts
            else b""
        )

    summaries = map_batches(
        docs.select(encode_utf8("text").alias("text")),
        summarise_partition,
        "summary binary",
    )
    merged = summaries.rdd.map(lambda row: bytes(row[0])).treeAggregate(
        b"", merge, merge, depth=3
    )
    pieces = (
        pa.ipc.open_stream(merged).read_all()["piece"].to_pylist() if merged else []
    )
    return TokenCountTable(
        hash_values(pieces), json_encoder(model.value).lengths(pieces)
    )


def _most_frequent(partial_counts: list[pa.Table], entries: int) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("piece", use_threads=False)
    summed = grouped.aggregate([("count", "sum")])
    counts = pa.table({"piece": summed["piece"], "count": summed["count_sum"]})
    return counts.take(np.argsort(-counts["count"].to_numpy(), kind="stable")[:entries])


def _serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    *,
    limit: int = 2_048,
    table: TokenCountTable | None = None,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row, without a shuffle.

    ``tokenizer`` is the path to a ``tokenizers`` file. The count equals the number of token ids it
    produces for the full text, with no special tokens added. Frequent pre-tokens are looked up in
    ``table``, and the rest are encoded through each worker's cache. The table only affects
    performance; pass one from ``build_token_count_table`` for the same tokenizer to skip the pass
    that builds it.

    Null and empty texts have zero counts. Document ids are ignored, and duplicate rows get the same
    result. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    model = broadcast_model(spark, tokenizer)
    broadcast_table = spark.sparkContext.broadcast(
        table or build_token_count_table(docs, tokenizer)
    )

    def count_batch(texts: pa.Array) -> pa.StructArray:
        encoder = json_encoder(model.value)
        pretokens = PreTokens(texts, encoder.separates)
        lengths = broadcast_table.value.get(hash_values(pretokens.distinct))
        misses = np.flatnonzero(lengths == _EMPTY_SLOT)
        lengths[misses] = encoder.lengths(
            [pretokens.distinct[index] for index in misses.tolist()]
        )
        token_counts = totals(lengths[pretokens.indices], pretokens.bounds)
        columns = [
            pc.binary_length(texts).cast(pa.int64()),
            token_counts,
            token_counts > limit,
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_bytes", "n_tokens", "over_limit"]
        )

    count_udf = map_values(
        spark, count_batch, "n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
    return with_struct_fields(docs, count_udf(encode_utf8("text")))
