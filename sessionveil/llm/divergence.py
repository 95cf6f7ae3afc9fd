"""Measure vocabulary divergence between a language's sources and find their distinctive terms.

The metric is triangular discrimination, the sum of ``(p - q)^2 / (p + q)``, over smoothed shares
stored as integer billionths, so results are exact and independent of summation order.

A term's score depends only on its count in the source and its count in the language. Terms with
the same two counts are grouped into a cell, which collapses the vocabulary's long tail into a few
cells. Cells are scored and ranked, and only the top ones are expanded back into terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from sessionveil.llm.batches import (
    binary_array,
    iter_batch_slices,
    buffers,
    map_batches,
)
from sessionveil.llm.frames import (
    salted_join,
    materialize,
    encode_utf8,
    with_group_totals,
)
from sessionveil.llm.words import Words
from sessionveil.operators.ordered import first_per_group
from sessionveil.storage import Location, checkpoint, scratch_folder

SCALE = 1_000_000_000
SMOOTHING = 2

_GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = [*_GROUP_KEYS, "count", "lang_count"]
_OCCURRENCES_SCHEMA = "lang binary, source binary, term binary, count bigint"
_PARTIAL_SUMS_SCHEMA = "lang string, source string, item string, value bigint"
# Byte lookup table that lowercases A-Z and maps non-letter ASCII characters to spaces.
_CASE_FOLD_TABLE = np.frombuffer(
    bytes(
        byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
    ).lower(),
    np.uint8,
)


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    top_terms: int = 10,
    tile_terms: int = 4_096,
    tile_sources: int = 128,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its most distinctive terms.

    A term is a sequence of ASCII letters and non-ASCII characters, with A-Z lowercased. A
    language's vocabulary is the ``V`` terms that appear in at least ``min_documents`` of its
    documents. For a source or language with ``N`` total occurrences of vocabulary terms, a term
    that occurs ``count`` times has the share ``1 + floor(SCALE * (count + 2) / (N + 2 * V))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is
    ``pair``, the items are the language's other sources, scored by divergence over the whole
    vocabulary. Where it is ``term``, the items are the top ``top_terms`` terms that occur in the
    source with a higher share than in the language, scored by their contribution to the sum. Ranks
    start at 1 in descending order of value, with ties broken by the item's UTF-8 bytes. The tile
    sizes only limit per-task memory when comparing sources.

    Null text, language and source values are treated as empty strings. A source with no terms is
    still paired, with value 0 if its language's vocabulary is empty. Texts are never truncated,
    and duplicate rows count as separate documents. Ids and other columns are ignored, and empty
    input produces empty output.
    """
    if min(top_terms, tile_terms, tile_sources) < 1:
        raise ValueError("the number of top terms and the tile sizes must be positive")
    with scratch_folder(docs.sparkSession) as folder:
        counts = materialize(_filtered_term_counts(docs, min_documents), folder)
        groups = materialize(_groups(docs, counts), folder)
        terms = _top_terms(counts, groups, top_terms, folder).withColumn(
            "part", lit("term")
        )
        pairs = _pairwise_divergence(
            counts, groups, tile_terms, tile_sources
        ).withColumn("part", lit("pair"))
        return checkpoint(
            pairs.unionByName(terms).select(
                *_GROUP_KEYS, "part", "item", "value", "rank"
            )
        )


def _count_document_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count term occurrences, emitting one row per document and distinct term."""
    for chunk in (
        chunk for batch in batches for chunk in iter_batch_slices(batch, "text")
    ):
        data, offsets = buffers(chunk["text"])
        tokens = Words(binary_array(_CASE_FOLD_TABLE[data], offsets))
        packed_keys, counts = np.unique(
            tokens.owners << 32 | tokens.ids, return_counts=True
        )
        terms = tokens.vocabulary.take(packed_keys & 0xFFFFFFFF).cast(pa.binary())
        group_keys = chunk.select(_GROUP_KEYS).take(packed_keys >> 32)
        yield group_keys.append_column("term", terms).append_column(
            "count", pa.array(counts)
        )


def _filtered_term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count vocabulary terms per group. ``first`` flags one row per language and term."""
    texts = docs.select(
        *(encode_utf8(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    keys = [col(name).cast("string").alias(name) for name in (*_GROUP_KEYS, "term")]
    counts = (
        map_batches(texts, _count_document_terms, _OCCURRENCES_SCHEMA)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), F.count("*").alias("documents"))
    )
    # Frequent terms can't skew this window: each term now has at most one row per source.
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "lang_count": F.sum("count").over(term_window),
        "holders": F.sum("documents").over(term_window),
        "first": col("source") == F.min("source").over(term_window),
    }
    filtered = counts.withColumns(totals).filter(col("holders") >= min_documents)
    return filtered.drop("documents", "holders")


def _groups(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute ``total`` per group, and ``lang_total``, ``terms`` and ``sources`` per language."""
    doc_groups = docs.select(
        *(coalesce(name, lit("")).alias(name) for name in _GROUP_KEYS)
    )
    groups = (
        counts.unionByName(doc_groups, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr("coalesce(sum(count), 0) AS total"), count_if("first").alias("firsts")
        )
    )
    return with_group_totals(
        groups,
        ["lang"],
        ["source"],
        lang_total=(F.sum, "total"),
        terms=(F.sum, "firsts"),
        sources=(F.sum, lit(1)),
    ).drop("firsts")


def smoothed_share(count: str, total: str) -> Column:
    """Return a count's share, smoothed over ``terms``. Uses decimals to avoid 64-bit overflow."""
    scaled = f"CAST({count} + {SMOOTHING} AS decimal(19, 0)) * {SCALE}"
    return expr(
        f"1 + {scaled} DIV greatest({total} + {SMOOTHING} * terms, {SMOOTHING})"
    )


def _top_terms(
    counts: DataFrame, groups: DataFrame, top_k: int, folder: Location
) -> DataFrame:
    cells = counts.groupBy(*_CELL_KEYS).agg(F.count("*").alias("members"))
    shares = {
        "p": smoothed_share("count", "total"),
        "q": smoothed_share("lang_count", "lang_total"),
    }
    scored_cells = materialize(
        salted_join(cells, groups, _GROUP_KEYS, ["count", "lang_count"])
        .withColumns(shares)
        .filter("p > q")
        .selectExpr(*_CELL_KEYS, "members", "(p - q) * (p - q) DIV (p + q) AS value"),
        folder,
    )
    # Group cells by score, and keep a score only if fewer than top_k terms rank above it.
    scores = scored_cells.groupBy(*_GROUP_KEYS, "value").agg(
        F.sum("members").alias("members")
    )
    running_count = F.sum("members").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("position")
    )
    top_scores = (
        first_per_group(scores, _GROUP_KEYS, [desc("value")], top_k)
        .select(*_GROUP_KEYS, "value", (running_count - col("members")).alias("before"))
        .filter(col("before") < top_k)
    )
    top_cells = salted_join(
        scored_cells, top_scores, [*_GROUP_KEYS, "value"], ["count", "lang_count"]
    )
    candidates = salted_join(
        counts, materialize(top_cells, folder), _CELL_KEYS, ["term"]
    )
    return (
        first_per_group(candidates, [*_GROUP_KEYS, "value"], ["term"], top_k)
        .selectExpr(
            *_GROUP_KEYS, "term AS item", "value", "int(before + position) AS rank"
        )
        .filter(col("rank") <= top_k)
    )


def _pairwise_divergence(
    counts: DataFrame, groups: DataFrame, tile_terms: int, tile_sources: int
) -> DataFrame:
    """Compute pairwise divergence in tiles, each covering a term slice and two source blocks.

    This avoids creating a row per term and source pair. In addition to its terms, each source sends
    its tiles a row with a null term, which carries its default share for missing terms.
    """
    num_slices = greatest(ceil(col("terms") / tile_terms), lit(1))
    num_blocks = ceil(col("sources") / tile_sources)
    source_block = pmod(xxhash64("source"), num_blocks)
    term_rows = salted_join(
        counts.select(*_GROUP_KEYS, "term", "count"), groups, _GROUP_KEYS, ["term"]
    )
    default_rows = groups.withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
    tiles = (
        term_rows.withColumn("slice", pmod(xxhash64("term"), num_slices))
        .unionByName(default_rows, allowMissingColumns=True)
        .withColumn("other_block", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            *_GROUP_KEYS,
            "term",
            "slice",
            least(source_block, "other_block").alias("low"),
            greatest(source_block, "other_block").alias("high"),
            source_block.alias("block"),
            smoothed_share("coalesce(count, 0)", "total").alias("share"),
            "terms",
        )
    )
    partial_sums = tiles.groupBy("lang", "slice", "low", "high").applyInArrow(
        _compute_tile_divergence, _PARTIAL_SUMS_SCHEMA
    )
    rank_window = Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    pairs = partial_sums.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )
    return pairs.withColumn("rank", row_number().over(rank_window))


def _divergence_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_tile_divergence(tile: pa.Table) -> pa.Table:
    """Compute the partial divergence for each pair of sources in a tile.

    The first slice adds a baseline that treats every term as missing from both sources. Each slice
    then corrects it for the terms present in either source, so the cost scales with the number of
    nonzero counts rather than the vocabulary size.
    """
    sources = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid())
    default_shares = sources["share"].to_numpy()
    blocks = sources["block"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    source_indices = pc.index_in(
        term_rows["source"], sources["source"].combine_chunks()
    ).to_numpy()
    shares = np.tile(default_shares, (len(terms.dictionary), 1))
    shares[terms.indices.to_numpy(), source_indices] = term_rows["share"].to_numpy()
    non_default = shares != default_shares

    baseline = _divergence_term(default_shares[:, None], default_shares)
    corrections = np.zeros_like(baseline)
    for source in range(len(sources)):
        mask = non_default[:, source]
        deltas = (
            _divergence_term(shares[mask, source, None], shares[mask])
            - baseline[source]
        )
        # To avoid double counting, only the earlier source corrects a term present in both.
        deltas[:, :source][non_default[mask, :source]] = 0
        corrections[source] = deltas.sum(axis=0)
    metadata = sources.slice(0, 1).to_pylist()[0]
    values = (
        corrections
        + corrections.T
        + baseline * (0 if metadata["slice"] else metadata["terms"])
    )

    within_block = metadata["low"] == metadata["high"]
    labels = np.arange(len(sources)) if within_block else blocks
    left, right = np.nonzero(labels[:, None] != labels)
    pairs = (
        sources.select(_GROUP_KEYS)
        .take(left)
        .append_column("item", sources["source"].take(right))
    )
    return pairs.append_column("value", pa.array(values[left, right]))
