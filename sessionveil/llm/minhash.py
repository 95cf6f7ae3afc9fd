"""Near-duplicate detection with MinHash LSH, verified by odd sketches and then by exact Jaccard.

An odd sketch compresses a document's MinHash samples into a small parity bitmap. Samples shared by
two documents cancel in the XOR of their bitmaps, so its popcount measures only the differences and
is most accurate at high similarity. See Mitzenmacher, Pagh and Pham, "Efficient Estimation for High
Similarities using Odd Sketches", 2014.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sessionveil.llm.batches import (
    binary_array,
    iter_batch_slices,
    buffers,
    map_batches,
    group_start_mask,
)
from sessionveil.llm.frames import (
    DOCUMENT_KEYS,
    attach,
    pack_with_document_keys,
    salted_join,
    materialize,
    select_texts,
    unpack_rows,
    with_group_totals,
)
from sessionveil.llm.linking import connected_components, build_spanning_edges
from sessionveil.llm.words import Words, combine, window_hashes
from sessionveil.storage import Location, checkpoint, scratch_folder

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512
# Probability that a pair exactly at the threshold shares no band. It is lower for closer pairs.
BAND_MISS_PROBABILITY = 1e-6
# Number of standard errors an estimate may fall below the threshold and pass the sketch filter.
SKETCH_MARGIN = 6
# Documents sharing a prefix shingle get their own group if there are at most RARE_HOLDERS of them,
# unless one would end up in more than RARE_GROUPS such groups, each holding a copy of its text.
RARE_HOLDERS = 16
RARE_GROUPS = 8

_PERMUTATION_SEEDS = combine(
    *np.arange(1, 2 * NUM_PERMUTATIONS + 1, dtype=np.uint64).reshape(2, -1)
)
_MULTIPLIERS = (
    combine(_PERMUTATION_SEEDS, _PERMUTATION_SEEDS) >> np.uint64(32)
).astype(np.uint32) | 1
_SHINGLE_BATCH_SIZE = 512
_SHINGLE_SETS_SCHEMA = "group bigint, doc_id bigint, set array<bigint>"
_SIGNATURES_SCHEMA = """
    doc_id bigint, version int, n_shingles bigint, digest binary, bands array<bigint>, sketch binary
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and word shingle size that define a near-duplicate pair."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0.5 <= self.threshold < 1 or self.shingle_words < 1:
            raise ValueError(
                "expected a threshold from 0.5 to below 1, and shingles with words"
            )

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that fits in ``NUM_PERMUTATIONS``."""
        options = (
            (
                math.ceil(
                    math.log(BAND_MISS_PROBABILITY)
                    / math.log1p(-(self.threshold**rows))
                ),
                rows,
            )
            for rows in range(16, 0, -1)
        )
        return next(
            (bands, rows) for bands, rows in options if bands * rows <= NUM_PERMUTATIONS
        )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as (numerator, denominator) for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def lowest_estimate(self) -> float:
        std_error = 1.15 * math.sqrt(
            self.threshold * (1 - self.threshold) / NUM_PERMUTATIONS
        )
        return self.threshold - SKETCH_MARGIN * max(std_error, 1 / NUM_PERMUTATIONS)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    cell_documents: int = 1_024,
    cell_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and ``kept`` to every row.

    Each text is ASCII-lowercased and converted to a set of shingles; a text shorter than the
    shingle size becomes a single shingle. Two texts match if their exact Jaccard similarity meets
    the threshold. ``component_id`` is the smallest id in the connected component of matches, and
    ``kept`` flags the row with that id.

    Identical sets are deduplicated first. Documents that share an LSH band are compared by odd
    sketch, and the resulting candidate groups are verified against the full sets. Large groups that
    are not a single cluster, such as templated pages, are first pruned by an exact prefix filter on
    the rarest shingles. No step truncates a group or emits all of its pairs; ``cell_documents`` and
    ``cell_shingles`` only bound how much one task holds in memory.

    Texts without words never match. Rows with a null id are skipped and kept, with null results.
    Edges are keyed by id, so texts that share an id may merge their components.
    Duplicate rows get the same result, and empty input returns an empty DataFrame.
    """
    with scratch_folder(docs.sparkSession) as folder:
        texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
        raw_signatures = map_batches(
            texts,
            partial(_compute_signatures, similarity=similarity),
            _SIGNATURES_SCHEMA,
        )
        signatures = materialize(raw_signatures, folder)
        canonical_mapping = materialize(_with_canonical_id(signatures), folder)
        canonical_keys = canonical_mapping.filter(
            "doc_id = first AND n_shingles > 0"
        ).select(*DOCUMENT_KEYS)
        unique_signatures = signatures.join(
            canonical_keys.hint("merge"), DOCUMENT_KEYS
        ).dropDuplicates(DOCUMENT_KEYS)
        unique_signatures = materialize(unique_signatures.drop("digest"), folder)

        lsh_buckets = unique_signatures.selectExpr(
            "explode(bands) AS group", "doc_id", "1 AS weight"
        )
        sketches = unique_signatures.select("doc_id", col("sketch").alias("payload"))
        sketch_predicate_factory = partial(
            _make_sketch_predicate, similarity=similarity
        )
        candidate_edges = build_spanning_edges(
            lsh_buckets, sketches, sketch_predicate_factory, cell_documents, folder
        )

        candidates = materialize(
            _get_candidates(
                connected_components(candidate_edges, folder), unique_signatures, texts
            ),
            folder,
        )
        jaccard_predicate_factory = partial(
            _make_jaccard_predicate, similarity=similarity
        )
        verified_edges = build_spanning_edges(
            candidates.drop("payload"),
            candidates.select("doc_id", "payload"),
            jaccard_predicate_factory,
            cell_shingles,
            folder,
            partial(
                _regroup_by_prefix_filter,
                suspects=candidates,
                similarity=similarity,
                folder=folder,
            ),
        )
        components = connected_components(verified_edges, folder).toDF("first", "root")
        doc_components = salted_join(
            canonical_mapping, components, ["first"], DOCUMENT_KEYS, "left"
        )
        component_id = coalesce("root", "first").alias("component_id")
        results = checkpoint(
            doc_components.select(*DOCUMENT_KEYS, "n_shingles", component_id)
        )

    return unpack_rows(
        attach(pack_with_document_keys(docs), results, DOCUMENT_KEYS, "left"),
        n_shingles=col("n_shingles"),
        component_id=col("component_id"),
        kept=col("doc_id").eqNullSafe(col("component_id")),
    )


def _with_canonical_id(signatures: DataFrame) -> DataFrame:
    """Add ``first``: the smallest id with the same shingle set, or ``doc_id`` for an empty set."""
    set_digests = signatures.select(*DOCUMENT_KEYS, "n_shingles", "digest").distinct()
    grouped = with_group_totals(
        set_digests, ["digest"], DOCUMENT_KEYS, first=(F.min, "doc_id")
    )
    canonical_id = when(col("n_shingles") > 0, col("first")).otherwise(col("doc_id"))
    return grouped.select(*DOCUMENT_KEYS, "n_shingles", canonical_id.alias("first"))


def _get_candidates(
    components: DataFrame, unique_signatures: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join component members to their texts, weighted by set size with a floor for tiny sets."""
    members = components.select(
        col("root").alias("group"), explode(array("doc_id", "root")).alias("doc_id")
    ).distinct()
    weight = greatest("n_shingles", lit(256)).alias("weight")
    weighted_members = members.join(unique_signatures.hint("merge"), "doc_id").select(
        "group", *DOCUMENT_KEYS, weight
    )
    candidates = attach(
        texts.withColumnRenamed("text", "payload"), weighted_members, DOCUMENT_KEYS
    )
    return candidates.dropDuplicates(DOCUMENT_KEYS).drop("version")


def _regroup_by_prefix_filter(
    members: DataFrame,
    suspects: DataFrame,
    similarity: SimilarityConfig,
    folder: Location,
) -> DataFrame:
    """Regroup documents by prefix filtering, which has no false negatives.

    With a group's shingles sorted by ascending document frequency, the overlap of two sets is
    bounded by their suffixes starting at the first shared shingle. This gives each position a
    ``reach``: the size of the largest set that could match through it. In a matching pair, the
    smaller set's reach there is at least its own size, which is flagged as ``leads``. See Xiao et
    al., "Efficient Similarity Joins for Near Duplicate Detection", 2008.

    Documents that can match through a rare shingle form a new group, keyed by a hash of its member
    ids so that a shared passage yields only one group. Other candidates keep their original group.
    """
    texts = attach(suspects.select("doc_id", "payload"), members, ["doc_id"])
    compute_shingles = partial(_compute_shingle_batches, width=similarity.shingle_words)
    sets = map_batches(
        texts.select("group", "doc_id", "payload"),
        compute_shingles,
        _SHINGLE_SETS_SCHEMA,
    )
    shingles = sets.selectExpr(
        "group", "doc_id", "size(set) AS n", "explode(set) AS shingle"
    )
    group_keys, (numerator, denominator) = ["group", "shingle"], similarity.ratio()
    shared_shingles = with_group_totals(
        shingles, group_keys, ["doc_id"], "holders > 1", holders=(F.sum, lit(1))
    )
    prefixes = (
        shared_shingles.groupBy("group", "doc_id", "n")
        .agg(
            sort_array(collect_list(struct("holders", "shingle"))).shingle.alias("rest")
        )
        .withColumn("size", size("rest"))
        .selectExpr("group", "doc_id", "n", "size", "posexplode(rest) AS (at, shingle)")
        .withColumn(
            "reach",
            expr(f"bigint(size - at) * {numerator + denominator} DIV {numerator} - n"),
        )
        .filter(f"reach * {denominator} >= bigint(n) * {numerator}")
    )
    candidates = with_group_totals(
        materialize(prefixes, folder),
        group_keys,
        ["doc_id"],
        "holders > 1 AND led",
        holders=(F.sum, lit(1)),
        led=(F.max, expr("reach >= n")),
        smallest=(F.min, "n"),
        farthest=(F.max, "reach"),
        name=(bit_xor, xxhash64("doc_id")),
    ).filter("reach >= smallest AND n <= farthest")
    rare_group_id = when(col("holders") <= RARE_HOLDERS, col("name")).alias("rare")
    max_memberships = F.max("memberships").over(
        Window.partitionBy(coalesce("rare", "doc_id"))
    )
    groups = (
        candidates.groupBy("group", rare_group_id, "doc_id")
        .agg(expr("bool_or(reach >= n) AS leads"))
        .withColumn("memberships", F.count("rare").over(Window.partitionBy("doc_id")))
        .withColumn(
            "group",
            coalesce(when(max_memberships <= RARE_GROUPS, col("rare")), "group"),
        )
        .groupBy("group", "doc_id")
        .agg(bool_or("leads").alias("leads"))
    )
    return materialize(attach(groups, members.drop("group"), ["doc_id"]), folder)


def _compute_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        chunk for batch in batches for chunk in iter_batch_slices(batch, "payload")
    ):
        sets = [
            shingles.view(np.int64)
            for shingles in shingle_sets(chunk["payload"], width)
        ]
        set_column = pa.array(sets, pa.list_(pa.int64()))
        yield chunk.drop_columns("payload").append_column("set", set_column)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    data, offsets = buffers(texts)
    is_upper = (data - np.uint8(ord("A")) < 26).view(np.uint8)
    words = Words(binary_array(data | is_upper << 5, offsets))
    shingles = window_hashes(words.hashes, width)
    sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if 0 < count < width:
            text_hash = xxhash.xxh3_64_intdigest(
                words.hashes[start : start + count].tobytes()
            )
            sets.append(np.array([text_hash], np.uint64))
        else:
            sorted_shingles = np.sort(
                shingles[start : start + max(0, count - width + 1)]
            )
            sets.append(sorted_shingles[group_start_mask(sorted_shingles)])
    return sets


def minhash_samples(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each of ``NUM_PERMUTATIONS`` permutations of odd uint32s."""
    odd_hashes = (shingles >> np.uint64(16)).astype(np.uint32) | 1
    samples = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        permuted = odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * _MULTIPLIERS
        np.minimum(samples, permuted.min(axis=0), out=samples)
    return samples


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Build a parity bitmap for each row of samples, where each sample flips one bit."""
    bit_indices = (
        combine(samples.astype(np.uint64), _PERMUTATION_SEEDS) >> np.uint64(32)
    ) % SKETCH_BITS
    flat_indices = np.arange(len(samples))[:, None] * SKETCH_BITS + bit_indices.astype(
        np.int64
    )
    flip_counts = np.bincount(
        flat_indices.ravel(), minlength=len(samples) * SKETCH_BITS
    )
    return (
        np.packbits(flip_counts & 1)
        .view(np.uint64)
        .reshape(len(samples), SKETCH_BITS // 64)
    )


def estimate_jaccard(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarities from the popcounts of XORed odd sketches."""
    hamming_distances = np.bitwise_count(sketch ^ other_sketches).sum(axis=-1)
    parity_bias = np.maximum(1 - 2 * hamming_distances / SKETCH_BITS, 1 / SKETCH_BITS)
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    num_bands, rows_per_band = similarity.banding()
    for chunk in (
        chunk
        for batch in batches
        for chunk in iter_batch_slices(batch, "text")
        if len(chunk)
    ):
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        samples = np.stack([minhash_samples(shingles) for shingles in sets])
        band_keys = np.tile(_PERMUTATION_SEEDS[:num_bands], (len(sets), 1))
        for row in range(rows_per_band):
            band_keys = combine(
                band_keys,
                samples[:, row * num_bands : (row + 1) * num_bands].astype(np.uint64),
            )
        band_offsets = np.arange(len(sets) + 1, dtype=np.int32) * num_bands
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "n_shingles": np.array([len(shingles) for shingles in sets], np.int64),
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "bands": pa.ListArray.from_arrays(
                    band_offsets, band_keys.view(np.int64).ravel()
                ),
                "sketch": [sketch.tobytes() for sketch in odd_sketches(samples)],
            }
        )


def _make_sketch_predicate(
    payloads: pa.Array, similarity: SimilarityConfig
) -> Callable:
    sketches = buffers(payloads)[0].copy().view(np.uint64).reshape(len(payloads), -1)
    min_estimate = similarity.lowest_estimate()
    return (
        lambda row, other_rows: estimate_jaccard(sketches[row], sketches[other_rows])
        >= min_estimate
    )


def _make_jaccard_predicate(
    payloads: pa.Array, similarity: SimilarityConfig
) -> Callable:
    sets = shingle_sets(payloads, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    ids_by_row = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_query_set = np.zeros(len(vocabulary), bool)
    numerator, denominator = similarity.ratio()

    def meets_threshold(row: int, other_rows: np.ndarray) -> np.ndarray:
        in_query_set[ids_by_row[row]] = True
        is_shared = in_query_set[
            np.concatenate([ids_by_row[other] for other in other_rows.tolist()])
        ]
        in_query_set[ids_by_row[row]] = False
        overlap = np.add.reduceat(
            is_shared, np.cumsum(sizes[other_rows]) - sizes[other_rows], dtype=np.int64
        )
        return denominator * overlap >= numerator * (
            sizes[row] + sizes[other_rows] - overlap
        )

    return meets_threshold
