"""Connect matching members within groups of any size, without enumerating all pairs.

An edge is a row of ``doc_id`` and ``root``, where ``root`` is a smaller id in the same component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sessionveil.llm.batches import (
    iter_batch_slices,
    map_batches,
    group_start_mask,
    align_batches_to_groups,
)
from sessionveil.llm.frames import attach, materialize, with_group_totals
from sessionveil.storage import Location

# Takes a batch of payloads and returns a predicate that tests one row against several others.
PairPredicateFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_CELL_KEYS = ["group", "across", "down"]


def build_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: PairPredicateFactory,
    cell_weight: int,
    folder: Location,
    regroup: Callable[[DataFrame], DataFrame] = lambda rows: rows.withColumn(
        "leads", lit(True)
    ),
) -> DataFrame:
    """Build edges that give the same connected components as all matching pairs within the groups.

    ``members`` has ``group``, ``doc_id`` and ``weight``; ``payloads`` has ``doc_id`` and
    ``payload``. Each task compares members within cells whose total weight is about
    ``cell_weight``, skips pairs that are already connected, and emits fewer edges than the cell
    has members.

    Larger groups are split into blocks, and each block is first compared with the group's pivot
    (its smallest id). For a group of near-duplicates, this connects almost all members in linear
    time. Only members still not connected to the pivot (``stray``) are then compared with every
    block, so no matching pair is missed.

    Before this second pass, ``regroup`` may reassign the members of these groups to smaller groups
    or drop them. Every matching pair must still share a group in which at least one of the two has
    ``leads`` set. If these leaders have a lower total weight than the unconnected members, they are
    compared with the rest of the group instead.
    """
    with_stats = with_group_totals(
        members,
        ["group"],
        ["doc_id"],
        "size > 1",
        size=(F.sum, lit(1)),
        load=(F.sum, "weight"),
        pivot=(F.min, "doc_id"),
    )
    num_blocks = ceil(col("load") / cell_weight).alias("blocks")
    candidates = materialize(
        with_stats.select("group", "doc_id", "weight", "pivot", num_blocks), folder
    )

    is_pivot = col("doc_id") == col("pivot")
    pivot_cells = _assign_cells(
        candidates,
        array(lit(0).cast("bigint")),
        when(is_pivot, _all_buckets("blocks")).otherwise(_hash_bucket("blocks")),
        label=col("doc_id"),
        probes=lit(True),
    )
    edges = materialize(_link_cells(pivot_cells, payloads, make_predicate), folder)
    if candidates.filter("blocks > 1").isEmpty():
        return edges.drop("group")

    label = coalesce("root", "doc_id")
    labelled = attach(
        candidates.filter("blocks > 1"), edges, ["group", "doc_id"], "left"
    ).withColumns({"label": label, "stray": label != col("pivot")})
    unresolved = with_group_totals(
        labelled, ["group"], ["doc_id"], "open", open=(F.max, "stray")
    )
    unresolved = materialize(
        unresolved.select("group", "doc_id", "weight", "label", "stray"), folder
    )
    if unresolved.isEmpty():
        return edges.drop("group")
    cells = _probing_cells(regroup(unresolved), cell_weight, folder)
    return edges.unionByName(_link_cells(cells, payloads, make_predicate)).drop("group")


def _probing_cells(members: DataFrame, cell_weight: int, folder: Location) -> DataFrame:
    """Build cells that compare each group's probe rows with all of its members.

    The probes are either the unconnected members or the leaders, whichever have less total weight.
    """
    with_stats = with_group_totals(
        members,
        ["group"],
        ["doc_id"],
        "strays > 0 AND leaders > 0",
        load=(F.sum, "weight"),
        strays=(F.sum, expr("IF(stray, weight, 0)")),
        leaders=(F.sum, expr("IF(leads, weight, 0)")),
    ).selectExpr(
        *("group", "doc_id", "label"),
        "IF(strays <= leaders, stray, leads) AS probes",
        f"ceil(least(strays, leaders) / {cell_weight}) AS probing",
        f"ceil(load / {cell_weight}) AS blocks",
    )
    candidates = materialize(with_stats, folder)
    label = col("label")
    probes = _assign_cells(
        candidates.filter("probes"),
        _hash_bucket("probing"),
        _all_buckets("blocks"),
        label,
        lit(True),
    )
    targets = _assign_cells(
        candidates, _all_buckets("probing"), _hash_bucket("blocks"), label, lit(False)
    )
    return probes.unionByName(targets)


def _all_buckets(count: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(count) - 1)


def _hash_bucket(count: str) -> Column:
    return array(pmod(xxhash64("doc_id"), col(count)))


def _assign_cells(
    members: DataFrame, across: Column, down: Column, label: Column, probes: Column
) -> DataFrame:
    """Explode members into cells. Rows with ``probes`` set are compared with the rest of the cell."""
    exploded = members.withColumn("across", explode(across)).withColumn(
        "down", explode(down)
    )
    return exploded.select(
        *_CELL_KEYS, "doc_id", label.alias("label"), probes.alias("probes")
    )


def _link_cells(
    cells: DataFrame, payloads: DataFrame, make_predicate: PairPredicateFactory
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in iter_batch_slices(batch, "payload")
        )
        return (
            _link_batch(batch, make_predicate)
            for batch in align_batches_to_groups(chunks, *_CELL_KEYS)
        )

    with_payloads = cells.join(payloads.hint("merge"), "doc_id").repartition(
        *_CELL_KEYS
    )
    ordered = with_payloads.sortWithinPartitions(*_CELL_KEYS, desc("probes"), "doc_id")
    return map_batches(
        ordered, link_partition, "group bigint, doc_id bigint, root bigint"
    )


def _link_batch(
    batch: pa.RecordBatch, make_predicate: PairPredicateFactory
) -> pa.RecordBatch:
    is_match = make_predicate(batch["payload"])
    old_labels = batch["label"].to_numpy()
    new_labels = old_labels.copy()
    is_probe = batch["probes"].to_numpy(zero_copy_only=False)
    cell_starts = np.flatnonzero(
        group_start_mask(*(batch[key].to_numpy() for key in _CELL_KEYS))
    ).tolist()
    for start, stop in zip(cell_starts, [*cell_starts[1:], len(batch)]):
        cell_labels = new_labels[start:stop]
        for row in range(start, stop - 1):
            unconnected = cell_labels != new_labels[row]
            if not is_probe[row] or not unconnected.any():
                break
            targets = np.flatnonzero(unconnected[row + 1 - start :]) + row + 1
            matched_labels = (
                new_labels[targets[is_match(row, targets)]] if len(targets) else targets
            )
            if len(matched_labels):
                merge_mask = np.isin(cell_labels, matched_labels) | ~unconnected
                cell_labels[merge_mask] = cell_labels[merge_mask].min()
    changed = new_labels != old_labels
    group = batch["group"].to_numpy()
    return pa.record_batch(
        {
            "group": group[changed],
            "doc_id": old_labels[changed],
            "root": new_labels[changed],
        }
    )


def connected_components(edges: DataFrame, folder: Location) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest id in its component.

    Alternates large-star and small-star steps, converging in a number of rounds logarithmic in the
    component size; see Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
    """
    edges = materialize(edges.distinct(), folder)
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)), folder)
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs_expr = "array(struct(doc_id AS node, root AS other), struct(root AS node, doc_id AS other))"
    return edges.select(inline(expr(pairs_expr)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, pointing to a root."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    counts = nodes.agg(
        F.count("*").alias("links"), bool_or(expr("other < node")).alias("low")
    )
    return counts.filter("low AND links > 1").isEmpty()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], ["other"], least=(F.min, "other")
    )
    return neighbours.filter("other > node").select(
        col("other").alias("doc_id"), least("node", "least").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(edges, ["doc_id"], ["root"], least=(F.min, "root"))
    endpoints = neighbours.select(
        explode(array("doc_id", "root")).alias("end"), "least"
    )
    return endpoints.filter("end != least").distinct().toDF("doc_id", "root")
