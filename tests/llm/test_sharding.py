import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sessionveil.llm import queries, sharding
from sessionveil.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_sentence,
    read_arrow_table,
    add_conflicting_columns,
)


def _optimal_shard_capacity(sizes, num_shards):
    """Minimize the maximum shard size over all contiguous partitions using dynamic programming."""
    prefix_sums = np.cumsum([0, *sizes])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        candidates = (
            np.maximum(min_capacities[: n + 1], prefix_sums[n] - prefix_sums[: n + 1])
            for n in range(len(prefix_sums))
        )
        min_capacities = np.array([capacities.min() for capacities in candidates])
    return min_capacities[-1]


def _check_shard_sizes(assignments, num_shards, group_key):
    """Assert contiguous slots, unsplit groups and optimal boundaries, then return shard sizes."""
    sorted_rows = sorted(assignments, key=lambda row: (row.shard, row.slot))
    shard_sizes = []
    for shard, shard_rows in groupby(sorted_rows, lambda row: row.shard):
        shard_rows = list(shard_rows)
        assert shard == len(shard_sizes) and [row.slot for row in shard_rows] == list(
            range(len(shard_rows))
        )
        shard_sizes.append(sum(row.size for row in shard_rows))
    runs = [
        list(run)
        for _, run in groupby(sorted_rows, lambda row: (row.shard, group_key(row)))
    ]
    assert (
        len(runs) == len(set(map(group_key, sorted_rows)))
        and len(shard_sizes) <= num_shards
    )
    assert max(shard_sizes) == _optimal_shard_capacity(
        [sum(row.size for row in run) for run in runs], num_shards
    )
    return shard_sizes


@pytest.mark.parametrize("shards, budget", [(1, 100), (7, 100_000), (7, 1), (40, 100)])
def test_boundaries_minimize_max_shard_size(spark, monkeypatch, shards, budget):
    monkeypatch.setattr(sharding, "STRETCHES_PER_PASS", budget)
    rng = random.Random(shards)
    rows = [
        (doc_id, rng.randrange(6_000), int(rng.paretovariate(1.5) * 9))
        for doc_id in range(9_000)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, site int, tokens int")
    assignments = assign_shards(docs_df, shards, group="site", size="tokens").collect()
    assert sorted(tuple(row)[:3] for row in assignments) == rows
    assert len(_check_shard_sizes(assignments, shards, lambda row: row.site)) == shards


def test_skewed_group_is_isolated_and_other_shards_stay_balanced(spark):
    texts = [
        *(random_sentence(seed, 9) for seed in range(2_000)),
        *[random_sentence(9_999, 9)] * 1_000,
    ]
    assignments = assign_shards(create_docs_df(spark, texts), 12).collect()
    shard_sizes = _check_shard_sizes(assignments, 12, lambda row: row.text)
    duplicates = sorted((row.slot, row.doc_id) for row in assignments if row.shard == 0)
    assert [doc_id for _, doc_id in duplicates] == list(range(2_000, 3_000))
    assert len(shard_sizes) == 12 and max(shard_sizes[1:]) - min(shard_sizes[1:]) < 130


def test_equal_sizes_leave_no_shard_empty(spark):
    assignments = assign_shards(
        create_docs_df(spark, [f"{n:02d}" for n in range(25)]), 24
    ).collect()
    assert _check_shard_sizes(assignments, 24, lambda row: row.text) == [20] + [10] * 23


def test_boundary_search_collects_small_fraction_of_groups(spark, monkeypatch):
    measurements = []
    original_measure = sharding._measure

    def measure_spy(*args):
        measurements.append(original_measure(*args))
        return measurements[-1]

    monkeypatch.setattr(sharding, "_measure", measure_spy)
    docs_df = spark.range(300_000).selectExpr(
        "id AS doc_id", "1 + id * id % 977 AS bytes"
    )
    assignments_df = assign_shards(docs_df, 8, group="doc_id", size="bytes")
    shard_sizes = [
        size for _, size in assignments_df.groupBy("shard").agg(F.sum("size")).collect()
    ]
    assert len(shard_sizes) == 8 and max(shard_sizes) - min(shard_sizes) < 2 * 977
    assert sum(map(len, measurements)) < 10_000 and len(measurements) < 12


def _shards_needed(prefix_sums, capacity):
    group_index, num_shards = 0, 0
    while group_index < len(prefix_sums) - 1:
        group_index = (
            prefix_sums.searchsorted(prefix_sums[group_index] + capacity, "right") - 1
        )
        num_shards = num_shards + 1
    return num_shards


def test_large_shard_count_uses_few_passes_and_bounded_memory(spark, monkeypatch):
    range_counts = []
    original_lay_out = sharding._ShardBoundaryIndex._lay_out

    def lay_out_spy(boundary_index, ranges):
        range_counts.append(len(ranges))
        original_lay_out(boundary_index, ranges)

    monkeypatch.setattr(sharding._ShardBoundaryIndex, "_lay_out", lay_out_spy)
    monkeypatch.setattr(sharding, "STRETCHES_PER_PASS", 40_000)
    monkeypatch.setattr(sharding, "STRETCHES_HELD", 40_000)
    size_expr = "1 + bigint(pow(pmod(xxhash64(id, 1), 100), 3)) AS bytes"
    docs_df = spark.range(1_000_000).selectExpr("id AS doc_id", size_expr)
    assignments = assign_shards(docs_df, 256, group="doc_id", size="bytes").toArrow()
    sorted_assignments = assignments.sort_by(
        [("shard", "ascending"), ("slot", "ascending")]
    )
    sizes = sorted_assignments["size"].to_numpy()
    max_shard_size = int(np.bincount(sorted_assignments["shard"], sizes).max())
    prefix_sums = np.cumsum([0, *sizes])
    assert (
        _shards_needed(prefix_sums, max_shard_size)
        <= 256
        < _shards_needed(prefix_sums, max_shard_size - 1)
    )
    assert (
        range_counts != sorted(range_counts)
        and max(range_counts) <= 80_000
        and len(range_counts) < 25
    )


def test_handles_edge_case_rows_and_fewer_groups_than_shards(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (5, "one"),
        (77, random_sentence(1, 300_000)),
    ]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, rows), "position", "number", "_slice", "SHARD"
    )
    assignments = assign_shards(docs_df, 24).collect()
    _check_shard_sizes(assignments, 24, lambda row: row.text or "")
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 8 for row in assignments)
    assert all(
        row.position == row.number == row["a.b"] == "mine" for row in assignments
    )
    duplicates = sorted(
        (row for row in assignments if row.text == "one"), key=lambda row: row.slot
    )
    assert [row.doc_id for row in duplicates] == [None, 5, 5]
    assert assign_shards(create_docs_df(spark, []), 24).collect() == []


def test_shards_are_written_in_slot_order_and_deterministic_per_seed(spark, output):
    def collect_ordered_texts(num_partitions, seed):
        assignments_df = assign_shards(
            create_docs_df(spark, texts, num_partitions), 3, seed=seed
        )
        return [row.text for row in assignments_df.orderBy("shard", "slot").collect()]

    texts = [random_sentence(seed % 900, 5) for seed in range(1_000)]
    write_shards(assign_shards(create_docs_df(spark, texts), 3), str(output))
    files = sorted(output.glob("shard=*/*.parquet"))
    written_texts = [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert (
        written_texts
        == collect_ordered_texts(7, seed=0)
        != collect_ordered_texts(7, seed=1)
    )


def test_balanced_shards_query_assigns_every_document(spark, generated):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_arrow_table(generated.path).to_pylist()
    }
    assignments = queries.balanced_shards(spark, generated.path).collect()
    assert sorted(row.doc_id for row in assignments) == sorted(texts)
    assert len(_check_shard_sizes(assignments, 24, lambda row: texts[row.doc_id])) == 24
    for row in assignments:
        text_bytes = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert (row.law, row.grown_shard) == ("bytes", None)
