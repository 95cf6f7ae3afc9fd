import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sessionveil.llm import linking, minhash
from sessionveil.llm.linking import connected_components
from sessionveil.llm.minhash import SimilarityConfig, group_near_duplicates
from sessionveil.storage import Location
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    random_words,
    random_sentence,
    split_words,
)


def _shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def _apply_random_edits(words, seed, n_edits):
    rng, words = random.Random(seed), list(words)
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"e{seed}-{i}"
    return " ".join(words)


def _check_cluster_labels(spark, texts, threshold_percent, **options):
    shingle_sets = list(map(_shingles, texts))
    labels = list(range(len(texts)))
    for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and labels[left_id] != labels[right_id]
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = [min_label if label == max_label else label for label in labels]
    actual = collect_by_id(
        group_near_duplicates(
            create_docs_df(spark, texts),
            SimilarityConfig(threshold_percent / 100),
            **options,
        )
    )
    assert [actual[i].component_id for i in range(len(texts))] == labels
    assert [actual[i].n_shingles for i in range(len(texts))] == list(
        map(len, shingle_sets)
    )
    assert [i for i in range(len(texts)) if actual[i].kept] == sorted(set(labels))
    return labels


def test_components_match_brute_force(spark):
    near_duplicates = [
        _apply_random_edits(random_words(seed // 8, 150), seed, seed % 5)
        for seed in range(120)
    ]
    chained_texts = [
        " ".join(random_words(-1, 500)[start : start + 200])
        for start in range(0, 300, 12)
    ]
    words = [f"u{i}" for i in range(104)]
    boundary_texts = [" ".join(words[:count]) for count in (104, 89)]
    boundary_texts += [" ".join(words[:count]).replace("u", "v") for count in (104, 88)]
    extreme_length_texts = ["A b", "a  B", "b a", "É", "é", random_sentence(7, 300_000)]
    labels = _check_cluster_labels(
        spark,
        [
            *boundary_texts,
            *EDGE_CASE_TEXTS,
            *near_duplicates,
            *chained_texts[::-1],
            *extreme_length_texts,
        ],
        85,
    )
    assert labels[:4] == [0, 0, 2, 3]


def test_groups_exceeding_cell_size_preserve_connectivity(spark):
    base_words = random_words(0, 150)
    outliers = [
        _apply_random_edits(
            _apply_random_edits(base_words, seed // 2, 4).split(), seed + 999, 1
        )
        for seed in range(2, 62)
    ]
    texts = [
        *outliers[:1],
        *(_apply_random_edits(base_words, seed, 1) for seed in range(100, 160)),
        *outliers[1:],
    ]
    labels = _check_cluster_labels(
        spark, texts, 80, cell_documents=16, cell_shingles=4_000
    )
    assert 10 < len(set(labels)) < 60


@pytest.mark.parametrize("rare_holders", [2, 1_000])
def test_prefix_filter_preserves_connectivity_of_templated_pages(
    spark, monkeypatch, rare_holders
):
    monkeypatch.setattr(minhash, "RARE_HOLDERS", rare_holders)
    rng = random.Random(0)
    template = random_words(0, 130)
    texts = [
        " ".join(
            template[rng.randrange(12) :]
            + random_words(1 + i % 70, 30)[: rng.randint(6, 30)]
        )
        for i in range(160)
    ]
    assert (
        10
        < len(set(_check_cluster_labels(spark, texts, 85, cell_shingles=2_000)))
        < 120
    )


def test_templated_pages_are_not_compared_across_blocks(spark, monkeypatch):
    def spy_probing_cells(*args):
        cells_df = original_probing_cells(*args)
        row_counts.append(cells_df.count())
        return cells_df

    row_counts = []
    original_probing_cells = linking._probing_cells
    monkeypatch.setattr(linking, "_probing_cells", spy_probing_cells)
    pages = [
        f"{random_sentence(0, 200)} {random_sentence(seed, 29)}"
        for seed in range(1, 1_501)
    ]
    docs_df = create_docs_df(
        spark, [*pages, *(f"{page} again" for page in pages[100:110])]
    )
    actual = collect_by_id(
        group_near_duplicates(docs_df, SimilarityConfig(0.85), cell_shingles=20_000)
    )
    assert [actual[i].component_id for i in range(1_510)] == [
        *range(1_500),
        *range(100, 110),
    ]
    assert row_counts[-1] <= 4 * 10


def test_handles_null_and_duplicate_ids(spark):
    text = random_sentence(1, 50)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, text),
        (6, random_sentence(2, 50)),
        (7, None),
    ]
    result_df = group_near_duplicates(create_docs_df(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    expected = [
        (None, None, True),
        (5, 5, True),
        (5, 5, True),
        (6, 5, False),
        (6, 6, True),
    ]
    expected.append((7, 7, True))
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("shared", [850, 950])
def test_odd_sketches_accurately_estimate_high_jaccard_similarity(shared):
    estimates = []
    for seed in range(200):
        words = [f"{seed}-{i}" for i in range(1_004)]
        texts = pa.array([" ".join(words), " ".join(words[: shared + 4])])
        signatures = np.stack(
            list(map(minhash.minhash_samples, minhash.shingle_sets(texts, 5)))
        )
        estimates.append(minhash.estimate_jaccard(*minhash.odd_sketches(signatures)))
    assert np.mean(estimates) == pytest.approx(shared / 1_000, abs=0.01)
    assert (
        np.std(estimates) < 0.03
        and min(estimates) > SimilarityConfig(0.85).lowest_estimate()
    )


def test_connected_components_maps_long_path_to_single_root(spark, output):
    edges_df = spark.createDataFrame(
        [(i + 1, i) for i in range(40)], "doc_id bigint, root bigint"
    )
    actual = connected_components(edges_df, Location(spark, str(output))).collect()
    assert sorted(map(tuple, actual)) == [(i, 0) for i in range(1, 41)]
