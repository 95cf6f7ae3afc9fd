"""Test that skew-aware operators match their reference implementations."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    spark_partition_id,
)

from sessionveil.operators import skew, spending
from sessionveil.operators.ordered import MAX_SLICES, OrderedGroups
from sessionveil.operators.purchases import frequent_pairs
from sessionveil.operators.quantiles import exact_percentiles
from sessionveil.operators.spending import BudgetLimit, evaluate_budget_requests
from sessionveil.plans.governance.budgets import (
    privacy_budget_gate,
    privacy_budget_ledger,
)
from sessionveil.session import defaults
from sessionveil.sources.tables import read_table
from tests.support import assert_same_rows, index_by_key, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Rows with two hot keys (one null), many cold keys and outliers in the sort column."""
    rng = random.Random(0)
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(10**6), 6_000)]
    records = [
        (
            rng.choice(["hot", None, str(rng.randrange(300))]),
            pos,
            rng.choice([None, 1, -4, 9]),
        )
        for pos in positions
    ]
    records.append(("hot", None, 5))
    df = spark.createDataFrame(records, "key string, at long, value long")
    groups = defaultdict(list)
    for key, pos, value in sorted(
        records, key=lambda row: (row[1] is not None, row[1])
    ):
        groups[key].append((pos, value))
    return df, groups


@pytest.fixture(scope="module", params=[10**6, 200], ids=["whole", "sliced"])
def ordered(skewed, request):
    groups = OrderedGroups.fit(skewed[0], ["key"], ["at"], slice_rows=request.param)
    assert (groups.cuts is not None) == (request.param == 200)
    return groups


@pytest.mark.parametrize("most_hot_keys", [1, 4_096])
def test_skew_aware_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, most_hot_keys
):
    monkeypatch.setattr(skew, "SLICE_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", most_hot_keys)
    keys = (
        ["hot"] * 6_000
        + ["warm"] * 300
        + [None] * 200
        + [str(n // 2) for n in range(500)]
    )
    df = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with defaults(spark, shuffle_join_conf):
        counts_df = df.groupBy("key").count()
        joined_df = skew.skew_aware_join(
            df, counts_df, "key", size="count", spread_by="id"
        )
        result = rows(joined_df.withColumn("task", spark_partition_id()))
    counts = Counter(keys)
    expected = [(key, row_id, counts[key]) for row_id, key in enumerate(keys) if key]
    assert_same_rows([row[:3] for row in result], expected)
    assert max(Counter(row[3] for row in result).values()) < 3_000


def test_row_numbers(skewed, ordered):
    df, groups = skewed
    expected = {
        pos: n for group in groups.values() for n, (pos, _) in enumerate(group, start=1)
    }
    assert index_by_key(rows(ordered.row_number(df, "n").select("at", "n"))) == expected


def test_running_sums(skewed, ordered):
    df, groups = skewed
    expected = {}
    for group in groups.values():
        expected.update(
            zip((pos for pos, _ in group), accumulate(v or 0 for _, v in group))
        )
    result_df = ordered.running_sum(df, total=coalesce("value", lit(0)))
    assert index_by_key(rows(result_df.select("at", "total"))) == expected


def test_lag_across_empty_slices(skewed, ordered):
    df, groups = skewed
    expected = {}
    for group in groups.values():
        filtered = [
            (pos, value) for pos, value in group if not 200_000 <= (pos or 0) <= 700_000
        ]
        expected.update(
            zip((pos for pos, _ in filtered), [None, *(v for _, v in filtered)])
        )
    filtered_df = df.filter("at IS NULL OR at NOT BETWEEN 200000 AND 700000")
    assert (
        index_by_key(
            rows(ordered.previous(filtered_df, "value", "p").select("at", "p"))
        )
        == expected
    )


def test_only_hot_keys_are_sliced_and_slices_are_balanced(skewed):
    df, groups = skewed
    boundaries = index_by_key(
        rows(OrderedGroups.fit(df, ["key"], ["at"], slice_rows=200).cuts)
    )
    assert set(boundaries) == {"hot", None}
    for key, positions in boundaries.items():
        sizes = Counter(
            bisect_right(positions, pos) for pos, _ in groups[key] if pos is not None
        )
        assert max(sizes.values()) < 500


def test_secondary_sort_column_allows_splitting_ties(spark):
    df = spark.range(3_000).selectExpr("'hot' AS key", "int(id < 10) AS tied", "id")
    groups = OrderedGroups.fit(df, ["key"], ["tied", "id"], slice_rows=300)
    assert groups.most_cuts > 5
    ordered_ids = [*range(10, 3_000), *range(10)]
    lagged_df = groups.previous(df.union(df), "id", "before").select("id", "before")
    assert index_by_key(rows(lagged_df)) == dict(zip(ordered_ids, [None, *ordered_ids]))


def test_slice_count_is_bounded(spark):
    df = spark.range(200_000).withColumn("key", col("id") >= 0)
    groups = OrderedGroups.fit(df, ["key"], ["id"], slice_rows=1)
    assert MAX_SLICES / 2 < groups.most_cuts <= 2 * MAX_SLICES
    assert groups.row_number(df, "n").filter("n != id + 1").isEmpty()


def test_exact_percentiles_for_group_spanning_multiple_slices(spark):
    counts_df = spark.range(300_000).selectExpr(
        "'all' AS key", "id * 3 AS value", "2L AS n"
    )
    result_df = exact_percentiles(
        counts_df, "key", "value", "n", {"p1": 1, "p50": 50, "max": 100}
    )
    assert rows(result_df) == [("all", 2_999 * 3, 149_999 * 3, 299_999 * 3)]


def brute_force_pairs(baskets, min_support):
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return [
        (a, b, n, support[a], support[b], n * len(baskets) / (support[a] * support[b]))
        for (a, b), n in pair_counts.items()
        if n >= min_support
    ]


@pytest.mark.parametrize(
    "least, slice_rows", [(2, 10**6), (3, 10**6), (5, 10**6), (3, 4)]
)
def test_frequent_pairs_match_brute_force(spark, monkeypatch, least, slice_rows):
    monkeypatch.setattr(skew, "SLICE_ROWS", slice_rows)
    rng = random.Random(least)
    sizes = [60, 55, 40, 40, *(rng.randint(1, 8) for _ in range(150))]
    baskets = [rng.sample(range(60), size) for size in sizes]
    records = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(records + records[:50], "basket int, item int")
    assert_same_rows(
        rows(frequent_pairs(df, least, 7)), brute_force_pairs(baskets, least)
    )


def test_full_catalogue_baskets_do_not_cause_pair_explosion(spark):
    """Expanding the two crawler baskets would generate 40 billion pairs."""
    items_df = spark.range(200_000).withColumnRenamed("id", "item")
    basket_id = explode(array(lit(-1), lit(-2), floor(col("item") / 2)))
    pairs_df = frequent_pairs(items_df.withColumn("basket", basket_id), 3)
    assert rows(pairs_df.groupBy("baskets", expr("item_b - item_a")).count()) == [
        (3, 1, 100_000)
    ]


def decide_sequentially(requests, budget_limit):
    spent = defaultdict(lambda: (Decimal(0), Decimal(0)))
    granted = set()
    decisions = []
    for row in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        account = row["account"]
        epsilon = row["epsilon"]
        delta = row["delta"]
        release_key = account, row["run_id"], row["analysis"]
        if epsilon is None or delta is None or not (epsilon > 0 and 0 <= delta < 1):
            decision = "invalid"
        elif release_key in granted:
            decision = "replay"
        else:
            new_total = spent[account][0] + epsilon, spent[account][1] + delta
            decision = "refused"
            if (
                new_total[0] <= budget_limit.epsilon
                and new_total[1] <= budget_limit.delta
            ):
                decision, spent[account] = "granted", new_total
                granted.add(release_key)
        decisions.append((row["request_id"], account, decision, *spent[account]))
    return index_by_key(decisions)


def test_budget_decisions_match_sequential_evaluation(spark, any_tables):
    decisions_df = privacy_budget_gate(spark, any_tables.path)
    assert [dtype for _, dtype in decisions_df.dtypes[3:]] == [
        "decimal(20,3)",
        "decimal(24,12)",
    ]
    expected = decide_sequentially(
        any_tables.records("release_requests"), BudgetLimit()
    )
    assert index_by_key(rows(decisions_df)) == expected


@pytest.mark.parametrize("lookahead, broadcast_rows", [(4, 1_000), (30, 0)])
def test_budget_decisions_are_independent_of_pass_count(
    spark, awkward, monkeypatch, lookahead, broadcast_rows
):
    monkeypatch.setattr(spending, "MAX_BROADCAST_ROWS", broadcast_rows)
    limit = BudgetLimit(Decimal("60.001"), Decimal("0.00002"))
    requests_df = read_table(spark, awkward.path, "release_requests")
    expected = decide_sequentially(awkward.records("release_requests"), limit)
    assert (
        index_by_key(rows(evaluate_budget_requests(requests_df, limit, lookahead)))
        == expected
    )


@pytest.mark.parametrize(
    "replays, epsilon", [(1, "0.001"), (1_000, "0.001"), (1, "0.003")]
)
def test_pass_count_does_not_grow_with_request_count(
    spark, monkeypatch, replays, epsilon
):
    requests_df = spark.range(100_000).selectExpr(
        "id AS request_id",
        "timestamp_seconds(id) AS requested_at",
        "'one' AS account",
        f"string(id DIV {replays}) AS run_id",
        "'counts' AS analysis",
        f"CAST({epsilon} AS decimal(9,3)) AS epsilon",
        "CAST(0 AS decimal(13,12)) AS delta",
    )
    function_names = ("_decide_next", "_grant_until_refusal")
    spies = {name: Mock(wraps=getattr(spending, name)) for name in function_names}
    for name, spy in spies.items():
        monkeypatch.setattr(spending, name, spy)
    expected = decide_sequentially(requests_df.toArrow().to_pylist(), BudgetLimit())
    assert index_by_key(rows(evaluate_budget_requests(requests_df))) == expected
    assert sum(spy.call_count for spy in spies.values()) <= 3


def test_incremental_ledger_load_is_idempotent_and_matches_batch(
    spark, awkward, tables, output
):
    requests = awkward.records("release_requests")
    expected = rows(privacy_budget_ledger(spark, awkward.path))
    privacy_budget_ledger(
        spark, tables.add(release_requests=requests[200:]).path, str(output)
    )
    for _ in range(2):
        assert_same_rows(
            rows(privacy_budget_ledger(spark, awkward.path, str(output))), expected
        )
