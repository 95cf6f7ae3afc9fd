"""Calibration tests for the privacy mechanisms. Fixed secrets keep these tests stable."""

import math
import random
import re
from collections import Counter
from decimal import Decimal
from statistics import correlation, fmean, pstdev

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from sessionveil.privacy import (
    DEFAULT_BUDGET,
    Budget,
    Noise,
    PrivateAggregation,
    Unit,
    bound_contributions,
    dp_count,
    dp_mean,
    dp_sum,
    select_groups,
)
from sessionveil.privacy.analyses import SESSIONS_BY_CONTINENT
from sessionveil.privacy.audit import simulate_attacks, epsilon_lower_bound
from sessionveil.privacy.bounding import sample_value_per_key
from sessionveil.privacy.continual import CounterTree
from sessionveil.privacy.histograms import dp_synthetic_rows, dp_unit_weighted_histogram
from sessionveil.privacy.noise import calibrate_gaussian_sigma, normal_tail
from sessionveil.privacy.selection import GroupSelection
from sessionveil.privacy.set_union import (
    dp_set_union,
    release_probability,
    release_threshold,
)
from tests.support import index_by_key, rows

# Dummy secret for reproducible noise.
NOISE = Noise("not a secret")
GROUPS = 20_000


def make_grouped_df(spark, group_size, groups=GROUPS):
    return spark.range(groups * group_size).selectExpr(
        "id", f"id % {groups} AS key", "300D AS value"
    )


def column(df, name):
    return df.toArrow()[name].to_pylist()


def assert_laplace(errors, scale):
    assert fmean(errors) == pytest.approx(0, abs=0.06 * scale)
    assert fmean(map(abs, errors)) == pytest.approx(scale, rel=0.04)
    assert pstdev(errors) == pytest.approx(math.sqrt(2) * scale, rel=0.05)


def test_count_uses_half_budget_unless_groups_are_public(spark):
    sessions = make_grouped_df(spark, 15)
    noisy_counts = column(dp_count(sessions, ["key"], noise=NOISE), "dp_count")
    assert len(noisy_counts) == GROUPS
    assert_laplace([count - 15 for count in noisy_counts], 1 / 2.5)

    public_groups = spark.range(GROUPS, 2 * GROUPS).toDF("key")
    empty_counts = column(
        dp_count(sessions, ["key"], public_groups=public_groups, noise=NOISE),
        "dp_count",
    )
    assert len(empty_counts) == GROUPS
    assert_laplace(empty_counts, 1 / 5)


def test_noise_scales_with_contribution_bounds(spark):
    unit = Unit("id", max_groups=3, max_rows=2)
    public_groups = spark.range(GROUPS).toDF("key")
    sessions = make_grouped_df(spark, 1)
    bounds = (-500, 200)
    sums = dp_sum(
        sessions,
        ["key"],
        "value",
        bounds,
        unit=unit,
        public_groups=public_groups,
        noise=NOISE,
    )
    assert_laplace([total - 200 for total in column(sums, "dp_sum")], 3 * 2 * 500 / 5)


def test_mean_splits_budget_three_ways(spark):
    means = dp_mean(make_grouped_df(spark, 50), ["key"], "value", (0, 600), noise=NOISE)
    assert_laplace(
        [50 * (mean - 300) for mean in column(means, "dp_mean")], 300 / (5 / 3)
    )


def test_variance_components_get_independent_noise(spark):
    bimodal_df = make_grouped_df(spark, 100).selectExpr(
        "key", f"IF(id < {50 * GROUPS}, 150, 450) AS value"
    )
    metrics = ["count", "mean", "variance"]
    result = PrivateAggregation(["key"], metrics, "value", (0, 600)).apply(
        bimodal_df, noise=NOISE
    )
    counts, means, variances = zip(*rows(result.drop("key")))
    assert_laplace([count - 100 for count in counts], 1 / 1.25)
    assert fmean(variances) == pytest.approx(150**2, rel=0.01)
    # The sum of squares adds noise of scale (300^2 / 2) / 1.25; the count adds half that scale.
    assert 100 * pstdev(variances) == pytest.approx(
        math.sqrt(2 * 1.25) * 36_000, rel=0.05
    )
    assert (
        abs(correlation(counts, means)) < 0.03
        and abs(correlation(means, variances)) < 0.03
    )


@pytest.mark.parametrize("value", [0, 300])
def test_error_margins_achieve_nominal_coverage(spark, value):
    aggregation = PrivateAggregation(["key"], ["count", "mean"], "value", (0, 600))
    sessions = make_grouped_df(spark, 30).withColumn("value", lit(value))
    coverage_df = aggregation.with_margins(
        aggregation.apply(sessions, noise=NOISE), 0.9
    ).selectExpr(
        "avg(int(abs(dp_count - 30) <= count_margin))",
        f"avg(int(abs(dp_mean - {value}) <= mean_margin))",
    )
    count_coverage, mean_coverage = coverage_df.first()
    assert count_coverage == pytest.approx(0.9, abs=0.01) and 0.9 <= mean_coverage < 1


def test_noise_is_stable_within_a_release_and_differs_across_releases(spark):
    sessions = make_grouped_df(spark, 15, groups=50)
    release = dp_count(sessions, ["key"])
    assert index_by_key(rows(release)) == index_by_key(rows(release.repartition(3)))
    assert index_by_key(rows(release)) != index_by_key(
        rows(dp_count(sessions, ["key"]))
    )


def test_composite_keys_get_distinct_noise(spark):
    keys = [("a", "bc"), ("ab", "c"), ("", None), (None, ""), ('a","y":"bc', None)]
    df = spark.createDataFrame(keys, "x string, y string")
    assert len(set(rows(df.select(NOISE.uniform("draw", ["x", "y"]))))) == len(keys)


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_keys_one_microsecond_apart_get_distinct_noise(spark, kind):
    timestamps = spark.range(3).select(timestamp_micros("id").cast(kind).alias("at"))
    assert len(set(rows(timestamps.select(NOISE.uniform("draw", ["at"]))))) == 3


def test_geometric_and_gaussian_noise_match_expected_distributions(spark):
    samples = spark.range(100_000).select(
        NOISE.geometric("whole", ["id"], 2.0).alias("whole"),
        NOISE.gaussian("normal", ["id"]).alias("normal"),
    )
    geometric_counts = Counter(column(samples, "whole"))
    gaussian_samples = column(samples, "normal")
    for k in range(4):
        assert geometric_counts[k] / geometric_counts[k + 1] == pytest.approx(
            math.exp(0.5), rel=0.06
        )
        assert geometric_counts[-k] == pytest.approx(geometric_counts[k], rel=0.06)
    assert pstdev(gaussian_samples) == pytest.approx(1, rel=0.01)
    assert fmean(z > 2 for z in gaussian_samples) == pytest.approx(
        normal_tail(2), rel=0.08
    )


def test_query_plans_do_not_leak_secrets(spark, capsys):
    released = dp_count(make_grouped_df(spark, 20, groups=3), ["key"], noise=NOISE)
    assert len(released.collect()) == 3
    released.explain("extended")
    released.explain("codegen")
    plans = (
        capsys.readouterr().out
        + released._jdf.queryExecution().executedPlan().treeString()
    )
    assert "sha2(" in plans and not re.search("[0-9a-f]{32}", plans)


@pytest.mark.parametrize(
    "epsilon, delta, groups",
    [(5, 1e-6, 1), (2.5, 1e-6, 3), (0.05, 1e-6, 1), (1, 0.3, 1), (40, 1e-9, 1)],
)
def test_release_probabilities_follow_the_optimal_recurrence(
    spark, epsilon, delta, groups
):
    # Use Decimal: with doubles, the recurrence would reach 1 a step early for a large epsilon.
    exp_epsilon = Decimal(epsilon / groups).exp()
    d = Decimal(delta / groups)
    expected = [0]
    while (p := expected[-1]) < 1:
        expected.append(min(exp_epsilon * p + d, 1 - (1 - p - d) / exp_epsilon, 1))
    selection = GroupSelection(Budget(epsilon, delta), groups)
    actual = spark.range(len(expected)).select(selection.probability("id").alias("p"))
    assert column(actual, "p") == pytest.approx(list(map(float, expected)), rel=1e-9)
    assert selection.certain_from == len(expected) - 1


@pytest.mark.parametrize("size, rate", [(1, 0), (6, 0.292), (13, 1)])
def test_groups_are_released_at_expected_rates(spark, size, rate):
    released = select_groups(
        make_grouped_df(spark, size), ["key"], Budget(2.5, 1e-6), NOISE
    ).count()
    assert released / GROUPS == pytest.approx(rate, abs=0.015 if 0 < rate < 1 else 0)


def test_group_selection_counts_privacy_units_not_rows(spark):
    crawler_df = spark.range(10_000).selectExpr(
        "'crawler' AS visitor", "'secret' AS key"
    )
    assert dp_count(
        crawler_df, ["key"], unit=Unit("visitor", max_rows=10_000)
    ).isEmpty()


@pytest.mark.parametrize(
    "build",
    [
        lambda: Budget(0),
        lambda: Budget(math.nan),
        lambda: Budget(1, 1),
        lambda: Unit("visitor", max_groups=0),
        lambda: GroupSelection(Budget(1)),
        lambda: PrivateAggregation(["total"]),
        lambda: PrivateAggregation(["key"], ["median"]),
        lambda: PrivateAggregation(["key"], ["mean"]),
        lambda: PrivateAggregation(["key"], ["mean"], "value"),
        lambda: PrivateAggregation(["key"], ["mean"], "value", (1, 1)),
    ],
)
def test_unsafe_parameters_are_rejected(build):
    with pytest.raises(ValueError):
        build()


ROW = st.tuples(
    st.integers(0, 3), st.sampled_from(["a", "b", "c", None]), st.none() | st.floats()
)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ROW, min_size=8, max_size=40), st.integers(1, 2), st.integers(1, 3))
def test_removing_a_unit_stays_within_sensitivity_bounds(
    spark, records, max_groups, max_rows
):
    unit = Unit("visitor", max_groups, max_rows)
    aggregation = PrivateAggregation(["key"], ["variance"], "value", (-2, 6), unit)
    df = spark.createDataFrame(records, "visitor int, key string, value double")
    neighbor_totals = [
        index_by_key(rows(aggregation.totals(data)))
        for data in (df, df.filter("visitor != 0"))
    ]

    diffs = [
        np.subtract(*(totals.get(key, (0,) * 4) for totals in neighbor_totals))
        for key in "abc"
    ]
    assert sum(np.abs(diff).max() > 1e-9 for diff in diffs) <= max_groups
    for units, count, total, squares in diffs:
        assert units in (0, 1) and 0 <= count <= max_rows
        assert abs(total - 2 * count) <= 4 * max_rows + 1e-9
        assert abs(squares - 8 * count) <= 8 * max_rows + 1e-9


def test_contribution_bounding_samples_groups_and_rows_uniformly(spark):
    """Every visitor has four rows in group 0, and one in each of groups 4 and 5."""
    sessions = spark.range(6 * 6_000).selectExpr(
        "id",
        "id DIV 6 AS visitor",
        "id % 6 AS slot",
        "IF(id % 6 < 4, 0, id % 6) AS key",
    )
    unit = Unit("visitor", max_groups=2, max_rows=2)
    bounded_df = bound_contributions(sessions, unit, ["key"], "id")
    for slot, count in rows(bounded_df.groupBy("slot").count()):
        assert count / 6_000 == pytest.approx(1 / 3 if slot < 4 else 2 / 3, abs=0.025)

    bounded_subset_df = bound_contributions(
        sessions.filter("visitor > 99"), unit, ["key"], "id"
    )
    assert sorted(rows(bounded_subset_df)) == sorted(
        rows(bounded_df.filter("visitor > 99"))
    )


def test_duplicate_values_are_sampled_in_proportion_to_frequency(spark):
    sessions = spark.range(4 * 10_000).selectExpr(
        "id DIV 4 AS visitor", "int(id % 4 = 0) AS value"
    )
    sampled = column(
        sample_value_per_key(sessions, ["visitor"], "value", seed=1), "value"
    )
    assert len(sampled) == 10_000 and fmean(sampled) == pytest.approx(1 / 4, abs=0.02)


def test_unit_weighted_histogram_has_sensitivity_one(spark):
    sessions = spark.range(5_000).selectExpr(
        "'crawler' AS visitor", "int(id < 1000) AS cell"
    )
    histogram = dp_unit_weighted_histogram(
        sessions, "visitor", {"cell": range(84)}, 1e6, NOISE
    )
    weights = index_by_key(rows(histogram))
    assert [weights[cell] for cell in range(3)] == pytest.approx(
        [0.8, 0.2, 0], abs=1e-3
    )


def test_chunking_a_large_synthetic_cell_preserves_row_count(spark):
    sessions = spark.range(1_050).selectExpr("int(id < 50) AS cell")
    synthetic = dp_synthetic_rows(
        sessions, {"cell": range(3)}, 1e6, NOISE, chunk_rows=50
    )
    assert index_by_key(rows(synthetic.groupBy("cell").count())) == {0: 1_000, 1: 50}


def test_gaussian_calibration_matches_the_privacy_loss_integral():
    sigma = calibrate_gaussian_sigma(DEFAULT_BUDGET)
    x, step = np.linspace(-15, 15, 300_001, retstep=True)
    with_unit, without_unit = (
        np.exp(-((x - mu) ** 2) / (2 * sigma**2)) for mu in (1, 0)
    )
    excess = np.maximum(with_unit - math.exp(5) * without_unit, 0).sum() * step
    assert excess / (sigma * math.sqrt(2 * math.pi)) == pytest.approx(1e-6, rel=1e-3)


def test_threshold_bounds_single_unit_release_risk_across_set_sizes():
    threshold = release_threshold(1.0, 1e-7, 100)
    risks = [size * normal_tail(threshold - size**-0.5) for size in range(1, 101)]
    assert max(risks) == pytest.approx(1e-7)


def test_added_weight_costs_at_most_a_proportional_share_of_budget(spark):
    probs_df = spark.range(9_000).select(
        release_probability(col("id") / 1_000, DEFAULT_BUDGET)
    )
    probs = np.array([value for (value,) in rows(probs_df)])
    assert probs[0] == 0 and probs[1_000] == pytest.approx(1e-6) and probs[7_500] == 1
    for shift in (1, 30, 500, 1_000):
        exp_epsilon = math.exp(5 * shift / 1_000)
        delta = 1e-6 * shift / 1_000 + 1e-12
        assert (probs[shift:] <= exp_epsilon * probs[:-shift] + delta).all()
        assert (1 - probs[:-shift] <= exp_epsilon * (1 - probs[shift:]) + delta).all()


def test_set_union_supports_unbounded_set_sizes(spark):
    # Forty crawlers carry too little weight to release an item; twelve single-item visitors suffice.
    shared_df = spark.range(10_000 * 40).selectExpr(
        "id DIV 10000 AS visitor", "id % 10000 AS item"
    )
    rare_df = spark.range(12).selectExpr("-1 - id AS visitor", "-1 AS item")
    released = dp_set_union(shared_df.union(rare_df), "visitor", "item", noise=NOISE)
    assert column(released, "item") == [-1]

    threshold = release_threshold(3.0, 1e-7)
    risks = [2.0**n * normal_tail((threshold - 2 ** (-n / 2)) / 3.0) for n in range(64)]
    assert max(risks) == pytest.approx(1e-7)


def test_set_union_releases_items_that_appear_only_in_large_sets(spark):
    shared_df = spark.range(300 * 900).selectExpr(
        "id DIV 300 AS visitor", "id % 300 AS item"
    )
    crawler_df = spark.range(1_000, 51_000).selectExpr("-1 AS visitor", "id AS item")
    released = dp_set_union(shared_df.union(crawler_df), "visitor", "item", noise=NOISE)
    assert sorted(column(released, "item")) == list(range(300))


def test_counter_tree_computes_prefix_sums_and_updates_one_node_per_level(spark):
    rng, steps = random.Random(0), range(1, 401)
    counts = [rng.randrange(5) for _ in steps]
    groups = spark.range(1)
    tree = CounterTree(400, epsilon=1e9)

    def build_nodes(step_counts):
        records = zip([0] * 400, steps, step_counts)
        df = spark.createDataFrame(records, "id long, step long, rows long")
        return tree.draw_nodes(df, groups, steps, NOISE)

    totals = tree.totals(build_nodes(counts), steps).orderBy("step")
    assert column(totals, "dp_total") == np.cumsum(counts).tolist()
    single_row_nodes = build_nodes([int(step == 30) for step in steps])
    assert sorted(column(single_row_nodes.filter("dp_node != 0"), "step")) == [
        30,
        48,
        168,
    ]


def test_counter_tree_splits_budget_across_levels(spark):
    empty_df = spark.createDataFrame([], "id long, step long, rows long")
    nodes = CounterTree(1_000, 5.0).draw_nodes(
        empty_df, spark.range(20), range(1, 1_001), NOISE
    )
    assert_laplace(column(nodes, "dp_node"), 3 / 5)


@pytest.mark.parametrize("real_epsilon, caught", [(5, False), (1_000, True)])
def test_audit_detects_insufficient_noise(spark, real_epsilon, caught):
    totals = SESSIONS_BY_CONTINENT.totals(
        spark.range(100).selectExpr("'Europe' AS continent")
    )
    actual_budget = Budget(real_epsilon, 1e-6)
    attacks = simulate_attacks(
        SESSIONS_BY_CONTINENT, totals, actual_budget, 20_000, NOISE
    )
    bound = attacks.agg(F.max(epsilon_lower_bound(20_000, 1e-6))).first()[0]
    assert bound > 2 and (bound > 5) == caught
