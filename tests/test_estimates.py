"""Test sketches and models against exact results and holdout data."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql import functions as F

from sessionveil.plans.releases import models
from sessionveil.plans.reports import delivery, quality, visitors
from sessionveil.privacy import Noise
from sessionveil.privacy.models import Feature, dp_kmeans, fit_exact_and_private
from sessionveil.sources.tables import read_table
from tests import plain_python as plain
from tests.samples import event
from tests.support import Tables, index_by_key, rows

CONTINENT = """if(geo.continent IN ('Africa', 'Americas', 'Asia', 'Europe', 'Oceania'),
                  geo.continent, 'other')"""
DEVICE = """if(device.device_category IN ('desktop', 'mobile', 'tablet'),
               device.device_category, 'other')"""


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Events exceeding daily sketch capacity, with visitors around the heavy-hitter threshold."""
    data_dir = tmp_path_factory.mktemp("crowded")
    template = Tables(data_dir / "template").add(session_events=[event(0)])
    visitor_id = expr(
        """CASE WHEN n % 3 = 0 THEN 'shared' WHEN n % 999 = 1 THEN 'just heavy'
                WHEN n % 2004 = 2 THEN 'just light' ELSE string(n % 150001) END"""
    )
    (
        read_table(spark, template.path, "session_events")
        .withColumn("n", explode(sequence(lit(1), lit(300_000))))
        .withColumn("visitor_id", visitor_id)
        .withColumn("enqueued_at", expr("enqueued_at + n % 4 * INTERVAL 72 HOURS"))
        .drop("n")
        .repartition(4)
        .write.parquet(str(data_dir / "session_events.parquet"))
    )
    return Tables(data_dir)


@pytest.fixture(params=["generated", "awkward", "empty", "crowded"])
def traffic(request):
    return request.getfixturevalue(request.param)


def test_active_visitors_are_within_five_percent(spark, traffic):
    exact = traffic.rows("""WITH used AS (
               SELECT DISTINCT enqueued_at::DATE AS day, geo.continent, visitor_id
               FROM session_events WHERE visitor_id IS NOT NULL AND geo.continent IS NOT NULL)
           SELECT days.day, continent,
                  count(*) FILTER (used.day = days.day), count(DISTINCT visitor_id)
           FROM (SELECT DISTINCT day, continent FROM used) days JOIN used USING (continent)
           WHERE days.day - used.day BETWEEN 0 AND 6 GROUP BY 1, 2""")
    estimates = index_by_key(
        rows(visitors.approx_active_visitors(spark, traffic.path)), 2
    )
    assert estimates == {
        key: pytest.approx(n, rel=0.05) for key, n in index_by_key(exact, 2).items()
    }


def test_heavy_hitters_are_detected_within_error_bound(spark, traffic):
    counts = index_by_key(
        traffic.rows("SELECT visitor_id, count(*) FROM session_events GROUP BY 1")
    )
    counts.pop(None, None)
    error_bound = 0.0005 * sum(counts.values())
    reported = index_by_key(rows(visitors.approx_heavy_visitors(spark, traffic.path)))
    assert {visitor for visitor, n in counts.items() if n >= 2 * error_bound} <= set(
        reported
    )
    for visitor, estimate in reported.items():
        assert (
            counts[visitor] >= error_bound
            and abs(estimate - counts[visitor]) <= error_bound
        )


def test_latency_percentile_rank_error_is_within_half_percent(spark, any_tables):
    latencies = index_by_key(
        any_tables.rows("""SELECT sent_at::DATE, list(latency_ms ORDER BY latency_ms)
               FROM (SELECT DISTINCT * FROM send_log)
               WHERE ok AND isfinite(latency_ms) GROUP BY 1""")
    )
    result = index_by_key(
        rows(delivery.approx_latency_percentiles(spark, any_tables.path))
    )
    assert set(result) == set(latencies)
    for day, (sends, *estimates) in result.items():
        assert sends == len(latencies[day]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            low, high = (
                latencies[day][math.ceil((quantile + tol) * sends) - 1]
                for tol in (-0.005, 0.005)
            )
            assert low <= estimate <= high


def test_raking_matches_reference_implementation(spark, any_tables):
    def count_by_cell(table):
        has_city = f"coalesce(geo.city, '') NOT IN {plain.PLACEHOLDER_VALUES[1:]}"
        return Counter(
            any_tables.rows(f"SELECT {has_city}, {CONTINENT}, {DEVICE} FROM {table}")
        )

    feed_counts = count_by_cell("session_events")
    source_counts = count_by_cell("raw_sessions")
    weights = dict.fromkeys(feed_counts, 1.0)
    for dim in [0, 1, 2] * 20:
        target_marginals = defaultdict(float)
        current_marginals = defaultdict(float)
        for cell, count in source_counts.items():
            target_marginals[cell[dim]] += (
                count / source_counts.total() * feed_counts.total()
            )
        for cell, count in feed_counts.items():
            current_marginals[cell[dim]] += count * weights[cell]
        for cell in feed_counts:
            if current_marginals[cell[dim]]:
                weights[cell] *= (
                    target_marginals[cell[dim]] / current_marginals[cell[dim]]
                )
    assert index_by_key(
        rows(quality.rake_session_weights(spark, any_tables.path)), 3
    ) == {
        cell: (feed_counts[cell], pytest.approx(weights[cell])) for cell in feed_counts
    }


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def best_reference_cost(points):
    """Return the lowest non-private k-means cost over random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.choice(len(points), 4)]
        for _ in range(30):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            for k in set(assignments):
                centroids[k] = points[assignments == k].mean(axis=0)
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_dp_clustering_cost_is_close_to_non_private_baseline(spark, any_tables):
    metrics = (
        "SELECT summary.num_pageviews, summary.num_events, summary.total_time_on_page"
    )
    metrics = [
        row
        for row in any_tables.rows(f"{metrics} FROM session_events")
        if None not in row
    ]
    points = np.clip(np.array(metrics).reshape(-1, 3) / (20, 10, 600_000), 0, 1)
    clusters = sorted(rows(models.dp_session_clusters(spark, any_tables.path)))
    centroids = np.array([row[1:4] for row in clusters])
    assert [row[0] for row in clusters] == [1, 2, 3, 4]
    assert (
        centroids.tolist() == sorted(centroids.tolist())
        and 0 <= centroids.min() <= centroids.max() <= 1
    )

    distances = squared_distances(points, centroids)
    cluster_sizes = np.bincount(distances.argmin(axis=1), minlength=4)
    assert [row[4] for row in clusters] == pytest.approx(cluster_sizes, abs=30)
    if metrics:
        assert distances.min(axis=1).sum() <= 50 + 1.25 * best_reference_cost(points)


def test_dp_kmeans_recovers_known_centroids(spark):
    points_df = spark.range(3_000).selectExpr("id % 3 * 0.4 + id % 7 * 0.01D AS x")
    clusters = sorted(
        rows(dp_kmeans(points_df, {"x": 100}, 3, 5.0, Noise("not a secret")))
    )
    assert [x for _, x, _ in clusters] == pytest.approx([0.03, 0.43, 0.83], abs=0.01)


@pytest.mark.parametrize(
    "places",
    [
        [(0.0, 0.0, 0.02), (0.5, 0.0, 0.02), (0.0, 0.5, 0.02), (1.0, 1.0, 0.02)],
        [(0.0, 0.0, 0.022), (0.0, 0.0, 0.061), (0.0, 0.5, 0.02), (1.0, 1.0, 0.02)],
    ],
)
def test_dp_kmeans_recovers_tight_off_grid_clusters(spark, places):
    axes = {"x": 20, "y": 10, "z": 24}
    columns = (
        lit(list(coords))[col("id") % 4].alias(axis)
        for axis, coords in zip(axes, zip(*places))
    )
    clusters = rows(dp_kmeans(spark.range(400_000).select(*columns), axes, 4, 5.0))
    centroids = np.array([row[1:4] for row in clusters])
    assert (
        100_000 * squared_distances(np.array(places), centroids).min(axis=1).sum() < 1
    )
    assert [row[4] for row in clusters] == pytest.approx([100_000] * 4, abs=100)


def area_under_curve(scores, labels):
    scores, labels = np.array(scores), np.array(labels)
    negatives = np.sort(scores[~labels])
    ranks = (
        sum(
            np.searchsorted(negatives, scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return ranks.mean() / len(negatives)


def test_every_holdout_message_is_scored(spark, any_tables):
    query = """SELECT DISTINCT message_id, coalesce(len(purchases) > 0, false) FROM session_events
               WHERE enqueued_at >= '2024-03-18'"""
    scored = rows(models.dp_purchase_model(spark, any_tables.path))
    assert index_by_key([row[:2] for row in scored]) == index_by_key(
        any_tables.rows(query)
    )
    assert all(0 <= probability <= 1 for row in scored for probability in row[2:])


def test_both_models_outperform_pageview_baseline_on_holdout(spark, generated):
    pageviews = "SELECT DISTINCT message_id, coalesce(summary.num_pageviews, 0) FROM session_events"
    pageviews = index_by_key(generated.rows(pageviews))
    message_ids, labels, *predictions = zip(
        *rows(models.dp_purchase_model(spark, generated.path))
    )
    baseline_auc = area_under_curve(
        [pageviews[message_id] for message_id in message_ids], labels
    )
    for probabilities in predictions:
        assert area_under_curve(probabilities, labels) > baseline_auc
        assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.03)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def predict_probabilities(holdout_purchases):
        purchases = [{"sku": "A"}]
        train = [event(n, purchases=purchases if n % 4 == 0 else []) for n in range(40)]
        holdout = [
            event(n, 50 * 86_400, purchases=holdout_purchases) for n in range(40, 80)
        ]
        tables = Tables(tmp_path / str(len(holdout_purchases))).add(
            session_events=train + holdout
        )
        return set(
            rows(models.dp_purchase_model(spark, tables.path).select("raw_probability"))
        )

    assert predict_probabilities([]) == predict_probabilities([{"sku": "A"}])


def test_logistic_regression_recovers_known_coefficients(spark):
    feature = Feature("level", "id % 4", (1, 2, 3))
    train_df = spark.range(80_000).select(
        feature.level(), expr("id / 80000 < 1 / (1 + exp(2 - 0.8 * (id % 4))) AS label")
    )
    for model in fit_exact_and_private(train_df, [feature], "label", 5.0):
        assert (model.intercept, *model.slopes) == pytest.approx((-2, 0.8), abs=0.01)


def test_synthetic_sessions_preserve_pairwise_marginals(spark, any_tables):
    real = any_tables.rows(
        f"""SELECT {CONTINENT}, {DEVICE}, least(greatest(summary.num_pageviews, 0), 20),
                   least(greatest(summary.total_time_on_page, 0), 600000) // 60000,
                   coalesce(len(purchases) > 0, false)
            FROM session_events"""
    )
    synthetic = rows(models.dp_synthetic_silver(spark, any_tables.path))
    assert len(synthetic) == pytest.approx(len(real), abs=200)
    assert all(
        None not in row and 0 <= row[2] <= 20 and 0 <= row[3] <= 10 for row in synthetic
    )
    for i, j in combinations(range(5), 2) if len(real) >= 5_000 else ():
        a, b = (
            Counter((row[i], row[j]) for row in table) for table in (real, synthetic)
        )
        tv_distance = (
            sum(abs(a[cell] / len(real) - b[cell] / len(synthetic)) for cell in a + b)
            / 2
        )
        assert tv_distance <= 0.02
