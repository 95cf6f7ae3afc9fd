"""Differentially private clustering and classification.

Spark reduces the rows to a noisy histogram over a public grid. The model is then fitted to that
histogram, whose size is fixed by the grid, so iterations need no extra budget or passes over the
data. Cluster centroids are then refined on the exact points.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, rint

from sessionveil.privacy.aggregation import dp_count
from sessionveil.privacy.budget import Budget
from sessionveil.privacy.histograms import compute_dense_counts, add_integer_noise
from sessionveil.privacy.noise import Noise
from sessionveil.sources.tables import build_public_grid, create_small_table

# A centroid coordinate is updated only if the change exceeds this multiple of its noise scale.
_MOVE_THRESHOLD = 6
# Centroids of clusters below the first size are relocated next to a cluster above the second.
_EMPTY_CLUSTER_THRESHOLD = 40
_SPLIT_CLUSTER_THRESHOLD = 20_000


def _histogram_to_matrix(histogram_df: DataFrame) -> np.ndarray:
    """Collect a histogram into a NumPy matrix with lexicographically sorted rows."""
    table = histogram_df.toArrow()
    matrix = np.column_stack([column.to_numpy() for column in table.columns]).astype(
        float
    )
    return matrix[np.lexsort(matrix.T[::-1])]


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int, restarts: int = 12
) -> np.ndarray:
    """Return the best centroids from Lloyd's algorithm over several k-means++ initialisations."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def sample_point(sampling_weights: np.ndarray) -> np.ndarray:
        if not sampling_weights.sum():
            return rng.random(points.shape[1])
        return points[
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        ]

    def fit_once() -> np.ndarray:
        centroids = np.array([sample_point(weights)])
        while len(centroids) < k:
            centroids = np.vstack(
                [
                    centroids,
                    sample_point(weights * squared_distances(centroids).min(axis=1)),
                ]
            )
        for _ in range(100):
            member_weights = (
                squared_distances(centroids).argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            sizes = member_weights.sum(axis=1, keepdims=True)
            new_centroids = np.divide(
                member_weights @ points, sizes, out=centroids.copy(), where=sizes > 0
            )
            if np.allclose(new_centroids, centroids):
                break
            centroids = new_centroids
        return centroids

    candidates = [fit_once() for _ in range(restarts)]
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _nearest_centroid(axes: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the 1-based index of each row's nearest centroid. Ties go to the lowest index."""

    def build_distance_struct(cluster_no: int, centroid: Sequence[float]) -> Column:
        distance_sql = " + ".join(
            f"pow(`{axis}` - {coord!r}D, 2)" for axis, coord in zip(axes, centroid)
        )
        return expr(f"struct({distance_sql} AS distance, {cluster_no} AS cluster_no)")

    nearest = least(
        *(
            build_distance_struct(*pair)
            for pair in enumerate(centroids.tolist(), start=1)
        )
    )
    return nearest["cluster_no"].alias("cluster_no")


def _lloyd_step(
    points_df: DataFrame, centroids: np.ndarray, epsilon: float, noise: Noise
) -> tuple[np.ndarray, np.ndarray]:
    """Run one private Lloyd iteration and return the updated centroids and noisy cluster sizes.

    Sums are centred on the midpoint of the unit cube. Updates that noise could explain are skipped.
    """
    axes = points_df.columns
    agg_exprs = {
        "size": count("*"),
        **{f"sum_{axis}": F.sum(col(axis) - 0.5) for axis in axes},
    }
    totals_df = points_df.groupBy(_nearest_centroid(axes, centroids)).agg(
        *(agg_exprs[name].alias(name) for name in agg_exprs)
    )
    clusters_df = build_public_grid(
        points_df.sparkSession, cluster_no=range(1, len(centroids) + 1)
    )
    sensitivity = 1 + len(axes) / 2

    def add_noise(name: str) -> Column:
        value = coalesce(name, lit(0))
        noisy_value = noise.laplace(
            name, ["cluster_no"], value, sensitivity, epsilon, len(agg_exprs)
        )
        return noisy_value.alias(name)

    noisy_df = clusters_df.join(totals_df, "cluster_no", "left").select(
        "cluster_no", *map(add_noise, agg_exprs)
    )
    cluster_stats = _histogram_to_matrix(noisy_df)
    sizes = cluster_stats[:, 1:2]
    means = np.clip(cluster_stats[:, 2:] / np.maximum(sizes, 1) + 0.5, 0, 1)
    is_significant = (
        np.abs(means - centroids) * sizes > _MOVE_THRESHOLD * sensitivity / epsilon
    )
    return np.where(is_significant, means, centroids), sizes


def _relocate_empty_centroids(centroids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Move each near-empty cluster's centroid next to a large one, which the next iteration splits.

    This separates very large clusters that fall in the same grid cell.
    """
    centroids = centroids.copy()
    sizes = sizes.ravel().copy()
    for empty_idx in np.flatnonzero(
        (sizes < _EMPTY_CLUSTER_THRESHOLD) & (sizes.max() > _SPLIT_CLUSTER_THRESHOLD)
    ):
        largest_idx = sizes.argmax()
        centroids[empty_idx] = centroids[largest_idx] + np.where(
            centroids[largest_idx] < 0.5, 1e-6, -1e-6
        )
        sizes[largest_idx] /= 2
    return centroids


def dp_kmeans(
    points_df: DataFrame,
    resolution: Mapping[str, int],
    k: int,
    epsilon: float,
    noise: Noise | None = None,
    num_iterations: int = 3,
) -> DataFrame:
    """Compute ``k`` private centroids of points in the unit cube, with each cluster's ``dp_count``.

    ``resolution`` maps each coordinate column to its number of grid intervals. The grid is used
    only to initialise the centroids, for 60% of epsilon. Then ``num_iterations`` Lloyd iterations
    on the exact points share 25%, and the rest goes to the cluster sizes. ``cluster_no`` starts at
    1 and follows ascending coordinate order.
    """
    if k < 2:
        raise ValueError("clustering needs at least two centres")
    noise = noise or Noise()
    axes = list(resolution)
    points_df = points_df.select(*axes)
    binned_df = points_df.select(
        *(
            rint(col(axis) * intervals).cast("int").alias(axis)
            for axis, intervals in resolution.items()
        )
    )
    counts_df = compute_dense_counts(
        binned_df,
        {axis: range(intervals + 1) for axis, intervals in resolution.items()},
    )
    noisy_df = add_integer_noise(counts_df, axes, 0.6 * epsilon, noise.child("grid"))
    # A count of 1 in a sparse grid is more often noise than data.
    histogram = _histogram_to_matrix(
        noisy_df.filter("dp_count > 1").select(*axes, "dp_count")
    )
    grid_points = histogram[:, :-1] / list(resolution.values())
    centroids = weighted_kmeans(grid_points, histogram[:, -1], k, noise.seed("starts"))

    for iteration in range(1, num_iterations + 1):
        iteration_noise = noise.child(f"step {iteration}")
        centroids, sizes = _lloyd_step(
            points_df, centroids, 0.25 * epsilon / num_iterations, iteration_noise
        )
        if iteration < num_iterations:
            centroids = _relocate_empty_centroids(centroids, sizes)
    centroids = np.array(sorted(centroids.tolist()))

    centroids_df = create_small_table(
        points_df.sparkSession,
        "cluster_no int, " + ", ".join(f"`{axis}` double" for axis in axes),
        cluster_no=range(1, k + 1),
        **dict(zip(axes, centroids.T)),
    )
    return dp_count(
        points_df.select(_nearest_centroid(axes, centroids)),
        ["cluster_no"],
        budget=Budget(0.15 * epsilon),
        public_groups=centroids_df,
        noise=noise.child("sizes"),
    )


@dataclass(frozen=True)
class Feature:
    """A binned feature whose level is the number of public ``edges`` at or below its value.

    Null maps to level 0. The edges are fixed in advance, so binning consumes no budget.
    """

    name: str
    expression: str
    edges: Sequence[int] = (1,)

    def level(self) -> Column:
        when_clauses = " ".join(
            f"WHEN ({self.expression}) >= {edge} THEN {level}"
            for level, edge in reversed(list(enumerate(self.edges, start=1)))
        )
        return expr(f"CASE {when_clauses} ELSE 0 END").alias(self.name)


@dataclass(frozen=True)
class LogisticModel:
    features: Sequence[Feature]
    intercept: float
    slopes: Sequence[float]

    def probability(self) -> Column:
        """Return the predicted probability, computed from the binned feature columns."""
        terms = [
            f"{slope!r}D * `{f.name}`" for f, slope in zip(self.features, self.slopes)
        ]
        return expr(f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(terms)})))")


def _fit_logistic(
    features: Sequence[Feature],
    levels: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> LogisticModel:
    """Fit with Newton's method. A small L2 penalty keeps separable or empty data solvable."""
    feature_means = weights @ levels / max(weights.sum(), 1)
    design = np.column_stack([np.ones(len(levels)), levels - feature_means])
    ridge = np.diag([0.1] + [1.0] * len(features))
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        predicted = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = design.T @ (weights * (labels - predicted)) - ridge @ coefficients
        hessian = (design.T * (weights * predicted * (1 - predicted))) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    slopes = coefficients[1:]
    return LogisticModel(
        features, float(coefficients[0] - slopes @ feature_means), slopes.tolist()
    )


def fit_exact_and_private(
    training_df: DataFrame,
    features: Sequence[Feature],
    label_col: str,
    epsilon: float,
    noise: Noise | None = None,
) -> tuple[LogisticModel, LogisticModel]:
    """Fit one logistic regression on the exact contingency table and one on a noisy copy.

    ``training_df`` holds each feature's level and a boolean ``label_col``, with one row per
    privacy unit.
    """
    domains = {feature.name: range(len(feature.edges) + 1) for feature in features}
    domains[label_col] = (False, True)
    histogram_df = add_integer_noise(
        compute_dense_counts(training_df, domains),
        list(domains),
        epsilon,
        noise or Noise(),
    )
    histogram = _histogram_to_matrix(histogram_df.select(*domains, "count", "dp_count"))
    levels, labels, exact_counts, noisy_counts = histogram[:, :-3], *histogram[:, -3:].T
    return (
        _fit_logistic(features, levels, labels, exact_counts),
        _fit_logistic(features, levels, labels, noisy_counts),
    )
