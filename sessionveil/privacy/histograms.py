"""Private histograms over public domains, and post-processing that uses no extra budget."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    sequence,
    sort_array,
    when,
)

from sessionveil.functions.values import all_not_null, ceil_log2, clip
from sessionveil.privacy.aggregation import PrivateAggregation, dp_count
from sessionveil.privacy.budget import Budget
from sessionveil.privacy.noise import Noise
from sessionveil.sources.tables import build_public_grid, cross_join_domains

Domains = Mapping[str, Sequence]

_SINGLE_VALUES = 32
_BIN_GROWTH = 1.1


def compute_dense_counts(df: DataFrame, domains: Domains) -> DataFrame:
    """Return the exact row ``count`` for every cell of the domain, including empty cells."""
    grid_df = build_public_grid(df.sparkSession, **domains)
    return grid_df.join(df.groupBy(*domains).count(), list(domains), "left").fillna(
        0, ["count"]
    )


def add_integer_noise(
    counts_df: DataFrame, keys: Sequence[str], epsilon: float, noise: Noise
) -> DataFrame:
    """Add a non-negative integer ``dp_count`` to the output of ``compute_dense_counts``.

    Integer noise leaves nearly all empty cells at 0, which suits sparse tables.
    """
    noisy_count = col("count") + noise.geometric("cells", keys, 1 / epsilon)
    return counts_df.withColumn("dp_count", greatest(noisy_count, lit(0)))


def dp_unit_weighted_histogram(
    df: DataFrame,
    unit_col: str,
    domains: Domains,
    epsilon: float,
    noise: Noise | None = None,
) -> DataFrame:
    """Compute ``dp_weight`` per cell, splitting each unit's weight of 1 evenly across its rows.

    No rows are dropped by sampling, and the sensitivity is 1. All rows must lie inside the domain.
    """
    keys = list(domains)
    grid_df = build_public_grid(df.sparkSession, **domains)
    # The window runs after aggregation, so it sees at most one row per unit and cell.
    weight = col("count") / F.sum("count").over(Window.partitionBy(unit_col))
    weights_df = (
        df.groupBy(unit_col, *keys)
        .count()
        .withColumn("weight", weight)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("weight"))
    )
    num_cells = math.prod(map(len, domains.values()))
    exact_weight = coalesce("weight", lit(0.0))
    noisy_weight = (noise or Noise()).laplace(
        "weight", keys, exact_weight, 1, epsilon, num_cells
    )
    return grid_df.join(weights_df, keys, "left").select(
        *keys, noisy_weight.alias("dp_weight")
    )


def _add_cumulative_counts(
    histogram_df: DataFrame, key: str, order_col: str
) -> DataFrame:
    window = Window.partitionBy(key)
    return histogram_df.withColumns(
        {
            "_so_far": F.sum("dp_count").over(window.orderBy(order_col)),
            "_all": greatest(F.sum("dp_count").over(window), lit(0.0)),
        }
    )


def _quantile_bin(order_col: str, quantile: Column | float) -> Column:
    return F.min(when(col("_so_far") >= col("_all") * quantile, col(order_col)))


def dp_percentiles(
    df: DataFrame,
    key: str,
    groups: Sequence,
    value_col: str,
    bounds: tuple[float, float],
    percentiles: Sequence[int],
    epsilon: float,
    *,
    bins: int = 1_200,
    noise: Noise | None = None,
) -> DataFrame:
    """Compute ``dp_value`` for each public group and ``percentile``, at a resolution of one bin.

    All percentiles come from one noisy histogram, so they share the budget and are monotonic.
    """
    lower, upper = bounds
    bin_width = (upper - lower) / bins
    # Bins are right-inclusive, so the many values at the lower bound get their own bin.
    binned_df = df.select(
        key, ceil((clip(value_col, lower, upper) - lower) / bin_width).alias("_bin")
    )
    grid_df = build_public_grid(
        df.sparkSession, **{key: groups, "_bin": range(bins + 1)}
    )
    histogram_df = dp_count(
        binned_df,
        [key, "_bin"],
        budget=Budget(epsilon),
        public_groups=grid_df,
        noise=noise,
    )
    percentile_bin = coalesce(_quantile_bin("_bin", col("percentile") / 100), lit(bins))
    return (
        cross_join_domains(
            _add_cumulative_counts(histogram_df, key, "_bin"), percentile=percentiles
        )
        .groupBy(key, "percentile")
        .agg((percentile_bin * bin_width + lower).alias("dp_value"))
    )


def dp_count_percentiles(
    df: DataFrame,
    key: str,
    groups: Sequence,
    value_col: str,
    percentiles: Sequence[int],
    epsilon: float,
    noise: Noise | None = None,
) -> DataFrame:
    """Compute ``dp_value`` per public group and ``percentile`` for unbounded positive integers.

    Bins hold single values up to 32, then grow by 10%; each result is its bin's upper edge.
    Each percentile gets an equal share ``e`` of epsilon and selects its bin with the exponential
    mechanism on ranks, so every row counts even in a sparse tail. A prior favours lower bins, so
    that the many empty upper bins aren't selected on small datasets. If the true bin is the
    ``b``-th, the rank error exceeds ``2 / e * ln(2 * b^2 / p)`` with probability ``p``.
    """
    num_log_bins = math.ceil(math.log(2**63 / _SINGLE_VALUES, _BIN_GROWTH))
    log_bin = ceil(log(_BIN_GROWTH, col(value_col) / _SINGLE_VALUES))
    bin_index = when(col(value_col) <= _SINGLE_VALUES, col(value_col)).otherwise(
        _SINGLE_VALUES + log_bin
    )
    domains = {key: groups, "_bin": range(1, _SINGLE_VALUES + num_log_bins + 1)}
    counts_df = compute_dense_counts(df.select(key, bin_index.alias("_bin")), domains)

    window = Window.partitionBy(key)
    sorted_percentiles = sorted(percentiles)
    cumulative_df = counts_df.withColumns(
        {
            "_so_far": F.sum("count").over(window.orderBy("_bin")),
            "_all": F.sum("count").over(window),
        }
    )
    rank_offset = col("_so_far") - col("_all") * col("percentile") / 100
    rank_error = greatest(rank_offset - col("count"), -rank_offset, lit(0))
    # Sample from the exponential mechanism with the Gumbel-max trick.
    gumbel = -log(-log((noise or Noise()).uniform("bins", [*domains, "percentile"])))
    score = (
        gumbel - epsilon / len(sorted_percentiles) / 2 * rank_error - 2 * log("_bin")
    )
    log_bin_edge = floor(
        _SINGLE_VALUES * F.pow(lit(_BIN_GROWTH), col("_bin") - _SINGLE_VALUES)
    )
    upper_edge = when(col("_bin") > _SINGLE_VALUES, log_bin_edge).otherwise(col("_bin"))
    return (
        cross_join_domains(cumulative_df, percentile=sorted_percentiles)
        .groupBy(key, "percentile")
        .agg(max_by(upper_edge, score).alias("dp_value"))
        .groupBy(key)
        .agg(sort_array(collect_list("dp_value")).alias("dp_value"))
        .select(
            key,
            inline(arrays_zip(lit(sorted_percentiles).alias("percentile"), "dp_value")),
        )
    )


def dp_mean_with_auto_bound(
    df: DataFrame,
    key: str,
    groups: Sequence,
    value_col: str,
    *,
    bound_epsilon: float,
    mean_epsilon: float,
    coverage: float = 0.95,
    max_power: int = 40,
    noise: Noise | None = None,
) -> DataFrame:
    """Compute ``upper_bound`` and ``dp_mean`` per public group for integers of unknown range.

    The bound is the smallest power of two that covers ``coverage`` of a noisy histogram of
    magnitudes. The same histogram also holds each bin's exact sum, so the clipped mean needs no
    second pass over the rows.
    """
    noise = noise or Noise()
    magnitudes_df = (
        df.filter(all_not_null(key, value_col))
        .select(key, clip(value_col, 0, 2**max_power).alias("_amount"))
        .groupBy(key, ceil_log2("_amount").alias("_power"))
        .agg(
            count("*").alias("rows"),
            F.sum(col("_amount").cast("double")).alias("total"),
        )
    )
    grid_df = build_public_grid(
        df.sparkSession, **{key: groups, "_power": range(max_power + 1)}
    )
    histogram_df = PrivateAggregation(
        [key, "_power"], budget=Budget(bound_epsilon)
    ).release(
        grid_df.join(magnitudes_df, [key, "_power"], "left").fillna(
            0, ["rows", "total"]
        ),
        noise.child("bound"),
        public=True,
    )

    bound_exponent = coalesce(
        _quantile_bin("_power", coverage).over(Window.partitionBy(key)), lit(0)
    )
    upper_bound = col("upper_bound")
    # Normalise by the bound, so every row above it is clipped to 1.
    scaled_total = least(col("total") / upper_bound, col("rows"))
    totals_df = (
        _add_cumulative_counts(histogram_df, key, "_power")
        .withColumn("upper_bound", F.pow(2.0, bound_exponent).cast("bigint"))
        .groupBy(key, "upper_bound")
        .agg(F.sum("rows").alias("rows"), F.sum(scaled_total).alias("total"))
    )
    aggregation = PrivateAggregation(
        [key], ["mean"], value_col, (0, 1), budget=Budget(mean_epsilon)
    )
    return aggregation.release(totals_df, noise.child("mean"), public=True).select(
        key, "upper_bound", (col("dp_mean") * upper_bound).alias("dp_mean")
    )


def dp_synthetic_rows(
    df: DataFrame,
    domains: Domains,
    epsilon: float,
    noise: Noise | None = None,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Generate synthetic rows from a private histogram of the full joint domain."""
    keys = list(domains)
    histogram_df = add_integer_noise(
        compute_dense_counts(df, domains), keys, epsilon, noise or Noise()
    )
    # One cell can hold a third of all rows, so spread it across tasks in chunks to avoid skew.
    cell_count = col("dp_count")
    chunks_df = (
        histogram_df.filter(cell_count > 0)
        .withColumn(
            "_start", explode(sequence(lit(0), cell_count - 1, lit(chunk_rows)))
        )
        .select(
            *keys, least(cell_count - col("_start"), lit(chunk_rows)).alias("_size")
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copies = explode(array_repeat(lit(True), col("_size").cast("int")))
    return chunks_df.withColumn("_copy", copies).select(*keys)
