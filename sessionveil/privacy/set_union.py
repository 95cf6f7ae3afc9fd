"""Differentially private set union: release as many items as possible without a public domain."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, greatest, lit, when

from sessionveil.functions.values import all_not_null
from sessionveil.operators.skew import skew_aware_join
from sessionveil.privacy.budget import DEFAULT_BUDGET, Budget
from sessionveil.privacy.noise import (
    Noise,
    calibrate_gaussian_sigma,
    normal_tail_inverse,
)
from sessionveil.storage import checkpoint


def release_threshold(sigma: float, delta: float, max_items: int = 2**63) -> float:
    """Return the noisy weight that an item must exceed to be released.

    The probability that any of the items unique to one privacy unit exceeds it is below delta.
    The worst case is the smallest or largest set. The default ``max_items`` exceeds any count.
    """
    return max(
        1 / math.sqrt(num_items) + sigma * normal_tail_inverse(delta / num_items)
        for num_items in (1, max_items)
    )


def release_probability(weight: Column, budget: Budget) -> Column:
    """Return the probability that ``weight`` plus truncated Laplace noise exceeds the noise bound.

    Up to p = 1/2 it is p(w) = delta (e^(eps w) - 1) / (e^eps - 1), and it is symmetric beyond that.
    Adding a weight a <= 1 gives p(w + a) <= e^(eps a) p(w) + p(a), and p(a) <= delta a because p
    is convex there; the same holds for 1 - p. A total weight of 1 therefore costs (eps, delta),
    regardless of how many items it is split across.
    """
    if not budget.delta:
        raise ValueError("choosing items privately needs delta > 0")
    epsilon = min(budget.epsilon, 100.0)
    base = budget.delta / math.expm1(epsilon)
    midpoint = math.log1p(0.5 / base) / epsilon
    tail = base * expm1(
        epsilon * greatest(midpoint - F.abs(weight - midpoint), lit(0.0))
    )
    return when(weight <= midpoint, tail).otherwise(1 - tail)


def dp_set_union(
    df: DataFrame,
    unit_col: str,
    item_col: str,
    budget: Budget = DEFAULT_BUDGET,
    *,
    first_share: float = 0.3,
    noise: Noise | None = None,
) -> DataFrame:
    """Select the items contributed by enough privacy units, with no limit on items per unit.

    In the first pass, a unit with t items weights each by 1 / sqrt(t), and the sums are thresholded
    after adding Gaussian noise (Gopi et al., ICML 2020). This selects popular items and those that
    only occur in large sets. In the second pass, units weight their remaining items by 1 / t
    (Swanberg, Desfontaines and Haney, PoPETs 2023), and rare items are sampled using
    ``release_probability``.
    """
    noise = noise or Noise()
    unit_items_df = checkpoint(
        df.filter(all_not_null(unit_col, item_col))
        .select(unit_col, item_col)
        .distinct()
    )

    def sum_item_weights(candidates_df: DataFrame, power: float) -> DataFrame:
        counts_df = candidates_df.groupBy(unit_col).agg(count("*").alias("_items"))
        weight = F.sum(F.pow("_items", -power)).alias("_weight")
        joined_df = skew_aware_join(
            candidates_df, counts_df, unit_col, size="_items", spread_by=item_col
        )
        return joined_df.groupBy(item_col).agg(weight)

    # Split the first pass's delta evenly between the noise and the threshold for single-unit items.
    first_budget = budget.part(first_share)
    half_delta = first_budget.delta / 2
    sigma = calibrate_gaussian_sigma(
        Budget(first_budget.epsilon + math.log1p(-half_delta), half_delta)
    )
    noisy_weight = col("_weight") + noise.gaussian("popular", [item_col]) * sigma
    popular_df = sum_item_weights(unit_items_df, 0.5).filter(
        noisy_weight > release_threshold(sigma, half_delta)
    )
    popular_df = checkpoint(popular_df.select(item_col))

    probability = release_probability(col("_weight"), budget.part(1 - first_share))
    remaining_df = sum_item_weights(
        unit_items_df.join(popular_df, item_col, "left_anti"), 1.0
    )
    return popular_df.union(
        remaining_df.filter(noise.uniform("rare", [item_col]) <= probability).select(
            item_col
        )
    )
