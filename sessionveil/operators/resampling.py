"""Oversample sessions that have a city, and correct the sampling bias by reweighting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, shiftrightunsigned, when, xxhash64

from sessionveil.functions.dimensions import is_valid_city
from sessionveil.operators.ordered import OrderedGroups

# The share of draws that come from sessions with a city.
CITY_SHARE = 0.8


class EmptyStratumError(ValueError):
    """Raised when a stratum is empty. Sampling needs sessions both with and without a city."""


@dataclass(frozen=True)
class StrataCounts:
    with_city: int
    without_city: int

    @property
    def total(self) -> int:
        return self.with_city + self.without_city


def count_strata(sessions: DataFrame) -> StrataCounts:
    """Count the sessions in both strata. Raises ``EmptyStratumError`` if either is empty."""
    has_city = is_valid_city()
    strata = StrataCounts(
        *sessions.agg(count_if(has_city), count_if(~has_city)).first()
    )
    if not (strata.with_city and strata.without_city):
        raise EmptyStratumError(f"cannot draw from {strata}")
    return strata


def draw_by_city(
    sessions: DataFrame,
    row_id: str,
    strata: StrataCounts,
    *,
    draws: int | None = None,
    city_share: float = CITY_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Sample sessions with replacement: choose a stratum, then sample uniformly within it.

    Returns one row per draw, numbered from 1 in ``draw_no``; ``draws`` defaults to the session
    count. Sessions are indexed within their stratum by the unique ``row_id``, and each draw number
    is hashed to an index. The sample is therefore deterministic for a given seed, regardless of
    partitioning or task retries.
    """
    flagged = sessions.withColumn("_has_city", is_valid_city())
    groups = OrderedGroups.fit(flagged, ["_has_city"], [row_id], total=strata.total)
    indexed = groups.row_number(flagged, "_index")

    def random_bits(salt: str) -> Column:
        return shiftrightunsigned(xxhash64(lit(f"{salt} {seed}"), "id"), 1)

    has_city = random_bits("stratum") / 2.0**63 < city_share
    stratum_size = when(has_city, strata.with_city).otherwise(strata.without_city)
    samples = sessions.sparkSession.range(
        1, (strata.total if draws is None else draws) + 1
    ).select(
        col("id").alias("draw_no"),
        has_city.alias("_has_city"),
        (random_bits("session") % stratum_size + 1).alias("_index"),
    )
    return samples.join(indexed, ["_has_city", "_index"]).drop("_has_city", "_index")


def rake(
    cells: Sequence[Sequence],
    cell_counts: Sequence[int],
    targets: Sequence[dict],
    iterations: int,
) -> np.ndarray:
    """Compute one weight per cell of a small contingency table by iterative proportional fitting.

    ``cells`` holds each cell's category in every dimension, and ``targets`` holds the target
    marginal totals for each dimension. Categories with a weighted total of zero are skipped.
    """
    cell_counts = np.asarray(cell_counts, dtype=float)
    weights = np.ones(len(cells))
    for _ in range(iterations):
        for dimension, target_totals in enumerate(targets):
            for category in {cell[dimension] for cell in cells}:
                mask = np.array([cell[dimension] == category for cell in cells])
                weighted_total = cell_counts[mask] @ weights[mask]
                if weighted_total:
                    weights[mask] *= target_totals.get(category, 0.0) / weighted_total
    return weights
