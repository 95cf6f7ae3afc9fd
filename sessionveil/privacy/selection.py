"""Differentially private partition selection: choose which group keys can be released."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from sessionveil.functions.values import all_not_null
from sessionveil.privacy.budget import DEFAULT_BUDGET, Budget
from sessionveil.privacy.noise import Noise


class GroupSelection:
    """Selects groups using the optimal release probability for a group of n privacy units.

    Defined by p(0) = 0 and p(n + 1) = min(e^eps p(n) + delta, 1 - e^-eps (1 - p(n) - delta), 1)
    (Desfontaines, Voss, Gipson and Mandayam, PoPETs 2022). The first term is the minimum up to a
    crossover point and the second after it, so both segments are geometric series.
    """

    def __init__(self, budget: Budget, max_groups: int = 1):
        if not budget.delta:
            raise ValueError(
                "choosing groups privately needs delta > 0; or pass public groups"
            )
        group_budget = budget.part(1 / max_groups)
        # Cap epsilon to avoid overflow. The effect on the probabilities is negligible.
        self._epsilon = min(group_budget.epsilon, 100.0)
        growth = math.expm1(self._epsilon)
        self._base = group_budget.delta / growth
        log_ratio = math.log(
            (growth + 2 * group_budget.delta) / ((growth + 2) * group_budget.delta)
        )
        self._turn = 1 + math.floor(log_ratio / self._epsilon)
        self._left = (
            1 - self._base * math.expm1(self._turn * self._epsilon) + self._base
        )
        tail_length = math.ceil(math.log(self._left / self._base) / self._epsilon)
        self.certain_from = self._turn + tail_length

    def probability(self, count_col: str) -> Column:
        """Return the release probability for the privacy unit count in ``count_col``."""
        epsilon, base, tail_scale = (
            f"{x!r}D" for x in (self._epsilon, self._base, self._left)
        )
        return expr(f"""CASE
                WHEN `{count_col}` >= {self.certain_from} THEN 1D
                WHEN `{count_col}` <= {self._turn} THEN {base} * expm1({epsilon} * `{count_col}`)
                ELSE 1 + {base} - {tail_scale} * exp({epsilon} * ({self._turn} - `{count_col}`))
            END""")

    def keeps(self, count_col: str, keys: Sequence[str], noise: Noise) -> Column:
        return noise.uniform("selection", keys) <= self.probability(count_col)


def select_groups(
    df: DataFrame,
    keys: Sequence[str],
    budget: Budget = DEFAULT_BUDGET,
    noise: Noise | None = None,
) -> DataFrame:
    """Return the non-null keys selected for release, treating each row as one privacy unit."""
    counts_df = (
        df.filter(all_not_null(*keys)).groupBy(*keys).agg(count("*").alias("units"))
    )
    return counts_df.filter(
        GroupSelection(budget).keeps("units", keys, noise or Noise())
    ).select(*keys)
