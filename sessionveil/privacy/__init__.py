"""Differentially private (DP) aggregations expressed as DataFrame plans.

Two datasets are neighbors if they differ by all rows of one privacy unit. The privacy unit is a
single row unless a ``Unit`` specifies otherwise. Budgets add up under basic composition.
"""

from sessionveil.privacy.aggregation import (
    PrivateAggregation,
    dp_count,
    dp_mean,
    dp_sum,
)
from sessionveil.privacy.bounding import Unit, bound_contributions
from sessionveil.privacy.budget import DEFAULT_BUDGET, PURE_BUDGET, Budget
from sessionveil.privacy.noise import Noise
from sessionveil.privacy.selection import select_groups

__all__ = [
    "DEFAULT_BUDGET",
    "PURE_BUDGET",
    "Budget",
    "Noise",
    "PrivateAggregation",
    "Unit",
    "bound_contributions",
    "dp_count",
    "dp_mean",
    "dp_sum",
    "select_groups",
]
