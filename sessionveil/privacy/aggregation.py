"""Differentially private counts, sums, means and variances per group."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnan, least, lit, when

from sessionveil.functions.values import all_not_null, clip
from sessionveil.privacy.bounding import Unit, limit_groups_per_unit
from sessionveil.privacy.budget import DEFAULT_BUDGET, Budget
from sessionveil.privacy.noise import Noise
from sessionveil.privacy.selection import GroupSelection

# The noisy totals that each metric is computed from.
_TOTALS_BY_METRIC = {
    "count": ("rows",),
    "sum": ("total",),
    "mean": ("rows", "total"),
    "variance": ("rows", "total", "squares"),
}
_WORKING_COLUMNS = {"units", "rows", "total", "squares", "released"}


@dataclass(frozen=True)
class PrivateAggregation:
    """A differentially private aggregation grouped by ``keys``, with contribution bounds.

    ``totals`` reduces the rows to exact, bounded sums with ordinary partial aggregation, and
    ``release`` adds noise to that small table; ``apply`` does both. Epsilon is split evenly across
    group selection and the noisy totals, and group selection gets all of delta. Each metric is
    returned as a double column named ``dp_<metric>``.
    """

    keys: Sequence[str]
    metrics: Sequence[str] = ("count",)
    value: str | None = None
    bounds: tuple[float, float] | None = None
    unit: Unit | None = None
    budget: Budget = DEFAULT_BUDGET

    def __post_init__(self):
        if (
            not self.keys
            or not self.metrics
            or not set(self.metrics) <= set(_TOTALS_BY_METRIC)
        ):
            raise ValueError(
                f"give at least one key, and metrics among {list(_TOTALS_BY_METRIC)}"
            )
        if self.value is None and self._drawn != ["rows"]:
            raise ValueError(f"{self.metrics} need a value column")
        if self.value and not (self.bounds and self.bounds[0] < self.bounds[1]):
            raise ValueError("a value needs bounds with lower < upper")
        if conflicts := {*self.keys, self.unit and self.unit.column} & _WORKING_COLUMNS:
            raise ValueError(
                f"rename {sorted(conflicts)}: the aggregation adds such columns itself"
            )

    @property
    def _drawn(self) -> list[str]:
        return sorted(
            {total for metric in self.metrics for total in _TOTALS_BY_METRIC[metric]}
        )

    def contributions(self, df: DataFrame) -> DataFrame:
        """Select the unit, keys and clipped value, dropping rows with nulls or a NaN value."""
        key_cols = [self.unit.column, *self.keys] if self.unit else self.keys
        if not self.value:
            return df.filter(all_not_null(*key_cols)).select(*key_cols)
        valid_df = df.filter(all_not_null(*key_cols, self.value) & ~isnan(self.value))
        return valid_df.select(
            *key_cols, clip(self.value, *self.bounds).alias(self.value)
        )

    def totals(self, df: DataFrame, seed: int = 0) -> DataFrame:
        """Compute exact ``units`` and ``rows`` per group, and ``total`` and ``squares`` of values.

        Squares are centred on the midpoint of the bounds. If a unit exceeds its row limit in a
        group, its rows are down-weighted to that limit. This gives the expected result of
        sampling them, without the sampling variance.
        """
        sum_exprs = {}
        if self.value:
            value = col(self.value).cast("double")
            offset = value - sum(self.bounds) / 2
            sum_exprs = {"total": F.sum(value), "squares": F.sum(offset * offset)}
        count = F.count("*")
        contributions_df = self.contributions(df)
        if not self.unit:
            return contributions_df.groupBy(*self.keys).agg(
                count.alias("units"), count.alias("rows"), *_named(sum_exprs)
            )

        capped_count = least(count, lit(self.unit.max_rows))
        per_unit_df = contributions_df.groupBy(self.unit.column, *self.keys).agg(
            capped_count.alias("rows"),
            *_named(
                {
                    name: total * capped_count / count
                    for name, total in sum_exprs.items()
                }
            ),
        )
        return (
            limit_groups_per_unit(per_unit_df, self.unit, self.keys, seed)
            .groupBy(*self.keys)
            .agg(
                count.alias("units"),
                *_named({name: F.sum(name) for name in ("rows", *sum_exprs)}),
            )
        )

    def release(
        self, totals_df: DataFrame, noise: Noise, *, public: bool = False
    ) -> DataFrame:
        """Add the ``released`` flag and the metrics, which are null for suppressed groups.

        The result still contains the exact columns; drop them before publishing. With ``public``,
        ``totals_df`` must have a row for every group in a data-independent list.
        """
        max_groups, rows_per_unit, epsilon = self._calibration(public)

        def add_noise(name: str, exact: Column, row_sensitivity: float) -> Column:
            return noise.laplace(
                name,
                self.keys,
                exact,
                rows_per_unit * row_sensitivity,
                epsilon,
                max_groups,
            )

        noisy_cols = {
            f"_noisy_{name}": add_noise(name, *self._centred(name))
            for name in self._drawn
        }
        release_condition = lit(True)
        if not public:
            selection = GroupSelection(Budget(epsilon, self.budget.delta), max_groups)
            release_condition = selection.keeps("units", self.keys, noise)
        is_released = col("released")
        return (
            totals_df.withColumns({"released": release_condition, **noisy_cols})
            .withColumns(
                {
                    f"dp_{name}": when(is_released, self._metric(name))
                    for name in self.metrics
                }
            )
            .drop(*noisy_cols)
        )

    def apply(
        self,
        df: DataFrame,
        public_groups: DataFrame | None = None,
        noise: Noise | None = None,
    ) -> DataFrame:
        """Run the aggregation and return only the keys and metrics of the released groups.

        If ``public_groups`` is given, exactly those groups are released, including empty ones, and
        the whole budget goes to the metrics.
        """
        noise = noise or Noise()
        keys = list(self.keys)
        metric_cols = [f"dp_{name}" for name in self.metrics]
        if public_groups is None:
            totals_df = self.totals(df, noise.seed("bounding"))
            return (
                self.release(totals_df, noise)
                .filter("released")
                .select(*keys, *metric_cols)
            )

        if self.unit:
            # Non-public groups must not count towards a unit's contribution limit.
            df = df.join(public_groups, keys, "left_semi")
        totals_df = self.totals(df, noise.seed("bounding"))
        dense_df = public_groups.join(totals_df, keys, "left").fillna(
            0, totals_df.columns[len(keys) :]
        )
        return self.release(dense_df, noise, public=True).select(
            *public_groups.columns, *metric_cols
        )

    def with_margins(
        self, released_df: DataFrame, confidence: float = 0.95, *, public: bool = False
    ) -> DataFrame:
        """Add ``count_margin``, and ``mean_margin`` if there is a mean, to released counts.

        The margins bound the noise at the given confidence level. They use only released values,
        so they consume no budget. They exclude bias from contribution bounding and clipping.
        """
        _, rows_per_unit, epsilon = self._calibration(public)
        scale = rows_per_unit / epsilon
        margins = {"count_margin": lit(scale * -math.log(1 - confidence))}
        if "mean" in self.metrics:
            # The mean has two error terms: the sum's noise, and the count's noise times the mean's
            # distance from the midpoint (at most the radius). Each gets half the failure
            # probability.
            width = self.bounds[1] - self.bounds[0]
            error_bound = width * scale * -math.log((1 - confidence) / 2)
            margins["mean_margin"] = error_bound / greatest("dp_count", lit(1))
        return released_df.withColumns(margins)

    def _calibration(self, public: bool) -> tuple[int, int, float]:
        """Return the maximum groups and rows per unit, and the epsilon per mechanism."""
        max_groups, max_rows = (
            (self.unit.max_groups, self.unit.max_rows) if self.unit else (1, 1)
        )
        return (
            max_groups,
            max_groups * max_rows,
            self.budget.epsilon / (len(self._drawn) + (not public)),
        )

    def _centred(self, name: str) -> tuple[Column, float]:
        """Return a total centred to minimise its per-row sensitivity, and that sensitivity."""
        row_count = col("rows")
        if name == "rows":
            return row_count, 1
        lower, upper = self.bounds
        radius = (upper - lower) / 2
        if name == "squares":
            return col("squares") - row_count * (radius**2 / 2), radius**2 / 2
        if "rows" in self._drawn:
            return col("total") - row_count * (lower + radius), radius
        return col("total"), max(abs(lower), abs(upper))

    def _metric(self, name: str) -> Column:
        noisy_count = col("_noisy_rows")
        noisy_total = col("_noisy_total")
        if name == "count":
            return noisy_count
        lower, upper = self.bounds
        midpoint = (lower + upper) / 2
        radius = (upper - lower) / 2
        if name == "sum":
            return (
                noisy_total + noisy_count * midpoint
                if "rows" in self._drawn
                else noisy_total
            )
        divisor = greatest(noisy_count, lit(1.0))
        offset = clip(noisy_total / divisor, -radius, radius)
        if name == "mean":
            return offset + midpoint
        mean_square = col("_noisy_squares") / divisor + radius**2 / 2
        return clip(mean_square - offset * offset, 0.0, radius**2)


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def dp_count(
    df: DataFrame,
    keys: Sequence[str],
    *,
    budget: Budget = DEFAULT_BUDGET,
    unit: Unit | None = None,
    public_groups: DataFrame | None = None,
    noise: Noise | None = None,
) -> DataFrame:
    """Return the private row count per group as ``dp_count``, without rounding or clamping."""
    return PrivateAggregation(keys, unit=unit, budget=budget).apply(
        df, public_groups, noise
    )


def dp_sum(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bounds: tuple[float, float],
    *,
    budget: Budget = DEFAULT_BUDGET,
    unit: Unit | None = None,
    public_groups: DataFrame | None = None,
    noise: Noise | None = None,
) -> DataFrame:
    """Clip ``value_col`` to ``bounds`` and return its private sum per group as ``dp_sum``."""
    aggregation = PrivateAggregation(keys, ["sum"], value_col, bounds, unit, budget)
    return aggregation.apply(df, public_groups, noise)


def dp_mean(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bounds: tuple[float, float],
    *,
    budget: Budget = DEFAULT_BUDGET,
    unit: Unit | None = None,
    public_groups: DataFrame | None = None,
    noise: Noise | None = None,
) -> DataFrame:
    """Clip ``value_col`` to ``bounds`` and return its private mean per group as ``dp_mean``."""
    aggregation = PrivateAggregation(keys, ["mean"], value_col, bounds, unit, budget)
    return aggregation.apply(df, public_groups, noise)
