"""Exact and differentially private analyses for the Gold layer."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from sessionveil.functions.values import clip, sum_or_zero
from sessionveil.operators.comparison import with_error_metrics
from sessionveil.privacy.aggregation import PrivateAggregation
from sessionveil.privacy.budget import DEFAULT_BUDGET, Budget
from sessionveil.privacy.noise import Noise

# Session times are clipped to ten minutes, in milliseconds, before any private release.
TIME_BOUNDS = (0, 600_000)

TOTALS_SCHEMA = "analysis string, group_key string, rows bigint, total double, unclipped_total double"
RESULTS_SCHEMA = (
    "analysis string, group_key string, raw_value double, dp_value double,"
    " diff_absolute double, diff_percent double"
)


@dataclass(frozen=True)
class Analysis:
    """A count of Silver rows per ``key``, or the mean of ``value`` if it is set."""

    name: str
    key: str
    exact_field: str
    private_field: str
    value: str | None = None
    bounds: tuple[int, int] | None = None

    @property
    def metric(self) -> str:
        return "mean" if self.value else "count"

    def totals(self, silver_df: DataFrame) -> DataFrame:
        """Compute the exact sums used by both the raw and private results.

        The sums are additive across Silver batches. A group whose values are all null is kept
        with a row count of zero, because the exact results include it.
        """
        value = col(self.value).cast("double") if self.value else lit(0.0)
        clipped = clip(value, *self.bounds) if self.value else value
        return (
            silver_df.groupBy(col(self.key).alias("group_key"))
            .agg(
                count(value).alias("rows"),
                sum_or_zero(clipped).alias("total"),
                sum_or_zero(value).alias("unclipped_total"),
            )
            .select(lit(self.name).alias("analysis"), "*")
        )

    def release(
        self,
        totals: DataFrame,
        budget: Budget,
        noise: Noise,
        draw_keys: tuple[str, ...] = (),
    ) -> DataFrame:
        """Add ``raw_value`` and ``dp_value``, with noise sampled per group and ``draw_keys``."""
        row_count = col("rows")
        raw_value = (
            try_divide("unclipped_total", row_count)
            if self.value
            else row_count.cast("double")
        )
        analysis_df = totals.filter(col("analysis") == self.name).withColumn(
            "units", row_count
        )
        aggregation = PrivateAggregation(
            ["group_key", *draw_keys],
            [self.metric],
            self.value,
            self.bounds,
            budget=budget,
        )
        return aggregation.release(analysis_df, noise.child(self.name)).select(
            *totals.columns,
            raw_value.alias("raw_value"),
            col(f"dp_{self.metric}").alias("dp_value"),
        )


SESSIONS_BY_CONTINENT = Analysis(
    "sessions_by_continent", "continent", "raw_count", "dp_count"
)
AVG_TIME_BY_DEVICE = Analysis(
    "avg_time_by_device",
    "device",
    "raw_avg_time",
    "dp_avg_time",
    "total_time_on_page",
    TIME_BOUNDS,
)
ANALYSES = (SESSIONS_BY_CONTINENT, AVG_TIME_BY_DEVICE)


def compute_gold_totals(silver_df: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.union, (analysis.totals(silver_df) for analysis in ANALYSES)
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Merge the totals of several batches."""
    sum_exprs = (
        F.sum(name).alias(name) for name in ("rows", "total", "unclipped_total")
    )
    return totals.groupBy("analysis", "group_key").agg(*sum_exprs)


def compute_gold_results(
    totals: DataFrame, budget: Budget = DEFAULT_BUDGET, noise: Noise | None = None
) -> DataFrame:
    """Compute exact and private values and errors per group. Each analysis spends ``budget``."""
    noise = noise or Noise()
    released_df = reduce(
        DataFrame.union,
        (analysis.release(totals, budget, noise) for analysis in ANALYSES),
    )
    results_df = released_df.select("analysis", "group_key", "raw_value", "dp_value")
    return with_error_metrics(results_df, "raw_value", "dp_value")
