"""Contribution bounding, clipping and bound tuning for differentially private (DP) releases."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, inline

from sessionveil.functions.values import all_not_null, clip, sum_or_zero
from sessionveil.operators.silver import silver_from_events
from sessionveil.privacy import (
    DEFAULT_BUDGET,
    PrivateAggregation,
    Unit,
    bound_contributions,
)
from sessionveil.privacy.analyses import TIME_BOUNDS
from sessionveil.sources.tables import read_table


def dp_prepare_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the DP mean: one clipped value per session with a non-null time."""
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    mean_time = PrivateAggregation(
        ["device"], ["mean"], "total_time_on_page", TIME_BOUNDS
    )
    return mean_time.contributions(silver).toDF("device", "clipped_time")


def dp_bound_contributions(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample up to two devices per visitor and two sessions per visitor and device."""
    sessions = read_table(spark, data_dir, "raw_sessions").select(
        "arrival_seq", "visitor_id", "device.device_category"
    )
    privacy_unit = Unit("visitor_id", max_groups=2, max_rows=2)
    return bound_contributions(
        sessions, privacy_unit, ["device_category"], "arrival_seq", seed
    )


def dp_clip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the clipping bias in each device's mean session time, before noise is added."""
    lower, upper = TIME_BOUNDS
    time = col("total_time_on_page")
    clipped = clip(time, lower, upper)
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    return silver.groupBy("device").agg(
        count_if(time.isNull()).alias("dropped"),
        count(time).alias("contributions"),
        count_if(time < lower).alias("below"),
        count_if(time > upper).alias("above"),
        avg(time).alias("raw_avg_time"),
        sum_or_zero(clipped).alias("clipped_sum"),
        avg(clipped).alias("clipped_avg_time"),
    )


def _count_rows_per_visitor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    group_keys = ["visitor_id", "visit_date"]
    visits = read_table(spark, data_dir, "session_events").filter(
        all_not_null(*group_keys)
    )
    return visits.groupBy(*group_keys).agg(count("*").alias("rows"))


def dp_contribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the rows and days visitors contribute, to help choose bounds."""
    visitor_day_counts = _count_rows_per_visitor_day(spark, data_dir)
    per_visitor = visitor_day_counts.groupBy("visitor_id").agg(
        F.sum("rows").alias("rows_per_visitor"), count("*").alias("groups_per_visitor")
    )
    per_day = visitor_day_counts.groupBy("visit_date").agg(
        count("*").alias("visitors_per_group")
    )
    measure_dfs = (
        per_visitor.drop("visitor_id"),
        per_day.drop("visit_date"),
        visitor_day_counts.selectExpr("rows AS rows_per_visitor_group"),
    )
    unpivoted = reduce(
        DataFrame.union,
        (df.unpivot([], df.columns, "measure", "amount") for df in measure_dfs),
    )
    # Amounts that sum to n have at most sqrt(2n) distinct values, so window partitions stay small.
    window = Window.partitionBy("measure")
    cdf = F.sum("frequency").over(window.orderBy("amount")) / F.sum("frequency").over(
        window
    )
    return (
        unpivoted.groupBy("measure", "amount")
        .agg(count("*").alias("frequency"))
        .withColumn("cumulative_share", cdf)
    )


def dp_bounds_sweep(
    spark: SparkSession,
    data_dir: str,
    group_limits: Sequence[int] = (1, 2, 4, 8),
    row_limits: Sequence[int] = (1, 2, 5, 20),
    count_epsilon: float = DEFAULT_BUDGET.epsilon / 2,
) -> DataFrame:
    """Estimate the error of a visitor-level DP daily count for each pair of contribution bounds.

    Tight bounds drop rows, while loose bounds require more noise; ``rmse`` combines both errors.
    Each pair is a column in one aggregation, so the input is scanned once, without sampling.
    """
    bounds_by_column = {
        f"kept_{g}_{r}": (g, r) for g, r in product(group_limits, row_limits)
    }
    daily_counts = (
        _count_rows_per_visitor_day(spark, data_dir)
        .withColumn("days", count("*").over(Window.partitionBy("visitor_id")))
        .groupBy("visit_date")
        .agg(
            F.sum("rows").alias("rows"),
            *(
                expr(
                    f"sum(least(rows, {max_rows}) * least(1D, {max_groups} / days)) AS {name}"
                )
                for name, (max_groups, max_rows) in bounds_by_column.items()
            ),
        )
    )

    def build_metrics_sql(name: str, max_groups: int, max_rows: int) -> str:
        noise_std = math.sqrt(2) * max_groups * max_rows / count_epsilon
        return f"""struct(
            {max_groups} AS max_groups,
            {max_rows} AS max_rows,
            coalesce(sum({name}), 0D) AS expected_kept,
            sum({name}) / sum(rows) AS kept_share,
            {noise_std!r}D AS noise_std,
            sqrt(avg(pow(rows - {name}, 2)) + {noise_std**2!r}D) AS rmse)"""

    metrics = ", ".join(
        build_metrics_sql(name, *pair) for name, pair in bounds_by_column.items()
    )
    return daily_counts.agg(expr(f"array({metrics}) AS outcomes")).select(
        inline("outcomes")
    )
