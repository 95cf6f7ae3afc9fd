"""Measure the actual and expected accuracy of differentially private (DP) releases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from sessionveil.functions.values import all_not_null, sum_or_zero
from sessionveil.operators.comparison import with_error_metrics
from sessionveil.operators.silver import silver_from_events
from sessionveil.privacy import DEFAULT_BUDGET, Budget, Noise, PrivateAggregation
from sessionveil.privacy.analyses import AVG_TIME_BY_DEVICE
from sessionveil.privacy.selection import GroupSelection
from sessionveil.sources.tables import read_table, cross_join_domains


def join_exact_with_dp(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return exact and DP session counts and errors per continent, including suppressed ones."""
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    return _compare_exact_and_dp_counts(silver, ["continent"], budget)


def _compare_exact_and_dp_counts(
    df: DataFrame, keys: Sequence[str], budget: Budget
) -> DataFrame:
    """Compare exact and DP counts from a single aggregation, avoiding a second scan and a join."""
    aggregation = PrivateAggregation(keys, budget=budget)
    results = aggregation.release(aggregation.totals(df), Noise())
    counts = results.select(*keys, col("rows").alias("raw_count"), "dp_count")
    return with_error_metrics(counts, "raw_count", "dp_count")


def dp_error_metrics(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return the error of the DP mean time per device, including clipping bias."""
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    results = AVG_TIME_BY_DEVICE.release(
        AVG_TIME_BY_DEVICE.totals(silver), budget, Noise()
    )
    means = results.select("group_key", "raw_value", "dp_value")
    renamed = means.toDF("device", "raw_avg_time", "dp_avg_time")
    return with_error_metrics(renamed, "raw_avg_time", "dp_avg_time")


def dp_sessions_by_country_day(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return exact and DP session counts per country and day.

    This produces many small groups, where suppression matters most.
    """
    silver = silver_from_events(
        read_table(spark, data_dir, "session_events"), ["visit_date"]
    )
    return _compare_exact_and_dp_counts(silver, ["country", "visit_date"], budget)


def dp_epsilon_sweep(
    spark: SparkSession,
    data_dir: str,
    epsilons: Sequence[float] = (0.1, 0.5, 1.0, 2.0, 5.0),
    delta: float = DEFAULT_BUDGET.delta,
) -> DataFrame:
    """Estimate how many country-days and sessions a DP count would suppress at each budget.

    Results are expected values, with half of epsilon allocated to group selection.
    ``certain_from`` is the minimum size at which a group is always released.
    """
    group_counts = (
        read_table(spark, data_dir, "session_events")
        .filter(all_not_null("geo.country", "visit_date"))
        .groupBy("geo.country", "visit_date")
        .agg(count("*").alias("rows"))
    )

    def build_metrics(epsilon: float) -> Column:
        selection = GroupSelection(Budget(epsilon / 2, delta))
        release_probability = selection.probability("rows")
        return struct(
            lit(float(epsilon)).alias("epsilon"),
            count("*").alias("num_groups"),
            sum_or_zero(release_probability).alias("expected_released"),
            sum_or_zero(col("rows") * (1 - release_probability)).alias(
                "expected_rows_withheld"
            ),
            lit(selection.certain_from).cast("bigint").alias("certain_from"),
        )

    metrics = array(*map(build_metrics, epsilons))
    return group_counts.agg(metrics.alias("outcomes")).select(inline("outcomes"))


def dp_mean_error_trials(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = DEFAULT_BUDGET,
    trials: int = 200,
) -> DataFrame:
    """Measure the noise in the DP mean time per country, excluding clipping bias.

    The rows are aggregated once, and only the release of the per-country totals is repeated.
    ``rmse`` is measured against the clipped mean, over the trials that released the country.
    """
    analysis = replace(AVG_TIME_BY_DEVICE, name="avg_time_by_country", key="country")
    columns = ["geo.country", "summary.total_time_on_page"]
    times = (
        read_table(spark, data_dir, "session_events")
        .filter(all_not_null(*columns))
        .select(*columns)
    )
    trial_totals = cross_join_domains(analysis.totals(times), trial=range(trials))
    return (
        analysis.release(trial_totals, budget, Noise(), draw_keys=("trial",))
        .selectExpr(
            "group_key AS country",
            "rows AS sessions",
            "raw_value AS raw_avg_time",
            "total / rows AS clipped_avg_time",
            "dp_value - total / rows AS error",
        )
        .groupBy("country", "sessions", "raw_avg_time", "clipped_avg_time")
        .agg(count("error").alias("released"), expr("sqrt(avg(error * error)) AS rmse"))
    )
