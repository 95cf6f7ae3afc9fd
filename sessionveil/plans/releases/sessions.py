"""Releases with session-level differential privacy: each delivered row is one privacy unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from sessionveil.functions.dimensions import PUBLIC_DEVICES, public_device
from sessionveil.operators.silver import silver_from_events
from sessionveil.privacy import (
    DEFAULT_BUDGET,
    PURE_BUDGET,
    Budget,
    PrivateAggregation,
    dp_count,
    dp_mean,
    select_groups,
)
from sessionveil.privacy.analyses import TIME_BOUNDS
from sessionveil.privacy.histograms import dp_mean_with_auto_bound, dp_percentiles
from sessionveil.sources.tables import read_table

PAGEVIEW_BOUNDS = (0, 50)


def dp_sessions_by_continent(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """The private number of sessions per continent. Rare continents are withheld."""
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    return dp_count(silver, ["continent"], budget=budget)


def dp_avg_time_by_device(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return the DP mean session time per device, with times clipped to ten minutes."""
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    means = dp_mean(
        silver, ["device"], "total_time_on_page", TIME_BOUNDS, budget=budget
    )
    return means.withColumnRenamed("dp_mean", "dp_avg_time")


def dp_avg_pages_by_browser(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return the DP mean page views per browser, with page views clipped to 50."""
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    means = dp_mean(
        silver, ["browser"], "num_pageviews", PAGEVIEW_BOUNDS, budget=budget
    )
    return means.withColumnRenamed("dp_mean", "dp_avg_pages")


def dp_select_partitions(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return releasable (country, city) keys, using the full budget for DP partition selection."""
    locations = read_table(spark, data_dir, "session_events").select(
        "geo.country", "geo.city"
    )
    return select_groups(locations, ["country", "city"], budget)


def dp_time_stats_by_country(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return the DP count, sum, mean and population variance of clipped session time per country.

    All four metrics share one budget.
    """
    times = read_table(spark, data_dir, "session_events").select(
        "geo.country", "summary.total_time_on_page"
    )
    metrics = ["count", "sum", "mean", "variance"]
    aggregation = PrivateAggregation(
        ["country"], metrics, "total_time_on_page", TIME_BOUNDS, budget=budget
    )
    return aggregation.apply(times)


def dp_device_summary_with_margins(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = DEFAULT_BUDGET,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the DP count and mean of non-null session times per device, with margins of error.

    The margins quantify the noise without revealing the exact values. The count is already needed
    to compute the mean, so releasing it consumes no extra budget.
    """
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    aggregation = PrivateAggregation(
        ["device"], ["count", "mean"], "total_time_on_page", TIME_BOUNDS, budget=budget
    )
    return aggregation.with_margins(aggregation.apply(silver), confidence).selectExpr(
        "device", "dp_count", "count_margin", "dp_mean AS dp_avg_time", "mean_margin"
    )


def _read_device_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_events").select(
        public_device().alias("device"), col("summary.total_time_on_page").alias("time")
    )


def dp_time_quantiles_by_device(
    spark: SparkSession, data_dir: str, epsilon: float = PURE_BUDGET.epsilon
) -> DataFrame:
    """Return DP quartiles of clipped session time per device, which are robust to the long tail."""
    times = _read_device_times(spark, data_dir)
    quartiles = dp_percentiles(
        times, "device", PUBLIC_DEVICES, "time", TIME_BOUNDS, (25, 50, 75), epsilon
    )
    return quartiles.withColumnRenamed("dp_value", "dp_time")


def dp_avg_time_auto_bounds(
    spark: SparkSession, data_dir: str, epsilon: float = PURE_BUDGET.epsilon
) -> DataFrame:
    """Return each device's DP mean time, clipped to a DP bound covering 95% of its sessions.

    Estimating the bounds consumes 20% of epsilon.
    """
    means = dp_mean_with_auto_bound(
        _read_device_times(spark, data_dir),
        "device",
        PUBLIC_DEVICES,
        "time",
        bound_epsilon=0.2 * epsilon,
        mean_epsilon=0.8 * epsilon,
    )
    return means.withColumnRenamed("dp_mean", "dp_avg_time")


def dp_geo_hierarchy(
    spark: SparkSession, data_dir: str, budget: Budget = PURE_BUDGET
) -> DataFrame:
    """Return DP session counts for the public country list, rolled up to continent and world.

    Noise is added only at the country level, so each parent is the exact sum of its children.
    """
    sessions = read_table(spark, data_dir, "session_events").select("geo.country")
    public_countries = read_table(spark, data_dir, "geo_countries")
    country_counts = dp_count(
        sessions, ["country"], budget=budget, public_groups=public_countries
    )
    rounded_count = greatest(F.round("dp_count").cast("bigint"), lit(0))
    return (
        country_counts.rollup("continent", "country")
        .agg(F.sum(rounded_count).alias("dp_count"))
        .selectExpr(
            "nvl2(country, 'country', nvl2(continent, 'continent', 'world')) AS level",
            "coalesce(country, continent, 'world') AS place",
            "nvl2(country, continent, nvl2(continent, 'world', NULL)) AS parent",
            "dp_count",
        )
    )
