"""Releases with visitor-level differential privacy, protecting each visitor's full history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    date_add,
    desc,
    first,
    greatest,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from sessionveil.functions import hits
from sessionveil.functions.clock import CALENDAR_START, CALENDAR_WEEKS
from sessionveil.functions.dimensions import PUBLIC_DEVICES, public_device
from sessionveil.functions.values import all_not_null, clip
from sessionveil.operators.retention import cohort_activity
from sessionveil.operators.silver import silver_from_events
from sessionveil.privacy import (
    DEFAULT_BUDGET,
    PURE_BUDGET,
    Budget,
    Noise,
    Unit,
    dp_count,
    dp_mean,
)
from sessionveil.privacy.analyses import TIME_BOUNDS
from sessionveil.privacy.bounding import sample_value_per_key
from sessionveil.privacy.histograms import (
    dp_count_percentiles,
    dp_unit_weighted_histogram,
)
from sessionveil.sources.tables import build_public_grid, read_table, create_small_table


def dp_visitor_sessions_by_continent(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return the DP session count per continent.

    Each visitor contributes to at most 2 continents, with up to 5 sessions in each.
    """
    silver = silver_from_events(
        read_table(spark, data_dir, "session_events"), ["visitor_id"]
    )
    visitor_unit = Unit("visitor_id", max_groups=2, max_rows=5)
    return dp_count(silver, ["continent"], budget=budget, unit=visitor_unit)


def dp_visitor_avg_time_by_device(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return the DP mean of clipped session time per device.

    Each visitor contributes one randomly sampled session from one device.
    """
    noise, time_col = Noise(), "total_time_on_page"
    silver = silver_from_events(
        read_table(spark, data_dir, "session_events"), ["visitor_id"]
    )
    timed_sessions = silver.filter(all_not_null("visitor_id", time_col))
    sampled = sample_value_per_key(
        timed_sessions, ["visitor_id", "device"], time_col, noise.seed("session")
    )
    means = dp_mean(
        sampled,
        ["device"],
        time_col,
        TIME_BOUNDS,
        budget=budget,
        unit=Unit("visitor_id"),
        noise=noise,
    )
    return means.withColumnRenamed("dp_mean", "dp_avg_time")


def dp_visitors_by_public_country(
    spark: SparkSession, data_dir: str, budget: Budget = PURE_BUDGET
) -> DataFrame:
    """Return the DP distinct visitor count per country, capping each visitor at 3 countries.

    The country list is public, so no country is suppressed and zero counts also receive noise.
    """
    visitors = dp_count(
        read_table(spark, data_dir, "session_events").select(
            "visitor_id", "geo.country"
        ),
        ["country"],
        budget=budget,
        unit=Unit("visitor_id", max_groups=3),
        public_groups=read_table(spark, data_dir, "geo_countries"),
    )
    return visitors.withColumnRenamed("dp_count", "dp_visitors")


def dp_pageview_histogram(
    spark: SparkSession,
    data_dir: str,
    epsilon: float = PURE_BUDGET.epsilon,
    max_pageviews: int = 20,
) -> DataFrame:
    """Return a DP histogram of page views per device, weighting all visitors equally."""
    events = read_table(spark, data_dir, "session_events")
    sessions = events.filter(
        all_not_null("visitor_id", "summary.num_pageviews")
    ).select(
        "visitor_id",
        public_device().alias("device"),
        clip("summary.num_pageviews", 0, max_pageviews).cast("int").alias("pageviews"),
    )
    domains = {"device": PUBLIC_DEVICES, "pageviews": range(max_pageviews + 1)}
    histogram = dp_unit_weighted_histogram(sessions, "visitor_id", domains, epsilon)
    return histogram.withColumnRenamed("dp_weight", "dp_visitors")


def dp_contribution_limits(
    spark: SparkSession, data_dir: str, epsilon: float = 1.0
) -> DataFrame:
    """Estimate contribution bounds on active days and sessions per day that cover most visitors.

    Bounds derived from exact histograms leak information through every release that uses them, so
    these are estimated with DP. ``dp_limit`` covers the given ``percentile`` of visitors, however
    large that bound is.
    """
    group_keys = ["visitor_id", "visit_date"]
    measures = ("max_groups", "max_rows")
    contributions = (
        read_table(spark, data_dir, "session_events")
        .filter(all_not_null(*group_keys))
        .groupBy(*group_keys)
        .count()
        .groupBy("visitor_id")
        .agg(count("*").alias("max_groups"), F.max("count").alias("max_rows"))
        .unpivot([], list(measures), "parameter", "amount")
    )
    # Each visitor contributes one row to each measure's histogram, so split epsilon between them.
    measure_epsilon = epsilon / len(measures)
    limits = dp_count_percentiles(
        contributions, "parameter", measures, "amount", (80, 90, 95), measure_epsilon
    )
    return limits.withColumnRenamed("dp_value", "dp_limit")


def dp_purchase_funnel(
    spark: SparkSession, data_dir: str, budget: Budget = PURE_BUDGET
) -> DataFrame:
    """Return the DP count of visitors who reached each purchase funnel stage or a later one.

    Each visitor is counted once, at their furthest stage. A reverse cumulative sum of those counts
    gives a non-increasing funnel with the noise of a single histogram.
    """
    steps = dict(enumerate(hits.FUNNEL, start=1))
    reached = (
        when(array_contains("actions", name), stage) for stage, name in steps.items()
    )
    furthest_stages = (
        read_table(spark, data_dir, "raw_sessions")
        .filter("visitor_id IS NOT NULL")
        .select("visitor_id", hits.products().product_action.alias("actions"))
        .groupBy("visitor_id")
        .agg(F.max(greatest(*reached)).alias("stage"))
    )
    stages = create_small_table(
        spark, "stage int, action string", stage=list(steps), action=hits.FUNNEL
    )
    clipped_count = greatest("dp_count", lit(0.0))
    previous_stage_visitors = lag("dp_visitors").over(Window.orderBy("stage"))
    return (
        dp_count(furthest_stages, ["stage"], budget=budget, public_groups=stages)
        .withColumn(
            "dp_visitors", F.sum(clipped_count).over(Window.orderBy(desc("stage")))
        )
        .select(
            "stage",
            "action",
            "dp_visitors",
            try_divide("dp_visitors", previous_stage_visitors).alias("dp_rate"),
        )
    )


def dp_weekly_retention(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = PURE_BUDGET,
    first_monday: date = CALENDAR_START,
    weeks: int = CALENDAR_WEEKS,
) -> DataFrame:
    """Return DP weekly retention counts over a public date range, clipped to [0, cohort size].

    A visitor contributes to at most one cell per week, so contribution bounding drops no activity.
    """
    week_starts = [first_monday + timedelta(weeks=week) for week in range(weeks)]
    activity = cohort_activity(
        read_table(spark, data_dir, "session_events"), (week_starts[0], week_starts[-1])
    )
    cohort_grid = build_public_grid(
        spark, cohort_week=week_starts, weeks_later=range(weeks)
    ).filter(date_add("cohort_week", col("weeks_later") * 7) <= week_starts[-1])
    counts = dp_count(
        activity,
        ["cohort_week", "weeks_later"],
        budget=budget,
        unit=Unit("visitor_id", max_groups=weeks),
        public_groups=cohort_grid,
    )
    cohort_size = first("dp_count").over(
        Window.partitionBy("cohort_week").orderBy("weeks_later")
    )
    visitors = greatest(least("dp_count", cohort_size), lit(0.0))
    return counts.select("cohort_week", "weeks_later", visitors.alias("dp_visitors"))
