"""Exact baselines for the Gold metrics, computed from Silver records."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from sessionveil.operators.silver import silver_from_events
from sessionveil.sources.tables import read_table

CUBE_DIMENSIONS = ("continent", "device", "browser")
_GROUPING_SETS = [
    subset
    for size in range(len(CUBE_DIMENSIONS) + 1)
    for subset in combinations(CUBE_DIMENSIONS, size)
]


def sessions_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of sessions per continent."""
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    return silver.groupBy("continent").agg(count("*").alias("raw_count"))


def avg_time_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unclipped mean session time per device, ignoring nulls but including zeros."""
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    return silver.groupBy("device").agg(avg("total_time_on_page").alias("raw_avg_time"))


def avg_pages_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and unclipped mean page views per browser."""
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    return silver.groupBy("browser").agg(
        count("*").alias("sessions"), avg("num_pageviews").alias("raw_avg_pages")
    )


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all baselines and distinct visitors over a cube of continent, device and browser.

    ``grouped_by`` identifies the grouping set, and rolled-up dimensions are set to '(all)'.

    The cube expands each row into eight, so the input is pre-aggregated. Each visitor's dimension
    combinations are sorted, and the visitor is counted at the first row of each run in a cell.
    Two separate runs in one cell require at least three combinations, so only visitors with that
    many keep their ID (in ``roaming``) for a distinct count. Counts for the rest are summed.
    """
    silver = silver_from_events(
        read_table(spark, data_dir, "session_events"), ["visitor_id"]
    )
    # Rows with a null visitor_id need not share a partition, so salt them to avoid skew.
    salt = when(col("visitor_id").isNull(), F.hash(*CUBE_DIMENSIONS))
    visitor_window = Window.partitionBy("visitor_id", "salt").orderBy(*CUBE_DIMENSIONS)
    full_window = visitor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marker_cols = {
        f"new_{name}": ~lag(name).over(visitor_window).eqNullSafe(col(name))
        for name in ("visitor_id", *CUBE_DIMENSIONS)
    }
    marker_cols["roaming"] = when(count("*").over(full_window) >= 3, col("visitor_id"))
    sum_cols = ("sessions", "pages", "with_pages", "time", "with_time")
    return (
        _aggregate_visitors_and_sums(silver)
        .withColumn("salt", salt)
        .withColumns(marker_cols)
        .groupBy(*CUBE_DIMENSIONS, *marker_cols)
        .agg(
            count("visitor_id").alias("visitors"),
            *(F.sum(c).alias(c) for c in sum_cols),
        )
        .select(inline(array(*map(_build_cube_cell, _GROUPING_SETS))), *sum_cols)
        .groupBy("grouped_by", *CUBE_DIMENSIONS)
        .agg(
            F.sum("sessions").alias("sessions"),
            expr("sum(settled) + count(DISTINCT roaming) AS visitors"),
            try_divide(F.sum("pages"), F.sum("with_pages")).alias("avg_pages"),
            try_divide(F.sum("time"), F.sum("with_time")).alias("avg_time"),
        )
    )


def _aggregate_visitors_and_sums(silver: DataFrame) -> DataFrame:
    """Return distinct visitor rows and one totals row (null visitor) per dimension combination.

    The many visitor rows are shuffled twice and compress much better without the totals.
    """
    stack_expr = """stack(2,
        visitor_id, NULL, NULL, NULL,
        NULL, 1, num_pageviews, total_time_on_page) AS (visitor_id, session, pages, time)"""
    return (
        silver.selectExpr(*CUBE_DIMENSIONS, stack_expr)
        .groupBy(*CUBE_DIMENSIONS, "visitor_id")
        .agg(
            expr("count(session) AS sessions"),
            expr("sum(double(pages)) AS pages"),
            expr("count(pages) AS with_pages"),
            expr("sum(double(time)) AS time"),
            expr("count(time) AS with_time"),
        )
    )


def _build_cube_cell(subset: tuple[str, ...]) -> Column:
    """Build a struct of a row's grouping set keys and a visitor count or an ID to deduplicate."""
    is_run_start = expr(" OR ".join(f"new_{name}" for name in ("visitor_id", *subset)))
    # If the grouping set is a prefix of the sort order, a visitor's rows in a cell are contiguous.
    is_sort_prefix = subset == CUBE_DIMENSIONS[: len(subset)]
    is_additive = lit(is_sort_prefix) | col("roaming").isNull()
    return struct(
        lit("+".join(subset) or "none").alias("grouped_by"),
        *(
            name if name in subset else lit("(all)").alias(name)
            for name in CUBE_DIMENSIONS
        ),
        when(is_run_start & is_additive, col("visitors")).otherwise(0).alias("settled"),
        when(is_run_start & ~is_additive, col("roaming")).alias("roaming"),
    )
