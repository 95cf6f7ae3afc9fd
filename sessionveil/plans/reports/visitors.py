"""Visitor profile, retention and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    first,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from sessionveil.functions.clock import MICROS_PER_SECOND, utc_day
from sessionveil.functions.hits import array_size_or_zero
from sessionveil.functions.values import all_not_null, sum_or_zero
from sessionveil.operators.ordered import OrderedGroups
from sessionveil.operators.retention import cohort_activity
from sessionveil.sources.tables import read_table, cross_join_domains

# A sketch of 2^14 entries is exact below that cardinality, with 0.8% relative error above it.
DISTINCT_SKETCH_BITS = 14
# The per-task sketches are merged in this many groups first, so no single task merges them all.
SKETCH_MERGE_PARALLELISM = 64


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each visitor's history into one row, deduplicating redelivered messages."""
    events = read_table(spark, data_dir, "session_events").filter(
        "visitor_id IS NOT NULL"
    )
    deliveries = events.select(
        "message_id",
        "visitor_id",
        unix_micros("enqueued_at").alias("micros"),
        "geo.country",
        col("device.device_category").alias("device"),
        col("summary.total_time_on_page").alias("time"),
        array_size_or_zero(array_compact("purchases")).alias("purchases"),
    )
    visitor_groups = OrderedGroups.fit(
        deliveries, ["visitor_id"], ["micros", "message_id"]
    )
    messages = visitor_groups.previous(deliveries, "micros", "micros_before")

    # Pre-aggregating by country and device leaves few rows even for the most active visitor.
    partial_aggregates = (
        messages.groupBy("visitor_id", "country", "device")
        .agg(
            count("*").alias("messages"),
            F.min("micros").alias("first"),
            F.max("micros").alias("last"),
            F.sum("time").alias("time"),
            F.sum("purchases").alias("purchases"),
            expr("max(micros - micros_before) AS gap"),
        )
        .repartition("visitor_id")
        .withColumn(
            "on_device",
            F.sum("messages").over(Window.partitionBy("visitor_id", "device")),
        )
    )
    profiles = partial_aggregates.groupBy("visitor_id").agg(
        F.sum("messages").alias("messages"),
        count_distinct("country").alias("countries"),
        timestamp_micros(F.min("first")).alias("first_seen"),
        timestamp_micros(F.max("last")).alias("last_seen"),
        expr(
            "min_by(device, nvl2(device, struct(-on_device, device), NULL)) AS main_device"
        ),
        sum_or_zero("time").alias("total_time"),
        F.sum("purchases").alias("purchases"),
        expr(f"max(gap) DIV {MICROS_PER_SECOND} AS longest_gap_seconds"),
    )
    session_counts = events.groupBy("visitor_id").agg(
        count_distinct("visit_id").alias("sessions")
    )
    return profiles.join(session_counts, "visitor_id").select(
        "visitor_id", "messages", "sessions", *profiles.columns[2:]
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active visitor count and retention rate per weekly cohort and week offset."""
    counts = (
        cohort_activity(read_table(spark, data_dir, "session_events"))
        .groupBy("cohort_week", "weeks_later")
        .agg(count("*").alias("visitors"))
    )
    cohort_size = first("visitors").over(
        Window.partitionBy("cohort_week").orderBy("weeks_later")
    )
    return counts.withColumn("cohort_size", cohort_size).selectExpr(
        "*", "visitors / cohort_size AS retention"
    )


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct visitors per continent.

    A single scan builds daily theta sketches, which are unioned for the weekly counts. A theta
    sketch depends only on the set of IDs, so row order and duplicates do not affect it.
    """
    visits = (
        read_table(spark, data_dir, "session_events")
        .filter(all_not_null("visitor_id", "geo.continent"))
        .select(utc_day("enqueued_at").alias("day"), "geo.continent", "visitor_id")
    )
    # Hash the IDs first: sketches ignore empty strings, but '' is a valid ID.
    sketch = theta_sketch_agg(xxhash64("visitor_id"), DISTINCT_SKETCH_BITS)
    daily_sketches = visits.groupBy("day", "continent").agg(sketch.alias("sketch"))
    daily_estimate = when(col("days_later") == 0, theta_sketch_estimate("sketch"))
    weekly_sketch = theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    return (
        cross_join_domains(daily_sketches, days_later=range(7))
        .groupBy(date_add("day", "days_later").alias("active_day"), "continent")
        .agg(
            F.max(daily_estimate).alias("daily_visitors"),
            theta_sketch_estimate(weekly_sketch).alias("weekly_visitors"),
        )
        .filter("daily_visitors IS NOT NULL")
    )


def approx_heavy_visitors(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters, such as crawlers and shared IDs, with at least ``share`` of all rows.

    A frequent-items sketch avoids shuffling the IDs. Its error is below ``share / 4``, so a
    threshold of ``0.75 * share`` returns every visitor at or above ``share`` and none below
    ``share / 2``.
    """
    visits = read_table(spark, data_dir, "session_events").filter(
        "visitor_id IS NOT NULL"
    )
    max_items_tracked = round(12 / share)
    top_k = round(2 / share)
    merged_sketch = (
        visits.withColumn("merger", spark_partition_id() % SKETCH_MERGE_PARALLELISM)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(visitor_id, {max_items_tracked}) AS sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant: in a global aggregation, a task with no sketches to combine fails.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    return (
        merged_sketch.selectExpr(
            "rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") >= col("rows") * (0.75 * share))
        .selectExpr("item AS visitor_id", "count AS estimated_rows")
    )
