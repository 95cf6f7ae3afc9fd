"""Session engagement reports built from hit-level data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    count,
    count_if,
    expr,
    try_divide,
)

from sessionveil.functions import hits
from sessionveil.functions.dimensions import coalesce_unknown
from sessionveil.operators.quantiles import exact_percentiles
from sessionveil.sources.tables import read_table
from sessionveil.storage import checkpoint


def session_duration_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual session duration, summed hit time (as reported in Gold) and bounces per device.

    Hit times are offsets from the session start, so their sum overstates the duration. A bounce
    has exactly one page view, and a session counts as timed if any hit has a numeric time.
    """
    sessions = read_table(spark, data_dir, "raw_sessions").select(
        coalesce_unknown("device.device_category").alias("device"),
        (hits.count_hits_of_type(hits.PAGE) == 1).alias("bounced"),
        hits.hit_times().alias("times"),
    )
    duration = array_max("times") - array_min("times")
    durations = checkpoint(
        sessions.groupBy("device", duration.alias("duration")).agg(
            count("*").alias("sessions"),
            count_if("bounced").alias("bounces"),
            F.sum(hits.array_sum("times").cast("double")).alias("summed_time"),
        )
    )
    num_timed = expr("sum(nvl2(duration, sessions, 0))")
    totals = durations.groupBy("device").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("bounces").alias("bounces"),
        num_timed.alias("timed_sessions"),
        try_divide(expr("sum(double(duration) * sessions)"), num_timed).alias(
            "avg_duration"
        ),
        try_divide(F.sum("summed_time"), num_timed).alias("avg_summed_time"),
    )
    percentile_spec = {"median_duration": 50}
    medians = exact_percentiles(
        durations, "device", "duration", "sessions", percentile_spec
    )
    return totals.join(medians, "device", "left")


def purchase_funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per device that reach each step in order: view, add, checkout, purchase.

    Other actions may occur between the steps. ``any_purchase`` ignores the order.
    """
    sessions = (
        read_table(spark, data_dir, "raw_sessions")
        .select(
            coalesce_unknown("device.device_category").alias("device"),
            hits.products().product_action.alias("actions"),
        )
        .withColumn("steps", hits.count_funnel_steps("actions"))
    )
    step_names = ("viewed", "added", "checked_out", "purchased")
    return sessions.groupBy("device").agg(
        count("*").alias("sessions"),
        *(
            count_if(col("steps") > index).alias(name)
            for index, name in enumerate(step_names)
        ),
        count_if(array_contains("actions", hits.PURCHASE)).alias("any_purchase"),
    )
