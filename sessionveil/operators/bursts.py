"""Sessionise each producer's sends into bursts without sorting all of them in a single task.

Sends are pre-aggregated into time buckets as wide as the inactivity gap, since all sends in such a
bucket belong to one burst. Buckets are merged within each day, which bounds the window partition
size. Only bursts near midnight are then merged across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, unix_micros, when

from sessionveil.functions.clock import DAY_SECONDS, MICROS_PER_SECOND, interval_index

# An inactivity gap longer than this starts a new burst.
BURST_GAP_SECONDS = 5

BURSTS_SCHEMA = (
    "producer string, first_sent_at timestamp, last_sent_at timestamp,"
    " sends bigint, failures bigint"
)


def daily_bursts(sends: DataFrame, pause: int = BURST_GAP_SECONDS) -> DataFrame:
    """Group deduplicated ``sends`` into bursts, split at midnight."""
    bucket_keys = [
        interval_index("sent_at", seconds) for seconds in (DAY_SECONDS, pause)
    ]
    buckets = sends.groupBy("producer", *bucket_keys).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        count("*").alias("sends"),
        count_if(~col("ok")).alias("failures"),
    )
    return join_within_days(buckets, pause)


def join_within_days(bursts: DataFrame, pause: int = BURST_GAP_SECONDS) -> DataFrame:
    """Merge partial bursts within the same day, such as those from separate batches."""
    return _merge_bursts(bursts, interval_index("first_sent_at", DAY_SECONDS), pause)


def merge_bursts_across_days(
    bursts: DataFrame, pause: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Merge bursts that were split at midnight."""
    margin = expr(f"INTERVAL {pause} SECONDS")
    first_day = interval_index(col("first_sent_at") - margin, DAY_SECONDS)
    last_day = interval_index(col("last_sent_at") + margin, DAY_SECONDS)
    # Bursts near midnight (at most two per producer per day) share the null partition key.
    return _merge_bursts(bursts, when(first_day == last_day, first_day), pause)


def _merge_bursts(bursts: DataFrame, partition_key: Column, pause: int) -> DataFrame:
    window_spec = Window.partitionBy("producer", "_part").orderBy("first_sent_at")
    previous_end = F.max("last_sent_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_micros("first_sent_at") - unix_micros(previous_end)
        > pause * MICROS_PER_SECOND
    )
    return (
        bursts.withColumn("_part", partition_key)
        .withColumn("_after_pause", exceeds_gap)
        .withColumn("_burst", count_if("_after_pause").over(window_spec))
        .groupBy("producer", "_part", "_burst")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("sends").alias("sends"),
            F.sum("failures").alias("failures"),
        )
        .drop("_part", "_burst")
    )
