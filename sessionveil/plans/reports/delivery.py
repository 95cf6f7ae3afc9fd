"""Reports on the completeness and latency of message delivery from the feed to the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, unix_seconds

from sessionveil.functions.clock import DAY_SECONDS, HOUR_SECONDS, utc_day
from sessionveil.functions.values import all_not_null, finite_or_null, whole_number
from sessionveil.operators.ordered import OrderedGroups
from sessionveil.operators.quantiles import exact_percentiles
from sessionveil.sources.tables import read_table
from sessionveil.storage import checkpoint

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that were not both confirmed and delivered exactly once.

    The status is ``unlogged`` (delivered with no send record), ``unconfirmed`` (delivered without
    a successful send), ``failed``, ``lost`` (confirmed but not delivered) or ``redelivered``.
    """
    sends = read_table(spark, data_dir, "send_log").drop("latency_ms")
    deliveries = read_table(spark, data_dir, "session_events").select(
        "message_id", "enqueued_at"
    )
    # Union and aggregate instead of joining, which also deduplicates both logs.
    messages = (
        sends.unionByName(deliveries, allowMissingColumns=True)
        .groupBy("message_id")
        .agg(
            count("enqueued_at").alias("deliveries"),
            *(
                F.max(name).alias(name)
                for name in ("producer", "sent_at", "enqueued_at", "ok")
            ),
        )
    )
    return messages.selectExpr(
        "message_id",
        """CASE WHEN sent_at IS NULL THEN 'unlogged'
                WHEN ok IS NOT TRUE THEN IF(deliveries > 0, 'unconfirmed', 'failed')
                WHEN deliveries = 0 THEN 'lost'
                WHEN deliveries > 1 THEN 'redelivered' END AS status""",
        "deliveries",
        "producer",
        "sent_at",
        "enqueued_at",
    ).filter("status IS NOT NULL")


def visit_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose visit number is out of sequence with the visitor's previous message.

    A ``gap`` indicates lost messages, and a ``reset`` indicates a producer restart.
    """
    deliveries = (
        read_table(spark, data_dir, "session_events")
        .select("message_id", "visitor_id", "visit_number")
        .filter(all_not_null("visitor_id", "visit_number"))
    )
    visitor_groups = OrderedGroups.fit(deliveries, ["visitor_id"], ["message_id"])
    return (
        visitor_groups.previous(deliveries, "visit_number", "previous_number")
        .fillna(0, ["previous_number"])
        .filter("visit_number != previous_number + 1")
        .selectExpr(
            "*",
            "IF(visit_number > previous_number, 'gap', 'reset') AS finding",
            "IF(visit_number > previous_number, visit_number - previous_number - 1, 0) AS missing",
        )
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from session start to broker enqueue time, in seconds, per enqueue day.

    Use this to decide when a day's data is complete enough to release. The percentiles are exact.
    """
    lag = unix_seconds("enqueued_at") - whole_number("visit_start_time")
    lag_counts = checkpoint(
        read_table(spark, data_dir, "session_events")
        .select(
            "message_id", utc_day("enqueued_at").alias("enqueued_day"), lag.alias("lag")
        )
        .distinct()
        .groupBy("enqueued_day", "lag")
        .agg(count("*").alias("messages"))
    ).filter("lag IS NOT NULL")
    daily_counts = lag_counts.groupBy("enqueued_day").agg(
        F.sum("messages").alias("messages"),
        expr("sum(IF(lag < 0, messages, 0)) AS early"),
        expr(f"sum(IF(lag > {HOUR_SECONDS}, messages, 0)) AS over_hour"),
        expr(f"sum(IF(lag > {DAY_SECONDS}, messages, 0)) AS over_day"),
    )
    percentile_spec = {"median_lag": 50, "p99_lag": 99, "max_lag": 100}
    percentiles = exact_percentiles(
        lag_counts, "enqueued_day", "lag", "messages", percentile_spec
    )
    return daily_counts.join(percentiles, "enqueued_day")


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 latency of successful sends per day."""
    sends = (
        read_table(spark, data_dir, "send_log")
        .filter(col("ok") & finite_or_null("latency_ms").isNotNull())
        .select("message_id", utc_day("sent_at").alias("sent_day"), "latency_ms")
        .distinct()
    )
    percentiles = percentile_approx(
        "latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
    )
    return (
        sends.groupBy("sent_day")
        .agg(count("*").alias("sends"), percentiles.alias("p"))
        .selectExpr(
            "sent_day", "sends", "p[0] AS p50_ms", "p[1] AS p95_ms", "p[2] AS p99_ms"
        )
    )
