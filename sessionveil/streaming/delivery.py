"""Streaming delivery metrics for the feed. Duplicate send log entries are counted once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, try_divide
from pyspark.sql.streaming import StreamingQuery

from sessionveil.functions.clock import interval_index
from sessionveil.functions.values import finite_or_null, sum_or_zero
from sessionveil.operators.bursts import (
    BURSTS_SCHEMA,
    BURST_GAP_SECONDS,
    daily_bursts,
    merge_bursts_across_days,
    join_within_days,
)
from sessionveil.sinks.versioned import VersionedTable
from sessionveil.sources.tables import stream_table
from sessionveil.storage import Location, resolve_output_folder
from sessionveil.streaming.seen import SeenIds

WINDOW_SECONDS = 10
_WINDOW_METRICS_SCHEMA = (
    "window_start timestamp, sends bigint, timed bigint, total_ms double,"
    " min_latency_ms double, max_latency_ms double"
)


def _merge_window_metrics(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in ("sends", "timed", "total_ms")),
        F.min("min_latency_ms").alias("min_latency_ms"),
        F.max("max_latency_ms").alias("max_latency_ms"),
    )


class DeliveryMetrics:
    """Throughput and latency of successful sends per non-empty, epoch-aligned tumbling window.

    A late send updates its event-time window.
    """

    def __init__(self, location: Location, seconds: int = WINDOW_SECONDS):
        self._seen = SeenIds(location)
        self._seconds = seconds
        self._sums = VersionedTable(
            location, _WINDOW_METRICS_SCHEMA, _merge_window_metrics
        )

    def start(self, sends_df: DataFrame, every: str | None = None) -> StreamingQuery:
        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            send_metrics_df = batch_df.selectExpr(
                "window_start",
                "1L AS sends",
                "bigint(ms IS NOT NULL) AS timed",
                *(
                    f"ms AS {name}"
                    for name in ("total_ms", "min_latency_ms", "max_latency_ms")
                ),
            )
            self._sums.commit(batch_id, _merge_window_metrics(send_metrics_df))

        window_start = timestamp_seconds(
            interval_index("sent_at", self._seconds) * self._seconds
        )
        successful_df = sends_df.filter("ok").select(
            "message_id",
            window_start.alias("window_start"),
            finite_or_null("latency_ms").alias("ms"),
        )
        return self._seen.start(successful_df, commit_batch, every)

    def read(self) -> DataFrame:
        return self._sums.read().select(
            "window_start",
            "sends",
            (col("sends") / self._seconds).alias("sends_per_second"),
            try_divide("total_ms", "timed").alias("avg_latency_ms"),
            "min_latency_ms",
            "max_latency_ms",
        )


def _merge_sent_totals(parts: DataFrame) -> DataFrame:
    return parts.agg(sum_or_zero("total_sent").alias("total_sent"))


class DeliveryTotal:
    """Running count of successfully sent messages, as a single row (0 before the first batch)."""

    def __init__(self, location: Location):
        self._seen = SeenIds(location)
        self._total = VersionedTable(
            location, "total_sent bigint", _merge_sent_totals, snapshot_every=1
        )

    def start(self, sends_df: DataFrame, every: str | None = None) -> StreamingQuery:
        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._total.commit(batch_id, batch_df.agg(count("*").alias("total_sent")))

        return self._seen.start(
            sends_df.filter("ok").select("message_id"), commit_batch, every
        )

    def read(self) -> DataFrame:
        return _merge_sent_totals(self._total.read())


class BurstTable:
    """Each producer's sends, sessionised into bursts by ``pause``. Late sends can merge bursts."""

    def __init__(self, location: Location, pause: int = BURST_GAP_SECONDS):
        self._seen = SeenIds(location)
        self._pause = pause
        self._parts = VersionedTable(
            location, BURSTS_SCHEMA, partial(join_within_days, pause=pause)
        )

    def start(self, sends_df: DataFrame, every: str | None = None) -> StreamingQuery:
        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._parts.commit(batch_id, daily_bursts(batch_df, self._pause))

        return self._seen.start(sends_df.drop("latency_ms"), commit_batch, every)

    def read(self) -> DataFrame:
        """Return all bursts so far, including open ones."""
        return merge_bursts_across_days(self._parts.read(), self._pause)


def _stream_send_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "send_log", any_order=True)


def delivery_metrics_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the feed's throughput and send latency per ten-second window."""
    table = DeliveryMetrics(
        resolve_output_folder(spark, output_dir, "delivery") / "metrics"
    )
    table.start(_stream_send_log(spark, data_dir)).awaitTermination()
    return table.read()


def delivery_total_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the running total of successful sends as a single row (0 before the first batch)."""
    table = DeliveryTotal(
        resolve_output_folder(spark, output_dir, "delivery") / "total"
    )
    table.start(_stream_send_log(spark, data_dir)).awaitTermination()
    return table.read()


def delivery_bursts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each producer's send bursts, which show its idle gaps and periods of failure."""
    table = BurstTable(resolve_output_folder(spark, output_dir, "delivery") / "bursts")
    table.start(_stream_send_log(spark, data_dir)).awaitTermination()
    return table.read()
