"""The streaming feed: summarise each incoming session, assign its visit number and publish it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bitwise_not, coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from sessionveil.operators.ordered import OrderedGroups
from sessionveil.operators.sessions import summarise_sessions, summary_counts
from sessionveil.sinks.messages import from_messages, to_messages, write_messages
from sessionveil.sources.backlog import OrderedBacklog, open_table_backlog
from sessionveil.sources.tables import stream_table
from sessionveil.storage import Location, resolve_output_folder, scratch_folder
from sessionveil.streaming.runner import (
    batch_folder,
    count_rows_per_key,
    skip_batch,
    start,
    with_key_totals,
)


def _assign_visit_numbers(batch_df: DataFrame, total: int) -> DataFrame:
    """Assign visit numbers to a batch's sessions, counting down from each visitor's running total.

    The row holding the total has a null ``arrival_seq``, so it sorts first and seeds the sum.
    """
    keyed_df = batch_df.withColumn("newest_first", bitwise_not("arrival_seq"))
    increment = coalesce(col("rows_so_far") + 1, lit(-1))
    visitor_groups = OrderedGroups.fit(
        keyed_df, ["visitor_id"], ["newest_first"], total=total
    )
    return visitor_groups.running_sum(keyed_df, visit_number=increment).filter(
        "rows_so_far IS NULL"
    )


def _start_publishing(
    stream_df: DataFrame,
    prepare_batch: Callable[[DataFrame, int, Location], DataFrame],
    location: Location,
    every: str | None,
    file_format: str,
) -> StreamingQuery:
    """Publish the sessions returned by ``prepare_batch(batch_df, batch_id, staging)``."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_folder = batch_folder(location / "messages", batch_id)
        if output_folder.is_complete():
            skip_batch(batch_df)
            return
        with scratch_folder(location.spark) as staging:
            messages_df = to_messages(
                prepare_batch(batch_df, batch_id, staging), ["arrival_seq"]
            )
            write_messages(messages_df, output_folder, file_format)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(publish_batch),
        location,
        every,
    )


def start_feed(
    sessions: DataFrame,
    location: Location,
    every: str | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Publish one message per session to ``messages/``. Visit counters never expire.

    Micro-batches must arrive in ``arrival_seq`` order.
    """

    def prepare_batch(
        batch_df: DataFrame, batch_id: int, staging: Location
    ) -> DataFrame:
        observation = Observation()
        staged_df = staging.write(
            batch_df.observe(observation, count("*").alias("rows"))
        )
        return _assign_visit_numbers(staged_df, observation.get["rows"])

    summaries_df = with_key_totals(
        summarise_sessions(sessions, ["arrival_seq"]), ["visitor_id"]
    )
    return _start_publishing(summaries_df, prepare_batch, location, every, file_format)


def start_backlog_feed(
    backlog: OrderedBacklog,
    location: Location,
    every: str | None = None,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Like ``start_feed``, but for bounded batches from a table with unordered files.

    Only visitor ids are streamed, to maintain the counters. Sessions are read directly from the
    source table, so they need no staging.
    """

    def prepare_batch(
        totals_df: DataFrame, batch_id: int, staging: Location
    ) -> DataFrame:
        sessions = summarise_sessions(backlog.rows(batch_id), ["arrival_seq"])
        combined_df = sessions.unionByName(
            staging.write(totals_df), allowMissingColumns=True
        )
        return _assign_visit_numbers(combined_df, backlog.most_rows(batch_id))

    totals_df = count_rows_per_key(backlog.keys("visitor_id"), ["visitor_id"])
    return _start_publishing(totals_df, prepare_batch, location, every, file_format)


def session_feed_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feed over incoming sessions, then parse and return the published messages."""
    location = resolve_output_folder(spark, output_dir, "feed") / "live_feed"
    if backlog := open_table_backlog(data_dir, "raw_sessions", "arrival_seq", location):
        start_backlog_feed(backlog, location).awaitTermination()
    else:
        start_feed(
            stream_table(spark, data_dir, "raw_sessions"), location
        ).awaitTermination()
    published_df = (location / "messages").read(
        "arrival_seq bigint, value string", recursive=True
    )
    return from_messages(published_df).select(
        "arrival_seq",
        "visitor_id",
        "visit_id",
        "visit_number",
        "visit_date",
        "geo.continent",
        "geo.city",
        "device.device_category",
        *summary_counts(),
    )
