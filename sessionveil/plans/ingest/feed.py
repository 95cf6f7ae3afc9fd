"""Batch feed jobs that publish sessions as messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from sessionveil.operators.exports import accept_summaries
from sessionveil.operators.resampling import CITY_SHARE, count_strata, draw_by_city
from sessionveil.operators.sessions import (
    assign_visit_numbers,
    summarise_sessions,
    summary_counts,
)
from sessionveil.sinks.messages import from_messages, to_messages, write_messages
from sessionveil.sources.exports import read_export_table
from sessionveil.sources.tables import read_table
from sessionveil.storage import Location, resolve_output_folder, scratch_folder

log = logging.getLogger(__name__)


def run_feed(
    lines: DataFrame,
    topic: Location,
    rejects_dir: Location,
    *,
    file_format: str = "parquet",
    draws: int | None = None,
    city_share: float = CITY_SHARE,
    seed: int = 0,
) -> None:
    """Resample an export by city and publish one numbered session summary per sampled row.

    Sessions are summarised during parsing. Sampling and visit numbering use only their ids, so each
    summary is shuffled just once. Fails if either stratum (with or without a city) has no accepted
    sessions.
    """
    with scratch_folder(topic.spark) as staging:
        sessions = accept_summaries(lines, staging / "parsed", rejects_dir)
        strata = count_strata(sessions)
        log.info(
            "%d sessions with a city, %d without", strata.with_city, strata.without_city
        )

        draws = strata.total if draws is None else draws
        ids = sessions.select("line_id", "visitor_id", struct("geo.city").alias("geo"))
        sample = draw_by_city(
            ids, "line_id", strata, draws=draws, city_share=city_share, seed=seed
        )
        staged_sample = (staging / "drawn").write(sample.drop("geo"))
        numbered = assign_visit_numbers(staged_sample, "draw_no", total=draws).join(
            sessions.drop("visitor_id"), "line_id"
        )
        write_messages(
            to_messages(numbered, ["draw_no", "line_id"]), topic, file_format
        )


def session_feed_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Run the feed on the export and return the summary counts from each published message."""
    output = resolve_output_folder(spark, output_dir, "feed")
    run_feed(
        read_export_table(spark, data_dir),
        output / "messages",
        output / "refused",
        seed=seed,
    )
    published = (output / "messages").read(
        "draw_no bigint, line_id bigint, value string"
    )
    return from_messages(published).select(
        "draw_no", "line_id", "visitor_id", "visit_number", *summary_counts()
    )


def publish_session_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every session once, without resampling, and return the published messages."""
    topic = resolve_output_folder(spark, output_dir, "feed") / "messages"
    sessions = summarise_sessions(
        read_table(spark, data_dir, "raw_sessions"), ["arrival_seq"]
    )
    numbered = assign_visit_numbers(sessions, "arrival_seq")
    write_messages(to_messages(numbered, ["arrival_seq"]), topic)
    return topic.read("arrival_seq bigint, value string").withColumnRenamed(
        "value", "message"
    )
