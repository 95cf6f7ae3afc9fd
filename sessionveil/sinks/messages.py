"""Publish summarised sessions as JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from sessionveil.operators.sessions import parse_message, serialise_message
from sessionveil.sources.bronze import EVENTS_FOLDER
from sessionveil.storage import Location

FORMATS = ("parquet", "text")


def to_messages(sessions_df: DataFrame, envelope_cols: Sequence[str] = ()) -> DataFrame:
    """Serialise each session as JSON in ``value``, the payload column for broker sinks.

    ``envelope_cols`` are kept as separate columns and are not added to the payload.
    """
    return sessions_df.select(*envelope_cols, serialise_message().alias("value"))


def from_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each message into a summarised session, keeping the envelope columns."""
    envelope_cols = [column for column in messages_df.columns if column != "value"]
    parsed_df = messages_df.select(
        *envelope_cols, parse_message("value").alias("session")
    )
    return parsed_df.select(*envelope_cols, "session.*")


def write_messages(
    messages_df: DataFrame, topic: Location, file_format: str = "parquet"
) -> None:
    """Overwrite ``topic`` with the messages. Parquet keeps the envelope; text is JSON Lines."""
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {file_format!r}")
    output_df = messages_df.select("value") if file_format == "text" else messages_df
    topic.save(output_df, format=file_format)


def to_bronze_files(
    sessions_df: DataFrame, id_col: str, landed_at: Column
) -> DataFrame:
    """Convert summarised sessions to packed Bronze rows, with file names taken from ``id_col``."""
    return sessions_df.select(
        concat(lit(f"{EVENTS_FOLDER}/"), id_col, lit(".json")).alias("file_path"),
        landed_at.alias("modified_at"),
        serialise_message().alias("file_text"),
    )
