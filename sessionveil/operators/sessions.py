"""Summarise and number sessions, and convert them to and from JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json

from sessionveil.functions import INTERNAL_JSON_OPTIONS, hits
from sessionveil.operators.ordered import OrderedGroups
from sessionveil.schemas import MESSAGE_SCHEMA, SUMMARISED_SESSION_SCHEMA

ID_FIELDS = ("visitor_id", "visit_id", "visit_start_time", "visit_date")
GEO_FIELDS = ("geo.country", "geo.continent", "geo.city", "geo.region")
DEVICE_FIELDS = ("device.browser", "device.operating_system", "device.device_category")


def summarise_sessions(sessions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the session fields that the feed may publish, plus the columns in ``keep``.

    Hits are replaced by their ``summary`` and ``purchases``. The structs and the array are never
    null. Supports streaming DataFrames.
    """
    summary = struct(
        hits.hit_count().alias("num_hits"),
        hits.count_hits_of_type(hits.PAGE).alias("num_pageviews"),
        hits.count_hits_of_type(hits.EVENT).alias("num_events"),
        hits.total_hit_time().alias("total_time_on_page"),
    )
    return sessions.select(
        *keep,
        *ID_FIELDS,
        struct(*GEO_FIELDS).alias("geo"),
        struct(*DEVICE_FIELDS).alias("device"),
        summary.alias("summary"),
        hits.purchases().alias("purchases"),
    )


def assign_visit_numbers(
    sessions: DataFrame, order_col: str, total: int | None = None
) -> DataFrame:
    """Add ``visit_number``: the 1-based row number per visitor, ordered by ``order_col``.

    All null ids share one counter. Pass the row count as ``total`` if it is known.
    """
    visitor_groups = OrderedGroups.fit(
        sessions, ["visitor_id"], [order_col], total=total
    )
    return visitor_groups.row_number(sessions, "visit_number")


def serialise_message() -> Column:
    """Serialise a summarised session as a JSON object.

    Nulls are written out, because Silver treats a null differently from a missing key.
    """
    session = struct(
        "visitor_id",
        "visit_id",
        "visit_number",
        "visit_start_time",
        "visit_date",
        "geo",
        "device",
        "summary",
        "purchases",
    )
    return to_json(session.cast(MESSAGE_SCHEMA), {"ignoreNullFields": "false"})


def parse_message(text: Column | str) -> Column:
    """Parse a message written by this library. The inverse of ``serialise_message``."""
    return from_json(text, MESSAGE_SCHEMA, INTERNAL_JSON_OPTIONS).cast(
        SUMMARISED_SESSION_SCHEMA
    )


def summary_counts() -> list[Column]:
    """Return the five metrics of a summarised session as top-level columns."""
    return [
        col("summary.*"),
        hits.array_size_or_zero("purchases").alias("num_purchases"),
    ]
