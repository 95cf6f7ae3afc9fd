"""Flatten Bronze documents, or typed messages, into Silver rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from sessionveil.functions.dimensions import UNKNOWN, coalesce_unknown
from sessionveil.functions.strict_json import JsonColumn
from sessionveil.schemas import SILVER_COLUMNS

DOCUMENT = JsonColumn("file_text")

# Maps each flattened column to its JSON path in the document.
_STRING_FIELDS = {
    "visitor_id": "fullVisitorId",
    "date": "date",
    "continent": "geoNetwork.continent",
    "country": "geoNetwork.country",
    "device": "device.deviceCategory",
    "browser": "device.browser",
    "os": "device.operatingSystem",
}
_INTEGER_FIELDS = {
    "visit_number": "visitNumber",
    "num_pageviews": "summary.num_pageviews",
    "num_events": "summary.num_events",
    "total_time_on_page": "summary.total_time_on_page",
}
_BOOLEAN_FIELDS = {"consent": "consent.analytics"}


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each file and add its rejection ``reason``, which is null for valid files."""
    return DOCUMENT.attach(files).withColumn("reason", DOCUMENT.fault())


def parse_valid_documents(files: DataFrame) -> DataFrame:
    """Parse the files and keep those that contain exactly one JSON object."""
    return parse_documents(files).filter("reason IS NULL")


def _extract_field(document: JsonColumn, column: str) -> Column:
    """Extract a column. A missing date, location or number gets a default; a null stays null.

    Device fields default to 'unknown' in both cases.
    """
    if column in _INTEGER_FIELDS:
        return document.integer_at(_INTEGER_FIELDS[column], absent=0)
    if column in _BOOLEAN_FIELDS:
        return document.boolean_at(_BOOLEAN_FIELDS[column])
    if column in ("date", "continent", "country"):
        return document.text_at(_STRING_FIELDS[column], absent=UNKNOWN)
    # Legacy producers wrote just the category instead of the device object.
    text = document.text_at(_STRING_FIELDS[column], or_parent=column == "device")
    return text if column == "visitor_id" else coalesce_unknown(text)


def flatten_documents(
    files: DataFrame, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Replace ``file_text`` with its rejection ``reason``, if any, and the flattened ``columns``."""
    document = replace(
        DOCUMENT,
        texts=[
            _STRING_FIELDS[column] for column in columns if column in _STRING_FIELDS
        ],
        integers=[
            _INTEGER_FIELDS[column] for column in columns if column in _INTEGER_FIELDS
        ],
        booleans=[
            _BOOLEAN_FIELDS[column] for column in columns if column in _BOOLEAN_FIELDS
        ],
    )
    return document.attach(files).select(
        *(column for column in files.columns if column != document.text),
        document.fault().alias("reason"),
        *(_extract_field(document, column).alias(column) for column in columns),
    )


def is_complete() -> Column:
    """Check that a flattened row has the non-null date and continent that Silver requires."""
    return expr("date IS NOT NULL AND continent IS NOT NULL")


def silver_from_documents(files: DataFrame, with_visitor: bool = False) -> DataFrame:
    """Build Silver rows from valid files, keeping duplicates. Supports streaming DataFrames.

    Silver contains no ids. Include ``visitor_id`` only as input to a visitor-level private release.
    """
    output_cols = ["visitor_id", *SILVER_COLUMNS] if with_visitor else SILVER_COLUMNS
    flattened = flatten_documents(files, output_cols)
    return flattened.filter(col("reason").isNull() & is_complete()).select(*output_cols)


def silver_from_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build Silver rows from typed messages, keeping duplicates. ``keep`` columns come first."""
    flattened = events.withColumns(
        {
            "date": col("visit_date"),
            "continent": col("geo.continent"),
            "country": col("geo.country"),
            "device": coalesce_unknown("device.device_category"),
            "browser": coalesce_unknown("device.browser"),
            "os": coalesce_unknown("device.operating_system"),
            "num_pageviews": col("summary.num_pageviews"),
            "num_events": col("summary.num_events"),
            "total_time_on_page": col("summary.total_time_on_page"),
        }
    )
    return flattened.filter(is_complete()).select(*keep, *SILVER_COLUMNS)
