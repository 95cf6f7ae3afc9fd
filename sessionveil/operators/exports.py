"""Parse export lines into nested sessions and reject malformed files."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, lit, when

from sessionveil.functions.strict_json import with_string_struct
from sessionveil.operators.sessions import summarise_sessions
from sessionveil.reporting import log_names
from sessionveil.schemas import EXPORT_LINE_SCHEMA, SESSION_SCHEMA
from sessionveil.storage import Location

log = logging.getLogger(__name__)

BLANK_LINE = "blank"
MALFORMED_LINE = "bad"
SESSION_LINE = "session"


class EmptyExportError(ValueError):
    """Raised when the export contains no usable sessions."""


def parse_lines(lines: DataFrame, schema: str = EXPORT_LINE_SCHEMA) -> DataFrame:
    """Parse each line into a ``session`` struct using ``schema``, and classify it in ``kind``.

    A line is blank, malformed (not exactly one JSON object) or a session.
    """
    kind = (
        when(col("fault").isNull(), SESSION_LINE)
        .when(btrim("line_text", lit(" \t\r")) == "", BLANK_LINE)
        .otherwise(MALFORMED_LINE)
    )
    return with_string_struct(lines, "line_text", schema).select(
        "line_id", "file_name", kind.alias("kind"), col("object").alias("session")
    )


def accept_sessions(
    lines: DataFrame,
    staging: Location,
    rejection_report: Location,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the sessions from all files with no malformed lines, each with its ``line_id``.

    Lines are parsed once and written to ``staging``. ``transform`` can shrink each row before the
    write; it must preserve ``line_id``, ``file_name`` and ``kind``. Rejected files are logged and
    listed in ``rejection_report``. Raises ``EmptyExportError`` if no sessions remain.
    """
    parsed = (
        parse_lines(lines)
        .withColumn("session", col("session").cast(SESSION_SCHEMA))
        .select("line_id", "file_name", "kind", "session.*")
    )
    parsed = staging.write(transform(parsed) if transform else parsed)

    rejected_files = rejection_report.write(
        parsed.filter(col("kind") == MALFORMED_LINE)
        .groupBy("file_name")
        .agg(count("*").alias("bad_lines"), F.min("line_id").alias("first_bad_line_id"))
    )
    log_names(log, "refused export files", rejected_files.select("file_name"))

    accepted = (
        parsed.filter(col("kind") == SESSION_LINE)
        .join(rejected_files, "file_name", "left_anti")
        .drop("file_name", "kind")
    )
    if accepted.isEmpty():
        raise EmptyExportError("no session was accepted from the export")
    return accepted


def accept_summaries(
    lines: DataFrame, staging: Location, rejection_report: Location
) -> DataFrame:
    """Like ``accept_sessions``, but summarise sessions before they are written or shuffled."""
    passthrough_cols = ["line_id", "file_name", "kind"]
    return accept_sessions(
        lines,
        staging,
        rejection_report,
        lambda sessions: summarise_sessions(sessions, passthrough_cols),
    )
