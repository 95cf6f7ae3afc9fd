"""Validate and load JSON Lines session exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from sessionveil.functions import hits
from sessionveil.functions.dimensions import is_valid_city
from sessionveil.operators.exports import (
    MALFORMED_LINE,
    BLANK_LINE,
    SESSION_LINE,
    accept_sessions,
    parse_lines,
)
from sessionveil.operators.sessions import DEVICE_FIELDS, GEO_FIELDS, ID_FIELDS
from sessionveil.sources.exports import read_export_table
from sessionveil.storage import resolve_output_folder, scratch_folder


def scan_sessions_jsonl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the export into a typed, nested table and return a flattened view of the loaded rows.

    A file with any malformed line is rejected entirely, as it is probably truncated or garbled.
    Writes the table to ``sessions/`` and reports rejected files in ``refused/``. Fails if no
    session is accepted.
    """
    output = resolve_output_folder(spark, output_dir, "export")
    with scratch_folder(spark) as staging:
        accepted = accept_sessions(
            read_export_table(spark, data_dir), staging, output / "refused"
        )
        sessions = (output / "sessions").write(accepted)
    return sessions.select(
        "line_id",
        *ID_FIELDS,
        *GEO_FIELDS,
        *DEVICE_FIELDS,
        hits.hit_count().alias("num_hits"),
        hits.array_size_or_zero(hits.products()).alias("num_products"),
    )


def export_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export file on its own is valid input for stratified sampling by city.

    The ``verdict`` column is ``bad_line``, ``empty``, ``one_stratum`` or ``ok``.
    """
    lines = parse_lines(
        read_export_table(spark, data_dir), "struct<geoNetwork: struct<city: string>>"
    )
    kind = col("kind")
    has_city = is_valid_city("session.geoNetwork.city")
    return (
        lines.groupBy("file_name")
        .agg(
            count_if(kind == BLANK_LINE).alias("blank_lines"),
            count_if(kind == MALFORMED_LINE).alias("bad_lines"),
            F.min(when(kind == MALFORMED_LINE, col("line_id"))).alias(
                "first_bad_line_id"
            ),
            count_if((kind == SESSION_LINE) & has_city).alias("with_city"),
            count_if((kind == SESSION_LINE) & ~has_city).alias("without_city"),
        )
        .selectExpr(
            "*",
            """CASE WHEN bad_lines > 0 THEN 'bad_line'
                    WHEN with_city + without_city = 0 THEN 'empty'
                    WHEN with_city = 0 OR without_city = 0 THEN 'one_stratum'
                    ELSE 'ok' END AS verdict""",
        )
    )
