"""Inspection and maintenance jobs for Bronze. None of them modify the source store."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    timestamp_seconds,
    when,
)

from sessionveil.functions.clock import on_utc_day, utc_day
from sessionveil.functions.strict_json import JsonColumn
from sessionveil.operators.fields import profile_fields
from sessionveil.operators.silver import parse_documents, parse_valid_documents
from sessionveil.sources.bronze import EVENTS_FOLDER, is_event_file, read_bronze_table
from sessionveil.sources.tables import read_table
from sessionveil.storage import resolve_output_folder

log = logging.getLogger(__name__)

CHECKPOINT_FILE = "trigger/checkpoint.json"
# Cutoffs are clamped to this magnitude to avoid timestamp overflow; the result is unaffected.
_MAX_EPOCH_SECONDS = 9 * 10**12


def scan_bronze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event file with its raw document, which is null for corrupt files."""
    document = when(col("reason").isNull(), col("file_text"))
    files = parse_documents(read_bronze_table(spark, data_dir))
    return files.select("file_path", "modified_at", document.alias("document"))


def skip_corrupt_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event files that are valid Silver input; ``bronze_rejects`` lists the rest."""
    return parse_valid_documents(read_bronze_table(spark, data_dir)).select(
        "file_path", "modified_at"
    )


def bronze_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy files that do not contain exactly one JSON object to a quarantine table.

    Each row records the rejection reason: ``unreadable``, ``not_json`` or ``not_object``.
    """
    rejects = parse_documents(read_bronze_table(spark, data_dir)).filter(
        "reason IS NOT NULL"
    )
    quarantine_dir = resolve_output_folder(spark, output_dir, "rejects") / "quarantine"
    stored = quarantine_dir.write(
        rejects.select("file_path", "modified_at", "reason", "file_text")
    )
    return stored.drop("file_text")


def filter_modified_since(files: DataFrame, epoch_seconds: int) -> DataFrame:
    """Return event files modified strictly after ``epoch_seconds``, without reading content."""
    cutoff = max(-_MAX_EPOCH_SECONDS, min(epoch_seconds, _MAX_EPOCH_SECONDS))
    is_after_cutoff = col("modified_at") > timestamp_seconds(lit(cutoff))
    return files.filter(is_event_file() & is_after_cutoff).select(
        "file_path", "modified_at"
    )


def scan_modified_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event files modified after the store's checkpoint, which signal that a refresh is due.

    A missing or corrupt checkpoint defaults to 0. Logs the number of new files.
    """
    files = read_table(spark, data_dir, "bronze_files")
    record = JsonColumn("file_text", integers=["last_run_ts"])
    checkpoint_df = record.attach(files.filter(col("file_path") == CHECKPOINT_FILE))
    last_run_ts = when(record.fault().isNull(), record.integer_at("last_run_ts"))
    cutoff = checkpoint_df.agg(F.max(last_run_ts)).first()[0] or 0
    new_files = filter_modified_since(files, cutoff)
    log.info("%d event files are newer than %d", new_files.count(), cutoff)
    return new_files


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: date | None = None,
) -> DataFrame:
    """Compact all event files, including corrupt ones, into a few large files per day.

    The archive is a Bronze store in the ``packed`` layout. Only the daily partitions present in the
    input are overwritten, or only the ``redo`` partition if given. Returns each file's size and
    checksum, read back from the archive.
    """
    files = read_table(spark, data_dir, "bronze_files").filter(is_event_file())
    if redo:
        files = files.filter(on_utc_day("modified_at", redo))
    archive_dir = (
        resolve_output_folder(spark, output_dir, "compaction")
        / "archive"
        / EVENTS_FOLDER
    )
    compacted = archive_dir.write_partitions(
        files.withColumn("landed_day", utc_day("modified_at")), "landed_day"
    )
    return compacted.select(
        "file_path",
        "landed_day",
        "modified_at",
        octet_length("file_text").cast("bigint").alias("content_bytes"),
        sha2("file_text", 256).alias("content_sha256"),
    )


def bronze_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with duplicate content, which Silver and Gold count once per copy.

    Files are compared by checksum to avoid shuffling their text. ``first_path`` is the path of
    the earliest copy.
    """
    files = read_table(spark, data_dir, "bronze_files").filter(is_event_file())
    return (
        files.filter("file_text IS NOT NULL")
        .groupBy(sha2("file_text", 256).alias("content_sha256"))
        .agg(
            count("*").alias("copies"),
            F.min(struct("modified_at", "file_path")).file_path.alias("first_path"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .filter("copies > 1")
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile Bronze's JSON keys and types over time to detect drift before it breaks Silver."""
    return profile_fields(read_bronze_table(spark, data_dir))
