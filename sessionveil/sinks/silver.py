"""Write Bronze files to Silver and report any skipped files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, count_if, when

from sessionveil.operators.consent import with_withdrawn_flag
from sessionveil.operators.silver import flatten_documents, is_complete
from sessionveil.reporting import log_names
from sessionveil.runs import run_folder_name
from sessionveil.schemas import SILVER_SCHEMA, SILVER_COLUMNS
from sessionveil.session import defaults
from sessionveil.sinks.run_table import RunTable
from sessionveil.storage import (
    Location,
    create_empty_df,
    resolve_output_folder,
    scratch_folder,
)

log = logging.getLogger(__name__)

# A snapshot covers all of Bronze; an increment covers only the files from one refresh.
SNAPSHOTS = "sessions"
INCREMENTS = "increments"
SKIPPED = "skipped"

# Concurrent writers let a task write both output partitions without sorting its rows.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class SilverRun:
    run_id: str
    skipped_files: int
    bronze_rows: int
    silver_rows: int
    rows: DataFrame


def get_silver_run_table(silver_root: Location, folder: str = SNAPSHOTS) -> RunTable:
    return RunTable(silver_root, folder, adopts=True)


def write_snapshot(df: DataFrame, silver_root: Location, run_id: str) -> DataFrame:
    """Atomically create or overwrite a snapshot from already flattened rows, then read it back."""
    snapshots = get_silver_run_table(silver_root)
    snapshots.write(run_id, lambda folder: folder.save(df.select(*SILVER_COLUMNS)))
    return snapshots.read(run_id, SILVER_SCHEMA)


def write_silver(
    files: DataFrame,
    silver_root: Location,
    run_id: str,
    folder: str = SNAPSHOTS,
    suppress: DataFrame | None = None,
) -> SilverRun:
    """Overwrite only the ``<folder>/run_id=<id>/`` partition with the Silver rows from ``files``.

    The files are parsed once. If the write fails, any previous version of the run remains readable.
    Rows for the visitors in ``suppress`` are excluded.

    Skipped files are logged and listed, with the reason, in ``skipped/run_id=<id>/``. If there are
    no Silver rows, nothing is persisted to Silver and that report goes to the shared folder.
    """
    spark = silver_root.spark
    run_folder = run_folder_name(run_id)
    is_usable = col("reason").isNull()
    is_eligible = is_complete()
    if suppress is None:
        documents = flatten_documents(files)
    else:
        with_visitor_id = flatten_documents(files, ["visitor_id", *SILVER_COLUMNS])
        documents = with_withdrawn_flag(with_visitor_id, suppress)
        is_eligible = is_eligible & ~col("withdrawn")
    observation = Observation()
    # Skipped files go to a separate partition, reusing the first two columns for path and reason.
    output_df = (
        documents.observe(
            observation,
            count("reason").alias("skipped"),
            count_if(is_usable).alias("bronze"),
            count_if(is_usable & is_eligible).alias("silver"),
        )
        .filter(~is_usable | is_eligible)
        .withColumn("usable", is_usable)
        .withColumns(
            {
                "date": when(is_usable, col("date")).otherwise(col("file_path")),
                "continent": coalesce("reason", "continent"),
            }
        )
    )
    with scratch_folder(spark, inside=silver_root) as staging:
        with defaults(spark, _UNSORTED_WRITE_SETTINGS):
            staging.save(
                output_df.select(*SILVER_COLUMNS, "usable"), partitionBy="usable"
            )
        counts = [observation.get[name] for name in ("skipped", "bronze", "silver")]
        skipped_count, bronze_count, silver_count = counts
        log.info(
            "run %s: %d skipped files, %d Bronze rows, %d Silver rows", run_id, *counts
        )

        report = (
            silver_root / SKIPPED / run_folder
            if silver_count
            else resolve_output_folder(spark, None, SKIPPED)
        )
        if skipped_count or report.exists():
            skipped_df = (
                (staging / "usable=false")
                .read(SILVER_SCHEMA)
                .select("date", "continent")
            )
            report_df = report.write(skipped_df.toDF("file_path", "reason"))
            log_names(
                log,
                f"skipped files, all listed in {report}",
                report_df.select("file_path"),
            )
        if not silver_count:
            return SilverRun(
                run_id,
                skipped_count,
                bronze_count,
                0,
                create_empty_df(spark, SILVER_SCHEMA),
            )
        run_table = get_silver_run_table(silver_root, folder)
        run_table.write(run_id, partial(_move_staged_output, staging / "usable=true"))
    return SilverRun(
        run_id,
        skipped_count,
        bronze_count,
        silver_count,
        run_table.read(run_id, SILVER_SCHEMA),
    )


def _move_staged_output(written: Location, target: Location) -> None:
    """Move staged output to ``target``, or rewrite it there if ``target`` already exists.

    The rename only avoids a second write. It need not be atomic, as no reader sees ``target`` yet.
    """
    if target.exists():
        target.save(written.read(SILVER_SCHEMA))
    else:
        written.move_to(target)
        target.mark_complete()


def read_silver(silver_root: Location, folder: str = SNAPSHOTS) -> DataFrame:
    """Read all live runs as one table with a ``run_id`` column for partition pruning."""
    return get_silver_run_table(silver_root, folder).read_all(SILVER_SCHEMA)
