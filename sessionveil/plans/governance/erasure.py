"""Erase stored Silver data for visitors who have withdrawn consent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from sessionveil.functions.values import sum_or_zero
from sessionveil.operators.consent import with_withdrawn_flag, withdrawn_visitors
from sessionveil.operators.silver import flatten_documents, is_complete
from sessionveil.runs import new_run_id
from sessionveil.schemas import SILVER_COLUMNS
from sessionveil.sinks.silver import get_silver_run_table, write_snapshot
from sessionveil.sources.bronze import read_bronze_table
from sessionveil.storage import (
    Location,
    checkpoint,
    resolve_output_folder,
    scratch_folder,
)

log = logging.getLogger(__name__)

_GROUP_KEYS = ["date", "continent"]


def erase_withdrawn_visitors(files: DataFrame, silver_dir: Location) -> DataFrame:
    """Rebuild the current Silver snapshot, excluding visitors who have withdrawn consent.

    Silver has no visitor ids, so stored snapshots cannot be filtered and rows are recomputed from
    Bronze. If any rows are erased, the latest active run is overwritten atomically. All other runs
    are then marked as withdrawn and their folders are logged: **erasure is complete only after the
    table owner deletes those folders**. Rerunning completes an interrupted erasure. If no rows are
    erased or no run is active, a new run is written. Later runs exclude the erased rows only if
    ``honour_consent`` is set.

    Returns, per date and continent, the original session count, the erased session and visitor
    counts, and the remaining sessions and total time read back from the stored snapshot.
    """
    snapshots = get_silver_run_table(silver_dir)
    with scratch_folder(silver_dir.spark) as staging:
        flattened = flatten_documents(files, ["visitor_id", "consent", *SILVER_COLUMNS])
        documents = staging.write(flattened.filter("reason IS NULL").drop("reason"))
        flagged = with_withdrawn_flag(
            documents.filter(is_complete()), withdrawn_visitors(documents)
        )
        erasure_counts = checkpoint(
            flagged.groupBy(*_GROUP_KEYS).agg(
                count("*").alias("sessions_before"),
                count_if("withdrawn").alias("erased_sessions"),
                expr(
                    "count(DISTINCT IF(withdrawn, visitor_id, NULL)) AS erased_visitors"
                ),
            )
        )
        has_erasures = not erasure_counts.filter("erased_sessions > 0").isEmpty()
        replaced_run_id = snapshots.newest() if has_erasures else None
        run_id = replaced_run_id or new_run_id(
            after=max(snapshots.all_run_ids(), default=None)
        )
        retained = write_snapshot(flagged.filter("NOT withdrawn"), silver_dir, run_id)
    if has_erasures:
        snapshots.withdraw_others(run_id)
        for folder in snapshots.removable():
            log.warning(
                "%s may still hold erased rows; remove it to finish the erasure", folder
            )
    retained_totals = retained.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("sessions_after"),
        sum_or_zero("total_time_on_page").alias("time_after"),
    )
    return checkpoint(
        erasure_counts.join(retained_totals, _GROUP_KEYS, "left").fillna(0)
    )


def visitor_erasure_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase withdrawn visitors' full history from ``silver/`` and return the erasure report."""
    silver_dir = resolve_output_folder(spark, output_dir, "layers") / "silver"
    return erase_withdrawn_visitors(read_bronze_table(spark, data_dir), silver_dir)
