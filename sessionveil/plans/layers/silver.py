"""Jobs that build the Silver layer from Bronze."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    expr,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from sessionveil.functions.clock import utc_day, week_start
from sessionveil.operators.consent import withdrawn_visitors_from_files
from sessionveil.operators.silver import (
    flatten_documents,
    is_complete,
    silver_from_documents,
    silver_from_events,
)
from sessionveil.runs import resolve_run_id, run_id_to_date, run_id_from_date
from sessionveil.schemas import SILVER_COLUMNS
from sessionveil.sinks.evolving_silver import (
    EvolvingSilver,
    extract_rows_with_new_fields,
)
from sessionveil.sinks.session_table import SessionTable
from sessionveil.sinks.silver import get_silver_run_table, write_silver, write_snapshot
from sessionveil.sinks.silver_history import SilverHistory
from sessionveil.sources.bronze import read_bronze_table, read_bronze_writes
from sessionveil.sources.tables import read_table
from sessionveil.storage import resolve_output_folder, scratch_folder


def _read_valid_files(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    flattened = flatten_documents(read_bronze_table(spark, data_dir), columns)
    return flattened.filter("reason IS NULL").select("file_path", *columns)


def normalize_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract device, browser and OS from each document's device field (an object or a string)."""
    return _read_valid_files(spark, data_dir, ["device", "browser", "os"])


def normalize_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract continent and country, defaulting missing fields to 'unknown' but keeping nulls."""
    return _read_valid_files(spark, data_dir, ["continent", "country"])


def flatten_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document into the ten Silver columns, without dropping incomplete rows."""
    return _read_valid_files(spark, data_dir, SILVER_COLUMNS)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver rows from the full Bronze table without writing them."""
    return silver_from_documents(read_bronze_table(spark, data_dir))


def bronze_to_silver_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    honour_consent: bool = False,
) -> DataFrame:
    """Write one run's Silver snapshot of Bronze to ``silver/`` and return its rows.

    ``honour_consent`` excludes visitors who have withdrawn consent, so erased rows do not reappear.
    """
    silver_dir = resolve_output_folder(spark, output_dir, "layers") / "silver"
    files = read_bronze_table(spark, data_dir)
    excluded_visitors = withdrawn_visitors_from_files(files) if honour_consent else None
    return write_silver(
        files, silver_dir, resolve_run_id(run_id), suppress=excluded_visitors
    ).rows


def write_silver_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write a Silver snapshot directly from the broker's typed messages and return its rows."""
    silver_dir = resolve_output_folder(spark, output_dir, "layers") / "silver"
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    return write_snapshot(silver, silver_dir, resolve_run_id(run_id))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's Bronze files by outcome: rejected, dropped for nulls or loaded to Silver."""
    flattened = flatten_documents(
        read_bronze_table(spark, data_dir), ["date", "continent"]
    )
    outcome = expr("""CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN date IS NULL THEN 'null_date'
                WHEN continent IS NULL THEN 'null_continent'
                ELSE 'silver_rows' END""")

    def count_outcome(name: str) -> Column:
        return count_if(col("outcome") == name).alias(name)

    return (
        flattened.withColumn("outcome", outcome)
        .groupBy(utc_day("modified_at").alias("landed_day"))
        .agg(
            F.count("*").alias("files"),
            count_outcome("rejected"),
            count_if(col("outcome") != "rejected").alias("bronze_rows"),
            *map(count_outcome, ("null_date", "null_continent", "silver_rows")),
        )
    )


def silver_session_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert messages in daily batches into a stored table with one row per session."""
    table = SessionTable(
        resolve_output_folder(spark, output_dir, "layers") / "session_table"
    )
    table.merge(read_table(spark, data_dir, "session_events"))
    return table.read()


def _read_writes_with_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read event file writes and add ``week``, the Monday of their UTC arrival week."""
    return read_bronze_writes(spark, data_dir).withColumn(
        "week", week_start(utc_day("arrived_at"))
    )


def silver_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: date | None = None,
) -> DataFrame:
    """Load writes into Silver by week with schema evolution, and return the added columns' values.

    Each value includes its column's type as of its run and across all runs. Later calls process
    only the weeks with new writes, plus the week starting on the Monday given as ``redo``.
    """
    table = EvolvingSilver(
        resolve_output_folder(spark, output_dir, "layers") / "evolving_silver"
    )
    writes = _read_writes_with_week(spark, data_dir)
    loaded_sizes = table.sources()
    sizes = {
        week: f"{count} writes"
        for week, count in writes.groupBy("week").count().collect()
    }
    pending_weeks = [
        week
        for week in sizes
        if week == redo or loaded_sizes.get(run_id_from_date(week)) != sizes[week]
    ]
    with scratch_folder(spark) as staging:
        parsed = extract_rows_with_new_fields(
            writes.filter(col("week").isin(pending_weeks))
        )
        staged = staging.write_partitions(parsed, "week")
        for week in sorted(pending_weeks):
            table.write_run(
                run_id_from_date(week), staged.filter(col("week") == week), sizes[week]
            )
    run_week = run_id_to_date("run_id").alias("run_week")
    values = table.values()
    return values.select(
        "write_id", "column_name", run_week, "run_type", "final_type", "value"
    )


def _build_weekly_versions(writes: DataFrame) -> DataFrame:
    """Return the Silver row for the latest write per path and ``week``.

    ``replaced`` is the week in which that version was superseded.
    """
    silver_row = when(col("reason").isNull() & is_complete(), struct(*SILVER_COLUMNS))
    latest_row = max_by(silver_row, struct("arrived_at", "write_id")).alias("row")
    replaced_week = lead("week").over(Window.partitionBy("file_path").orderBy("week"))
    versions = flatten_documents(writes).groupBy("file_path", "week").agg(latest_row)
    valid_versions = versions.withColumn("replaced", replaced_week).filter(
        "row IS NOT NULL"
    )
    return valid_versions.select("week", "replaced", "row.*")


def silver_snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge weekly Silver snapshots into one versioned table so that old snapshots can be deleted.

    Each week with writes gets one run, named after its Sunday, that captures every file as of the
    end of that week. Returns each Silver row with the run range (``first_run`` to ``last_run``)
    over which its ``copies`` count is constant. Later calls add only weeks after the latest run.
    """
    silver_dir = resolve_output_folder(spark, output_dir, "layers") / "weekly_silver"
    history = SilverHistory(silver_dir / "history")
    week_end = date_add(week_start(utc_day("arrived_at")), 6)
    week_ends = (
        read_table(spark, data_dir, "bronze_writes")
        .select(week_end)
        .distinct()
        .collect()
    )
    latest_run_id = max(history.run_ids(), default="")
    if pending_days := sorted(
        day for (day,) in week_ends if run_id_from_date(day) > latest_run_id
    ):
        with scratch_folder(spark) as staging:
            versions = staging.write(
                _build_weekly_versions(_read_writes_with_week(spark, data_dir))
            )
            for day in pending_days:
                is_superseded = coalesce(col("replaced") <= day, lit(False))
                snapshot = versions.filter((col("week") <= day) & ~is_superseded)
                write_snapshot(snapshot, silver_dir, run_id_from_date(day))
    history.absorb(get_silver_run_table(silver_dir))
    return history.versions().withColumns(
        {c: run_id_to_date(c) for c in ("first_run", "last_run")}
    )
