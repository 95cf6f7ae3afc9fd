"""Jobs that build the Gold layer."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    current_timestamp,
    inline,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from sessionveil.functions.clock import utc_day
from sessionveil.operators.consent import withdrawn_visitors_from_files
from sessionveil.operators.exports import accept_summaries
from sessionveil.operators.sessions import assign_visit_numbers
from sessionveil.operators.silver import silver_from_events
from sessionveil.plans.reports.baselines import avg_pages_by_browser
from sessionveil.privacy import DEFAULT_BUDGET, Budget
from sessionveil.privacy.analyses import (
    ANALYSES,
    RESULTS_SCHEMA,
    SESSIONS_BY_CONTINENT,
    compute_gold_results,
    compute_gold_totals,
)
from sessionveil.runs import resolve_run_id, run_folder_name
from sessionveil.sinks.gold import GoldStore
from sessionveil.sinks.json_array import read_json_array, write_json_array
from sessionveil.sinks.messages import to_bronze_files
from sessionveil.sinks.silver import write_silver
from sessionveil.sources.bronze import EVENTS_FOLDER, read_bronze, read_bronze_table
from sessionveil.sources.exports import read_export_table
from sessionveil.sources.tables import read_table, repartition_small_scan
from sessionveil.storage import (
    Location,
    checkpoint,
    create_empty_df,
    resolve_output_folder,
    scratch_folder,
)

log = logging.getLogger(__name__)


def run_bronze_to_gold(
    spark: SparkSession,
    bronze: str | DataFrame,
    silver_dir: str,
    gold_dir: str,
    *,
    layout: str = "files",
    run_id: str | None = None,
    include_exact: bool = True,
    budget: Budget = DEFAULT_BUDGET,
    honour_consent: bool = False,
) -> DataFrame:
    """Run the main batch job: build a Silver snapshot from Bronze, then both Gold analyses.

    ``bronze`` is either the path to a store in the given ``layout`` or a DataFrame of its files.
    Both layers use the same run id, and other runs are not modified. Nothing is written if Silver
    is empty. With ``honour_consent``, visitors who have withdrawn consent are excluded from both
    layers. Returns the stored Gold rows.

    By default, Gold includes exact values alongside the DP values to show their error, so it must
    stay internal. With ``include_exact=False`` it is safe to share, and rerunning a completed run
    leaves both layers unchanged.
    """
    if not (bronze and silver_dir and gold_dir):
        raise ValueError("the Bronze, Silver and Gold locations are all required")
    run_id = resolve_run_id(run_id)
    store = GoldStore(spark, gold_dir, include_exact=include_exact)
    if not include_exact and store.has_run(run_id):
        return store.read(run_id)
    files = (
        bronze if isinstance(bronze, DataFrame) else read_bronze(spark, bronze, layout)
    )

    excluded_visitors = withdrawn_visitors_from_files(files) if honour_consent else None
    run = write_silver(
        files, Location(spark, silver_dir), run_id, suppress=excluded_visitors
    )
    if not run.silver_rows:
        log.warning("run %s has no Silver row, so nothing was written", run_id)
        empty_df = create_empty_df(spark, RESULTS_SCHEMA)
        return (
            empty_df
            if include_exact
            else empty_df.select("analysis", "group_key", "dp_value")
        )

    write = store.overwrite if include_exact else store.publish
    write(run_id, compute_gold_results(compute_gold_totals(run.rows), budget), budget)
    return store.read(run_id)


def bronze_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the main job on the ``bronze_files`` table, writing to ``silver/`` and ``gold/``."""
    output = resolve_output_folder(spark, output_dir, "layers")
    files = read_bronze_table(spark, data_dir)
    return run_bronze_to_gold(
        spark, files, f"{output}/silver", f"{output}/gold", run_id=run_id
    )


def export_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from export through Bronze, Silver and Gold, without resampling.

    Each accepted session is counted once. Logs the row count of each layer.
    """
    output = resolve_output_folder(spark, output_dir, "layers")
    bronze_dir = output / "export_bronze"
    with scratch_folder(spark) as staging:
        sessions = accept_summaries(
            read_export_table(spark, data_dir), staging, output / "refused"
        )
        accepted_count = sessions.count()
        log.info("%d sessions accepted from the export", accepted_count)
        numbered = assign_visit_numbers(sessions, "line_id", total=accepted_count)
        messages = to_bronze_files(numbered, "line_id", current_timestamp())
        (bronze_dir / EVENTS_FOLDER).save(messages)

    files = repartition_small_scan(
        read_bronze(spark, bronze_dir.uri, "packed"), "file_path"
    )
    gold = run_bronze_to_gold(
        spark, files, f"{output}/silver", f"{output}/gold", run_id=run_id
    )
    log.info("%d Gold rows", gold.count())
    return gold.select("analysis", "group_key", "raw_value", "dp_value")


def private_gold_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    budget: Budget = DEFAULT_BUDGET,
) -> DataFrame:
    """Publish a shareable Gold release containing only DP values, and record the budget spent.

    Rerunning a completed ``run_id`` returns the existing release without sampling new noise or
    spending more budget.
    """
    run_id = resolve_run_id(run_id)
    gold_dir = resolve_output_folder(spark, output_dir, "layers") / "shared_gold"
    store = GoldStore(spark, gold_dir.uri, include_exact=False)
    silver = silver_from_events(read_table(spark, data_dir, "session_events"))
    store.publish(
        run_id, compute_gold_results(compute_gold_totals(silver), budget), budget
    )
    return store.read(run_id).join(store.spending(run_id).drop("run_id"), "analysis")


def write_gold_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the exact browser baseline to ``baselines/`` in Gold's format and read it back."""
    baselines_dir = resolve_output_folder(spark, output_dir, "layers") / "baselines"
    target = (
        baselines_dir
        / run_folder_name(resolve_run_id(run_id))
        / "avg_pages_by_browser.json"
    )
    records = avg_pages_by_browser(spark, data_dir)
    write_json_array(records, "browser", target)
    return read_json_array(target, records.schema)


def gold_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: date | None = None,
) -> DataFrame:
    """Backfill the exact Gold values as of the end of each past day, partitioned by day.

    The input is scanned once to compute daily totals. Each running total is then forward-filled
    until its group next changes. If ``redo`` is given, only that day's partition is written.
    """
    silver = silver_from_events(
        read_table(spark, data_dir, "session_events"), ["enqueued_at"]
    )
    group_structs = (
        struct(
            lit(analysis.name).alias("analysis"), col(analysis.key).alias("group_key")
        )
        for analysis in ANALYSES
    )
    daily_totals = checkpoint(
        silver.withColumn("day", utc_day("enqueued_at"))
        .select("day", "total_time_on_page", inline(array(*group_structs)))
        .groupBy("analysis", "group_key", "day")
        .agg(
            count("*").alias("added"),
            count("total_time_on_page").alias("timed"),
            F.sum(col("total_time_on_page").cast("double")).alias("time"),
        )
    )
    all_days = daily_totals.agg(collect_set("day")).scalar()

    window = Window.partitionBy("analysis", "group_key").orderBy("day")
    cumulative_sessions = F.sum("added").over(window)
    mean_time = try_divide(F.sum("time").over(window), F.sum("timed").over(window))
    is_count = col("analysis") == SESSIONS_BY_CONTINENT.name
    history = (
        daily_totals.withColumns(
            {
                "sessions": cumulative_sessions,
                "raw_value": when(is_count, cumulative_sessions).otherwise(mean_time),
                "next_change": lead("day").over(window),
            }
        )
        .withColumn("days", all_days)
        .selectExpr(
            "explode(filter(days, d -> d >= day AND (d < next_change) IS NOT FALSE)) AS as_of_day",
            "*",
        )
        .selectExpr(
            "as_of_day",
            "analysis",
            "group_key",
            "sessions",
            "IF(as_of_day = day, added, 0) AS new_sessions",
            "raw_value",
        )
    )
    if redo:
        history = history.filter(col("as_of_day") == redo)
    history_dir = resolve_output_folder(spark, output_dir, "layers") / "gold_history"
    return history_dir.write_partitions(history, "as_of_day")
