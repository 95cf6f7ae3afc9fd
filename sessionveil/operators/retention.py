"""Weekly visitor cohorts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sessionveil.functions import with_computed_once
from sessionveil.functions.clock import week_start, weeks_between
from sessionveil.functions.values import all_not_null, parse_yyyymmdd


def cohort_activity(
    events: DataFrame, week_range: tuple[date, date] | None = None
) -> DataFrame:
    """Return one row per visitor and active week, with ``cohort_week`` and ``weeks_later``.

    A visitor's cohort is their first active week. ``week_range`` optionally gives the Mondays of
    the first and last week. Activity outside those weeks is ignored, even for cohort assignment.
    """
    with_week = with_computed_once(
        events, "week", week_start(parse_yyyymmdd("visit_date"))
    )
    activity = with_week.select("visitor_id", "week")
    if week_range:
        activity = activity.filter(col("week").between(*week_range))
    # After deduplication, even the most active visitor has only one row per calendar week.
    cohort_week = F.min("week").over(Window.partitionBy("visitor_id"))
    return (
        activity.filter(all_not_null("visitor_id", "week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .select(
            "visitor_id",
            "cohort_week",
            weeks_between("cohort_week", "week").alias("weeks_later"),
        )
    )
