"""Periodic differentially private (DP) releases that spend their privacy budget only once.

A period is released when a message from a later period arrives, so release timing is assumed to be
public. Each release is published atomically, with its budget record, to ``through=<last period>/``
in Gold. Gold therefore tracks publication progress itself, and a restart or replay cannot publish a
second noise sample. Exact counts stay under ``state``. Message ids and counters are evicted from
the state store one day after their period is released.
"""

from __future__ import annotations

import json
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from sessionveil.functions.clock import (
    CALENDAR_START,
    CALENDAR_WEEKS,
    DAY_SECONDS,
    HOUR_SECONDS,
    interval_index,
    day_start_epoch_seconds,
    utc_day,
)
from sessionveil.privacy import (
    DEFAULT_BUDGET,
    PURE_BUDGET,
    Budget,
    Noise,
    PrivateAggregation,
)
from sessionveil.privacy.continual import CounterTree
from sessionveil.sources.backlog import open_table_backlog
from sessionveil.sources.tables import read_table, stream_table
from sessionveil.storage import Location, create_empty_df, resolve_output_folder
from sessionveil.streaming.runner import LiveTable

_THROUGH_PREFIX = "through="
# Must cover the longest period so that state is not evicted before it is released.
_DEDUP_WATERMARK_DELAY = "1 day"
_RELEASE_INPUT_SCHEMA = "message_id bigint, enqueued_at timestamp, visit_date string, geo struct<continent: string>"


def _count_messages_per_period(events: DataFrame, period_seconds: int) -> DataFrame:
    """Count distinct messages per continent and UTC period, with the period start in ``begins``.

    Spark's initial watermark treats timestamps up to the Unix epoch as late. The watermark thus
    uses a ``clock`` column clamped to after the epoch, and the actual period is a separate key.
    """
    period_start = timestamp_seconds(
        interval_index("enqueued_at", period_seconds) * period_seconds
    ).alias("begins")
    clamped_time = greatest("enqueued_at", timestamp_seconds(lit(DAY_SECONDS))).alias(
        "clock"
    )
    return (
        events.select("message_id", period_start, clamped_time, "geo.continent")
        .withWatermark("clock", _DEDUP_WATERMARK_DELAY)
        .dropDuplicates(["message_id", "clock"])
        .groupBy(window("clock", f"{period_seconds} seconds"), "begins", "continent")
        .agg(count("*").alias("rows"))
        .drop("window")
    )


class ReleaseSeries:
    """A series of releases in one Gold folder, with names that sort chronologically."""

    def __init__(self, gold: Location, schema: str):
        self._gold = gold
        self._schema = schema

    def last(self) -> str | None:
        names = self._gold.names(_THROUGH_PREFIX)
        return names[-1].removeprefix(_THROUGH_PREFIX) if names else None

    def publish(self, last_period: str, df: DataFrame, budget_record: dict) -> None:
        def write_release(folder: Location) -> None:
            (folder / "values").save(df)
            (folder / "budget.json").write_text(json.dumps(budget_record) + "\n")

        self._gold.publish_once(_THROUGH_PREFIX + last_period, write_release)

    def read(self) -> DataFrame:
        spark = self._gold.spark
        if self.last() is None:
            return create_empty_df(spark, self._schema)
        return spark.read.schema(self._schema).parquet(
            f"{self._gold}/{_THROUGH_PREFIX}*/values"
        )


class DailyRelease:
    """Publish daily DP message counts per continent, once for each completed day.

    Each message belongs to one day, so by parallel composition the whole series costs one day's
    budget. Late messages for a day that has already been released are never published.
    """

    def __init__(
        self, gold: Location, state: Location, budget: Budget = DEFAULT_BUDGET
    ):
        self._keys = ["release_day", "continent"]
        key_schema = "release_day date, continent string"
        self._series = ReleaseSeries(gold, f"{key_schema}, dp_count double")
        self._counts = LiveTable(state, f"{key_schema}, rows bigint", self._keys)
        self._budget = budget

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        valid_events = events.filter(
            "visit_date IS NOT NULL AND geo.continent IS NOT NULL"
        )
        counts = _count_messages_per_period(valid_events, DAY_SECONDS).select(
            utc_day("begins").alias("release_day"), "continent", "rows"
        )
        return self._counts.start(counts, every, lambda: self._release(open_days=1))

    def close(self) -> None:
        """Release the final day. Call this only after the stream has ended permanently."""
        self._release(open_days=0)

    def read(self) -> DataFrame:
        return self._series.read()

    def _release(self, open_days: int) -> None:
        counts = self._counts.read()
        day = col("release_day")
        if last_released := self._series.last():
            counts = counts.filter(day > date.fromisoformat(last_released))
        min_day, max_day = counts.agg(F.min(day), F.max(day)).first()
        if (
            min_day is None
            or (cutoff_day := max_day - timedelta(days=open_days)) < min_day
        ):
            return
        pending_df = counts.filter(day <= cutoff_day).withColumn("units", col("rows"))
        noisy_df = PrivateAggregation(self._keys, budget=self._budget).release(
            pending_df, Noise()
        )
        self._series.publish(
            cutoff_day.isoformat(),
            noisy_df.filter("released").select(*self._keys, "dp_count"),
            {
                "after_day": last_released,
                "last_day": cutoff_day.isoformat(),
                "epsilon": self._budget.epsilon,
                "delta": self._budget.delta,
            },
        )


class RunningTotals:
    """Publish DP running message totals for every public continent and hour of a public calendar.

    The whole series costs ``epsilon`` once. Messages before the first hour count towards that hour.
    """

    def __init__(
        self,
        gold: Location,
        state: Location,
        continents: DataFrame,
        *,
        first_day: date = CALENDAR_START,
        hours: int = CALENDAR_WEEKS * 7 * 24,
        epsilon: float = PURE_BUDGET.epsilon,
    ):
        self._series = ReleaseSeries(
            gold,
            "hour_end timestamp, continent string, step int, dp_node double, dp_total double",
        )
        self._counts = LiveTable(
            state,
            "begins timestamp, continent string, rows bigint",
            ["begins", "continent"],
        )
        self._continents = continents.select("continent").distinct()
        self._begins = day_start_epoch_seconds(first_day)
        self._tree = CounterTree(hours, epsilon)

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        counts = _count_messages_per_period(events, HOUR_SECONDS)
        return self._counts.start(counts, every, self._release_finished_hours)

    def close(self) -> None:
        """Release the remaining hours. Call this only after the stream has ended permanently."""
        self._release(self._tree.horizon)

    def read(self) -> DataFrame:
        return self._series.read().select("hour_end", "continent", "dp_total")

    def _steps(self) -> DataFrame:
        hour = floor((unix_seconds("begins") - self._begins) / HOUR_SECONDS) + 1
        # Hours past the horizon share one overflow step, which only signals the calendar's end.
        step = least(greatest(hour, lit(1)), lit(self._tree.horizon + 1))
        by_step = self._counts.read().groupBy("continent", step.alias("step"))
        return by_step.agg(F.sum("rows").alias("rows"))

    def _release_finished_hours(self) -> None:
        current_step = self._steps().agg(F.max("step")).first()[0]
        self._release((current_step or 1) - 1)

    def _release(self, last_step: int) -> None:
        steps = range(int(self._series.last() or 0) + 1, last_step + 1)
        if not steps:
            return
        new_nodes = self._tree.draw_nodes(
            self._steps(), self._continents, steps, Noise()
        )
        nodes = new_nodes.unionByName(self._series.read().select(*new_nodes.columns))
        hour_end = timestamp_seconds(
            col("step").cast("bigint") * HOUR_SECONDS + self._begins
        )
        self._series.publish(
            f"{last_step:06d}",
            self._tree.totals(nodes, steps).withColumn("hour_end", hour_end),
            {
                "first_hour": steps[0],
                "last_hour": last_step,
                "series_epsilon": self._tree.epsilon,
            },
        )


def _stream_message_backlog(data_dir: str, state: Location) -> DataFrame:
    """Stream the broker backlog in bounded batches, ordered so that no period is released early."""
    if backlog := open_table_backlog(
        data_dir, "session_events", "enqueued_at", state, _RELEASE_INPUT_SCHEMA
    ):
        return backlog.keys(copies_by="message_id")
    return stream_table(state.spark, data_dir, "session_events")


def dp_daily_release_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ended: bool = True,
) -> DataFrame:
    """Release each day's DP counts once, so refreshes never spend budget on a session again.

    Pass ``ended=False`` to keep the last day open while more messages may arrive.
    """
    output = resolve_output_folder(spark, output_dir, "releases")
    state = output / "state" / "daily_sessions"
    release = DailyRelease(output / "gold" / "daily_sessions", state)
    release.start(_stream_message_backlog(data_dir, state)).awaitTermination()
    if ended:
        release.close()
    return release.read()


def dp_running_total_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ended: bool = True,
) -> DataFrame:
    """Publish hourly DP running totals per continent under a single privacy budget.

    Pass ``ended=False`` to keep the remaining hours open while more messages may arrive.
    """
    output = resolve_output_folder(spark, output_dir, "releases")
    state = output / "state" / "running_totals"
    countries = read_table(spark, data_dir, "geo_countries")
    totals = RunningTotals(output / "gold" / "running_totals", state, countries)
    totals.start(_stream_message_backlog(data_dir, state)).awaitTermination()
    if ended:
        totals.close()
    return totals.read()
