"""Streaming session deduplication, contribution bounding and hourly traffic aggregation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    min_by,
    sort_array,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sessionveil.functions import with_computed_once
from sessionveil.functions.clock import DAY_SECONDS, HOUR_SECONDS, MICROS_PER_SECOND
from sessionveil.functions.values import all_not_null, sum_or_zero, whole_number
from sessionveil.operators.ordered import first_per_group
from sessionveil.schemas import TABLE_SCHEMAS
from sessionveil.sinks.versioned import VersionedTable
from sessionveil.sources.backlog import OrderedBacklog, open_table_backlog
from sessionveil.sources.tables import create_file_stream_reader, stream_table
from sessionveil.storage import Location, resolve_output_folder, scratch_folder
from sessionveil.streaming.runner import (
    batch_folder,
    count_rows_per_key,
    skip_batch,
    start,
    with_key_totals,
)
from sessionveil.streaming.seen import SeenIds

ARRIVALS_SCHEMA = "arrival_seq bigint, visitor_id string, visit_date string"
ADMITTED_SCHEMA = f"{ARRIVALS_SCHEMA}, group_no int, row_no int"
_CANDIDATES_SCHEMA = f"{ARRIVALS_SCHEMA}, opened bigint, row_no int"
_SESSION_KEYS = ["visitor_id", "visit_id", "own_session"]
_VISITOR_DAY_KEYS = ["visitor_id", "visit_date"]
HOURLY_TRAFFIC_SCHEMA = (
    "hour_start timestamp, continent string, sessions bigint, late_sessions bigint,"
    " pageviews bigint, total_time bigint"
)
# Start times outside this range of epoch seconds are treated as invalid.
START_TIME_BOUNDS = (0, 4_000_000_000)


def _add_session_key(events: DataFrame) -> DataFrame:
    is_missing_id = col("visitor_id").isNull() | col("visit_id").isNull()
    return events.withColumn("own_session", when(is_missing_id, col("message_id")))


def _start_dedup_query(
    stream: DataFrame,
    get_messages_and_totals: Callable[[DataFrame, int], DataFrame],
    location: Location,
    every: str | None,
) -> StreamingQuery:
    def append_batch(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(location / "sessions", batch_id)
        if folder.is_complete():
            skip_batch(batch)
            return
        combined_df = get_messages_and_totals(batch, batch_id)
        message = struct(*combined_df.drop("own_session", "rows_so_far").columns)
        sessions = combined_df.groupBy(*_SESSION_KEYS).agg(
            min_by(message, "message_id").alias("first"),
            (count("message_id") == F.max("rows_so_far")).alias("is_new"),
        )
        folder.save(sessions.filter("is_new").select("first.*"))

    return start(
        stream.writeStream.outputMode("update").foreachBatch(append_batch),
        location,
        every,
    )


def start_deduplication(
    events: DataFrame, location: Location, every: str | None = None
) -> StreamingQuery:
    """Append each session's first message to ``sessions/``, dropping duplicates however late.

    A message without a visitor or visit id is treated as its own session. Unlike ``dropDuplicates``,
    which picks an arbitrary message within a batch, this keeps the smallest ``message_id``. A
    session is new if its row count in the batch equals its running count.
    """
    combined_df = with_key_totals(_add_session_key(events), _SESSION_KEYS)
    return _start_dedup_query(combined_df, lambda batch, _: batch, location, every)


def start_backlog_deduplication(
    backlog: OrderedBacklog, location: Location, every: str | None = None
) -> StreamingQuery:
    """Like ``start_deduplication``, but read a table in bounded batches ordered by ``message_id``.

    Only ids are streamed, to maintain the counts. Full messages are read directly from the source.
    """

    def union_with_messages(totals: DataFrame, batch_id: int) -> DataFrame:
        return _add_session_key(backlog.rows(batch_id)).unionByName(
            totals, allowMissingColumns=True
        )

    ids = _add_session_key(backlog.keys("message_id", "visitor_id", "visit_id"))
    return _start_dedup_query(
        count_rows_per_key(ids, _SESSION_KEYS), union_with_messages, location, every
    )


def dedupe_sessions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate sessions repeated by the feed or redelivered by the broker."""
    location = resolve_output_folder(spark, output_dir, "sessions") / "deduplicated"
    if backlog := open_table_backlog(
        data_dir, "session_events", "message_id", location
    ):
        start_backlog_deduplication(backlog, location).awaitTermination()
    else:
        events = stream_table(spark, data_dir, "session_events")
        start_deduplication(events, location).awaitTermination()
    deduped_df = (location / "sessions").read(
        TABLE_SCHEMAS["session_events"], recursive=True
    )
    return deduped_df.select(
        "message_id",
        "visitor_id",
        "visit_id",
        "enqueued_at",
        "visit_number",
        "summary.total_time_on_page",
    )


class ContributionLimiter:
    """Limit each visitor to their first days and first sessions per day. Admission is final.

    Two queries track contributions in keyed state, so a batch reads history only for its own keys.
    The first writes the first rows per visitor and day to ``candidates/``. The second reads that
    reduced set, ranks each visitor's days by first arrival, and appends to ``admitted/``.

    Use either ``start`` or ``drain`` for a given location, as their checkpoints are incompatible.
    """

    def __init__(self, location: Location, max_groups: int = 3, max_rows: int = 2):
        self._location = location
        self._candidates = location / "candidates"
        self._admitted = location / "admitted"
        self._max_groups = max_groups
        self._max_rows = max_rows

    def start(
        self, sessions: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start both queries. Without ``every``, block until the first one finishes."""
        row_limit_query = self._limit_rows(sessions, every)
        if not every:
            row_limit_query.awaitTermination()
        reader = create_file_stream_reader(self._location.spark).schema(
            _CANDIDATES_SCHEMA
        )
        candidates = reader.parquet(self._candidates.uri, recursiveFileLookup=True)
        return [row_limit_query, self._limit_days(candidates, every)]

    def drain(self, sessions: OrderedBacklog) -> None:
        """Run both queries over a backlog in bounded batches, ordered by ``arrival_seq``.

        Candidates can be split into batches anywhere, since a day's first row precedes its others.
        """
        self._limit_rows(
            sessions.keys("arrival_seq", *_VISITOR_DAY_KEYS), None
        ).awaitTermination()
        state = self._location / "progress" / "backlog"
        candidates = OrderedBacklog(
            self._candidates, _CANDIDATES_SCHEMA, "arrival_seq", state
        )
        candidates.admit()
        self._limit_days(candidates.keys(), None).awaitTermination()

    def read(self) -> DataFrame:
        return self._admitted.read(ADMITTED_SCHEMA, recursive=True)

    def _limit_rows(self, sessions: DataFrame, every: str | None) -> StreamingQuery:
        arrivals = sessions.filter(all_not_null(*_VISITOR_DAY_KEYS)).select(
            "arrival_seq", *_VISITOR_DAY_KEYS
        )
        daily_stats = arrivals.groupBy(*_VISITOR_DAY_KEYS).agg(
            count("*").alias("rows_so_far"), F.min("arrival_seq").alias("opened")
        )
        self._candidates.mark_complete()
        return self._start(arrivals, daily_stats, self._first_rows, "candidates", every)

    def _limit_days(self, candidates: DataFrame, every: str | None) -> StreamingQuery:
        first_days = F.slice(sort_array(collect_set("opened")), 1, self._max_groups)
        visitors = candidates.groupBy("visitor_id").agg(first_days.alias("first_days"))
        return self._start(
            candidates, visitors, _limit_days_per_visitor, "admitted", every
        )

    def _start(
        self,
        stream: DataFrame,
        totals: DataFrame,
        filter_batch: Callable[[DataFrame], DataFrame],
        table_name: str,
        every: str | None,
    ) -> StreamingQuery:
        """Union each batch with its key totals, apply ``filter_batch`` and append the result."""
        table = self._location / table_name

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            def write_filtered(folder: Location) -> None:
                with scratch_folder(table.spark) as staging:
                    folder.save(filter_batch(staging.write(batch)))

            if not table.publish_once(f"batch_id={batch_id}", write_filtered):
                skip_batch(batch)

        combined_df = stream.unionByName(totals, allowMissingColumns=True)
        progress_dir = self._location / "progress" / table_name
        return start(
            combined_df.writeStream.outputMode("update").foreachBatch(append_batch),
            progress_dir,
            every,
        )

    def _first_rows(self, batch: DataFrame) -> DataFrame:
        daily_stats = batch.groupBy(*_VISITOR_DAY_KEYS).agg(
            (F.max("rows_so_far") - count("arrival_seq")).alias("before"),
            F.max("opened").alias("opened"),
        )
        arrivals = batch.filter("arrival_seq IS NOT NULL").select(
            "arrival_seq", *_VISITOR_DAY_KEYS
        )
        return (
            first_per_group(
                arrivals, _VISITOR_DAY_KEYS, ["arrival_seq"], self._max_rows
            )
            .join(daily_stats, _VISITOR_DAY_KEYS)
            .filter(col("before") + col("position") <= self._max_rows)
            .selectExpr(
                "arrival_seq",
                *_VISITOR_DAY_KEYS,
                "opened",
                "int(before + position) AS row_no",
            )
        )


def _limit_days_per_visitor(batch: DataFrame) -> DataFrame:
    is_aggregate = col("arrival_seq").isNull()
    allowed_days = batch.filter(is_aggregate).selectExpr(
        "visitor_id", "posexplode(first_days) AS (n, opened)"
    )
    admitted_df = batch.filter(~is_aggregate).join(
        allowed_days, ["visitor_id", "opened"]
    )
    return admitted_df.selectExpr(
        "arrival_seq", *_VISITOR_DAY_KEYS, "n + 1 AS group_no", "row_no"
    )


def bound_contributions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return sessions within each visitor's contribution bounds: three days, two sessions per day.

    Downstream differentially private releases can use them without rescanning history.
    """
    location = resolve_output_folder(spark, output_dir, "sessions") / "contributions"
    limiter = ContributionLimiter(location)
    if backlog := open_table_backlog(
        data_dir, "raw_sessions", "arrival_seq", location, ARRIVALS_SCHEMA
    ):
        limiter.drain(backlog)
    else:
        for query in limiter.start(stream_table(spark, data_dir, "raw_sessions")):
            query.awaitTermination()
    return limiter.read()


def _merge_hourly_totals(parts: DataFrame) -> DataFrame:
    metric_columns = ("sessions", "late_sessions", "pageviews", "total_time")
    by_hour = parts.groupBy("hour_start", "continent")
    return by_hour.agg(*(sum_or_zero(name).alias(name) for name in metric_columns))


class HourlyTraffic:
    """Aggregate messages by continent and session start hour, counting late ones separately.

    Lateness depends on the message's timestamps, not on processing order. The table is small,
    so every batch writes a full snapshot.
    """

    def __init__(self, location: Location, late_after_seconds: int = DAY_SECONDS):
        self._seen = SeenIds(location)
        self._late_after = late_after_seconds * MICROS_PER_SECOND
        self._hours = VersionedTable(
            location, HOURLY_TRAFFIC_SCHEMA, _merge_hourly_totals, snapshot_every=1
        )

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        def commit_totals(new_messages: DataFrame, batch_id: int) -> None:
            self._hours.commit(batch_id, _merge_hourly_totals(new_messages))

        start_time = col("started")
        is_on_time = (
            unix_micros("enqueued_at") - start_time * MICROS_PER_SECOND
            <= self._late_after
        )
        messages = (
            with_computed_once(events, "started", whole_number("visit_start_time"))
            .filter(
                start_time.between(*START_TIME_BOUNDS)
                & col("geo.continent").isNotNull()
            )
            .select(
                "message_id",
                timestamp_seconds(start_time - start_time % HOUR_SECONDS).alias(
                    "hour_start"
                ),
                "geo.continent",
                is_on_time.cast("bigint").alias("sessions"),
                (~is_on_time).cast("bigint").alias("late_sessions"),
                when(is_on_time, col("summary.num_pageviews")).alias("pageviews"),
                when(is_on_time, col("summary.total_time_on_page")).alias("total_time"),
            )
        )
        return self._seen.start(messages, commit_totals, every)

    def read(self) -> DataFrame:
        return self._hours.read()


def hourly_traffic_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update and return the table of hourly traffic per continent."""
    table = HourlyTraffic(
        resolve_output_folder(spark, output_dir, "traffic") / "hourly"
    )
    events = stream_table(spark, data_dir, "session_events", any_order=True)
    table.start(events).awaitTermination()
    return table.read()
