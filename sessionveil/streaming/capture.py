"""Change data capture for Bronze: log new and overwritten files, live or from a write history."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from sessionveil.functions.clock import interval_index
from sessionveil.operators.ordered import OrderedGroups, latest_per_key
from sessionveil.schemas import TABLE_SCHEMAS
from sessionveil.sinks.change_log import ChangeLog, content_bytes
from sessionveil.sources.backlog import OrderedBacklog
from sessionveil.sources.bronze import EVENTS_FOLDER, is_event_file
from sessionveil.sources.file_index import COLUMNS, has_file_changed, stamp
from sessionveil.storage import Location, resolve_output_folder
from sessionveil.streaming.runner import run_periodically, start

POLL_SECONDS = 30

_POLLED_WRITES_SCHEMA = (
    f"{TABLE_SCHEMAS['bronze_writes']}, content_bytes bigint, poll bigint"
)
_EARLIEST_POLL = "_earliest_poll"
_MIN_POLL = -(2**63)


def watch_store(
    store: Location,
    change_log: ChangeLog,
    every: str = f"{POLL_SECONDS} seconds",
    get_folders: Callable[[], Sequence[str]] = lambda: [EVENTS_FOLDER],
) -> StreamingQuery:
    """Start a query that polls a live store. ``get_folders`` returns the folders for each poll."""
    return run_periodically(
        store.spark, lambda: change_log.poll(store, get_folders()), every
    )


class HistoryReplay:
    """Replay a write history and log the changes that polling every ``POLL_SECONDS`` would detect.

    A poll sees each path's latest write that arrived strictly before it, so writes superseded
    between two polls are never seen. A poll's writes may span batches, so the last poll of a batch
    stays open, buffered under ``state``, until a later write arrives or the replay is closed. A
    late write whose poll has already closed is assigned to the next poll.
    """

    def __init__(self, change_log: ChangeLog, state: Location):
        self._changes = change_log
        self._state = state
        self._open = state / "open"

    def start(
        self, backlog: OrderedBacklog, every: str | None = None
    ) -> StreamingQuery:
        """Replay the batches admitted by ``backlog``, which must be ordered by ``arrived_at``."""

        def replay_batch(_: DataFrame, batch_id: int) -> None:
            self._replay(backlog.rows(batch_id), batch_id)

        return start(
            backlog.batches().writeStream.foreachBatch(replay_batch), self._state, every
        )

    def close(self) -> None:
        """Close the open poll and flush its changes to the log."""
        for name in self._open.names("0")[-1:]:
            buffered_df = (self._open / name).read(_POLLED_WRITES_SCHEMA)
            if (poll := buffered_df.agg(F.max("poll")).first()[0]) is not None:
                (
                    self._open / name / f"{_EARLIEST_POLL}={poll + POLL_SECONDS}"
                ).write_text("")
                self._record(buffered_df)

    def _replay(self, writes_df: DataFrame, batch_id: int) -> None:
        previous_state = self._open / f"{batch_id - 1:010d}"
        poll_markers = (
            int(name.partition("=")[2]) for name in previous_state.names(_EARLIEST_POLL)
        )
        earliest_poll = lit(max(poll_markers, default=None)).cast("bigint")
        scheduled_poll = (interval_index("arrived_at", POLL_SECONDS) + 1) * POLL_SECONDS
        polled_df = (
            writes_df.filter(is_event_file())
            .withColumns(
                {
                    "content_bytes": content_bytes(),
                    "poll": greatest(scheduled_poll, earliest_poll),
                }
            )
            .unionByName(previous_state.read(_POLLED_WRITES_SCHEMA))
        )
        latest_poll = polled_df.agg(greatest(F.max("poll"), earliest_poll)).first()[0]

        def commit_batch(folder: Location) -> None:
            self._record(polled_df.filter(col("poll") < latest_poll))
            folder.save(polled_df.filter(col("poll") == latest_poll))
            (folder / f"{_EARLIEST_POLL}={latest_poll}").write_text("")

        if latest_poll is not None:
            self._open.publish_once(f"{batch_id:010d}", commit_batch)

    def _record(self, polled_df: DataFrame) -> None:
        """Log the changes in completed polls. File contents are joined last, to changes only."""
        if (last_logged_poll := self._changes.last_poll()) is not None:
            polled_df = polled_df.filter(col("poll") > last_logged_poll)
        arrival = struct("arrived_at", "write_id").alias("arrival")
        metadata_df = polled_df.select(*COLUMNS, "poll", "write_id", arrival)
        latest_df = latest_per_key(metadata_df, ["file_path", "poll"], "arrival")
        index_df = self._changes.index().read().withColumn("poll", lit(_MIN_POLL))
        versions_df = latest_df.drop("arrival").unionByName(
            index_df, allowMissingColumns=True
        )
        path_groups = OrderedGroups.fit(polled_df, ["file_path"], ["poll"])
        changes_df = (
            path_groups.previous(
                versions_df.withColumn("stamp", stamp()), "stamp", "before"
            )
            .filter(col("write_id").isNotNull() & has_file_changed())
            .withColumn("polled_at", timestamp_seconds("poll"))
        )
        contents_df = polled_df.select("write_id", "file_text")
        self._changes.append(
            contents_df.join(changes_df.hint("shuffle_hash"), "write_id")
        )


def bronze_change_capture_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ended: bool = True,
) -> DataFrame:
    """Log each new or overwritten event file that polling Bronze every 30 seconds would detect.

    Hidden, empty, unreadable and backdated files are included. The change log under ``capture/``
    stores their full contents and can feed ``OverwriteRefresh``. ``watch_store`` writes the same
    log from a live folder. Pass ``ended=False`` to keep the last poll open for further writes.
    """
    location = resolve_output_folder(spark, output_dir, "capture") / "capture"
    table = Location(spark, data_dir) / "bronze_writes.parquet"
    backlog = OrderedBacklog(
        table, TABLE_SCHEMAS["bronze_writes"], "arrived_at", location / "backlog"
    )
    change_log = ChangeLog(location)
    replay = HistoryReplay(change_log, location / "replay")
    backlog.admit()
    replay.start(backlog).awaitTermination()
    if ended:
        replay.close()
    polled_at = col("arrived_at").alias("polled_at")
    return change_log.read().select(
        "file_path",
        polled_at,
        "change",
        "modified_at",
        "content_bytes",
        "content_sha256",
    )
