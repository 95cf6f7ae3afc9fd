"""Change log of the files created or overwritten in a Bronze store, including their content."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftleft,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from sessionveil.operators.ordered import latest_per_key
from sessionveil.reporting import log_names
from sessionveil.schemas import TABLE_SCHEMAS
from sessionveil.sources.bronze import EVENTS_FOLDER
from sessionveil.sources.file_index import COLUMNS, FileIndex, has_file_changed
from sessionveil.sources.listing import add_file_contents
from sessionveil.sources.tables import create_file_stream_reader
from sessionveil.storage import Location, scratch_folder

log = logging.getLogger(__name__)

CHANGE_LOG_SCHEMA = f"{TABLE_SCHEMAS['bronze_writes']}, change string, content_bytes bigint, content_sha256 string"
_SUMMARY_FILE = "_summary.json"


def content_bytes() -> Column:
    return octet_length("file_text").cast("bigint")


class ChangeLog:
    """A table of writes under ``log/``, where ``arrived_at`` is when a poll detected the write.

    Changes are detected by comparing modification time and size with the index, which also catches
    backdated files. The log append is a poll's only commit. The index is then updated from the log,
    including after a restart, so each change is logged exactly once. Requires a single writer.
    """

    def __init__(self, location: Location):
        self._log = location / "log"
        self._index = FileIndex(location / "index")

    def poll(self, store: Location, folders: Sequence[str] = (EVENTS_FOLDER,)) -> int:
        """Log the changes in the given folders of a file-based store and return their count.

        Only changed files are fetched. Unreadable files are logged without content and retried on
        every poll.
        """
        if not store.exists():
            raise FileNotFoundError(f"there is no Bronze store at {store}")
        changed_df = self.index().changed_in(store, folders)
        if changed_df.isEmpty():
            return 0
        now = lit(max(int(time.time()), (self.last_poll() or 0) + 1))
        poll_columns = {
            "polled_at": timestamp_seconds(now),
            "content_bytes": content_bytes(),
        }
        fetched_df = add_file_contents(store, changed_df).withColumns(poll_columns)
        return self.append(fetched_df.filter(has_file_changed()))

    def append(self, changes_df: DataFrame) -> int:
        """Commit changes from polls later than those already logged and return their count.

        The ``before`` column holds each file's previous metadata. Nothing is committed if there
        are no changes. Empty and unreadable files are reported by name.
        """
        version = self.index().next_version()
        first_id = self._summary(version - 1)["last_id"] + 1 if version else 0
        metrics = Observation()
        writes_df = changes_df.select(
            (_task_local_id() + first_id).alias("write_id"),
            col("polled_at").alias("arrived_at"),
            *("file_path", "modified_at", "file_text"),
            expr("IF(before IS NULL, 'created', 'overwritten') AS change"),
            "content_bytes",
            sha2("file_text", 256).alias("content_sha256"),
        ).observe(
            metrics,
            count("*").alias("changes"),
            count_if(_lacks_content()).alias("without_content"),
            F.max("write_id").alias("last_id"),
            F.max(unix_seconds("arrived_at")).alias("last_poll"),
        )
        with scratch_folder(self._log.spark, inside=self._log) as staging:
            staging.save(writes_df)
            if metrics.get["changes"]:
                (staging / _SUMMARY_FILE).write_text(json.dumps(metrics.get))
                staging.move_to(self._commit(version))
        if metrics.get["without_content"]:
            paths_df = (
                self._commit(version)
                .read(CHANGE_LOG_SCHEMA)
                .filter(_lacks_content())
                .select("file_path")
            )
            log_names(
                log, f"empty or unreadable files, all listed in {self._log}", paths_df
            )
        self.index()
        return metrics.get["changes"]

    def index(self) -> FileIndex:
        """Apply any outstanding log commits to the index and return it."""
        while (commit := self._commit(self._index.next_version())).exists():
            metadata_df = commit.read(CHANGE_LOG_SCHEMA).select(*COLUMNS, "arrived_at")
            self._index.note(latest_per_key(metadata_df, ["file_path"], "arrived_at"))
        return self._index

    def last_poll(self) -> int | None:
        """Return the time, in epoch seconds, of the last poll that detected a change."""
        num_commits = self.index().next_version()
        return self._summary(num_commits - 1)["last_poll"] if num_commits else None

    def read(self) -> DataFrame:
        return self._log.read(CHANGE_LOG_SCHEMA, recursive=True)

    def stream(self) -> DataFrame:
        """Return the logged writes as a streaming DataFrame for ``OverwriteRefresh``."""
        if not self._log.is_complete():
            self._log.mark_complete()
        reader = create_file_stream_reader(self._log.spark, any_order=True).schema(
            TABLE_SCHEMAS["bronze_writes"]
        )
        return reader.parquet(self._log.uri, recursiveFileLookup=True)

    def _commit(self, version: int) -> Location:
        return self._log / f"commit-{version:010d}"

    def _summary(self, version: int) -> dict:
        return json.loads((self._commit(version) / _SUMMARY_FILE).read_text())


def _lacks_content() -> Column:
    return expr("content_bytes IS NULL OR content_bytes = 0")


def _task_local_id() -> Column:
    """Generate a unique row ID, with the partition ID in the low bits to keep values small."""
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return shiftleft(row_index, 22) + spark_partition_id()
