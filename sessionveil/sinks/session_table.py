"""A Silver table with exactly one row per session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, unix_seconds

from sessionveil.functions.clock import utc_day, in_epoch_range
from sessionveil.functions.values import all_not_null
from sessionveil.operators.silver import silver_from_events
from sessionveil.schemas import SILVER_SCHEMA, SILVER_COLUMNS
from sessionveil.sinks.versioned import VersionedTable
from sessionveil.storage import Location

_SESSION_KEYS = ("visitor_id", "visit_id")
_RECENCY_COLUMNS = ("enqueued_at", "message_id")
_STORED_SCHEMA = (
    "visitor_id string, visit_id string, enqueued_at timestamp, message_id bigint,"
    f" {SILVER_SCHEMA}, versions bigint"
)


def _merge_session_versions(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*_SESSION_KEYS)
        .agg(
            F.max(struct(*_RECENCY_COLUMNS, *SILVER_COLUMNS)).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        .select(*_SESSION_KEYS, "latest.*", "versions")
    )


class SessionTable:
    """Stores the latest message per session, with the session's message count in ``versions``.

    A daily merge writes only that day's messages, and the full table is rewritten only every few
    weeks. Unlike a Silver snapshot, this table contains visitor IDs, so it needs the same access
    controls as Bronze.
    """

    def __init__(self, location: Location):
        self._table = VersionedTable(location, _STORED_SCHEMA, _merge_session_versions)

    def merge(self, events: DataFrame) -> int:
        """Upsert sessions and return the number of days with new messages.

        Each UTC day of ``enqueued_at`` is committed separately, in order. Previously merged
        messages are skipped, so an interrupted merge can be resumed by rerunning it.
        """
        messages = (
            silver_from_events(events, keep=(*_SESSION_KEYS, *_RECENCY_COLUMNS))
            .filter(all_not_null(*_SESSION_KEYS))
            .distinct()
        )
        if self._table.next_version():
            messages = messages.join(
                self._merged_around(events), "message_id", "left_anti"
            )
        updates = messages.withColumns(
            {"versions": lit(1).cast("bigint"), "day": utc_day("enqueued_at")}
        )
        return self._table.commit_each(updates, "day")

    def _merged_around(self, events: DataFrame) -> DataFrame:
        """Return already merged messages in the events' time range, skipping other days' files."""
        seconds = unix_seconds("enqueued_at")
        start, end = (
            bound or 0 for bound in events.agg(F.min(seconds), F.max(seconds)).first()
        )
        return self._table.logged_changes().filter(
            in_epoch_range("enqueued_at", start, end + 1)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("enqueued_at")
