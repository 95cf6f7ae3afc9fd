"""Helpers for run IDs, which encode a run's UTC start time to the second."""

from __future__ import annotations

import time
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import substring

from sessionveil.functions.values import parse_yyyymmdd
from sessionveil.storage import Location

_RUN_ID_FORMAT = "%Y%m%d%H%M%S"
_RUN_PARTITION_PREFIX = "run_id="


def run_id_from_epoch(epoch_second: int) -> str:
    return datetime.fromtimestamp(epoch_second, timezone.utc).strftime(_RUN_ID_FORMAT)


def run_id_from_date(day: date) -> str:
    """Return the run ID for midnight UTC on ``day``."""
    return day.isoformat().replace("-", "") + "000000"


def run_id_to_date(run_id: str) -> Column:
    """Extract the UTC date from the column named by ``run_id``."""
    return parse_yyyymmdd(substring(run_id, 1, 8))


def run_id_to_epoch(run_id: str) -> int:
    return int(
        datetime.strptime(run_id, _RUN_ID_FORMAT)
        .replace(tzinfo=timezone.utc)
        .timestamp()
    )


def new_run_id(after: str | None = None) -> str:
    """Generate a run ID from the current time, later than ``after`` even within the same second."""
    now = int(time.time())
    return run_id_from_epoch(max(now, run_id_to_epoch(after) + 1) if after else now)


def resolve_run_id(run_id: str | None) -> str:
    """Validate the given ID or generate one. The format is strict as IDs become folder names."""
    if run_id is None:
        return new_run_id()
    if run_id_from_epoch(run_id_to_epoch(run_id)) != run_id:
        raise ValueError(f"a run id looks like 20240131235959, not {run_id!r}")
    return run_id


def run_folder_name(run_id: str) -> str:
    return _RUN_PARTITION_PREFIX + run_id


def list_run_ids(folder: Location) -> list[str]:
    """List the IDs of the run partitions in ``folder``, oldest first."""
    return [
        name.removeprefix(_RUN_PARTITION_PREFIX)
        for name in folder.names(_RUN_PARTITION_PREFIX)
    ]


def get_or_create_batch_run_id(state: Location, batch_id: int) -> str:
    """Return a batch's run ID, persisted on the first attempt so that a replay finds its output."""
    runs_folder = state / "runs"

    def read_run_id(batch: int) -> str:
        return (runs_folder / str(batch) / "run_id").read_text()

    def write_run_id(folder: Location) -> None:
        (folder / "run_id").write_text(
            new_run_id(read_run_id(batch_id - 1) if batch_id else None)
        )

    runs_folder.publish_once(str(batch_id), write_run_id)
    return read_run_id(batch_id)
