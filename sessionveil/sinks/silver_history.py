"""Consolidate Silver snapshots into one versioned table so that the snapshots can be expired."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from sessionveil.schemas import SILVER_SCHEMA, SILVER_COLUMNS
from sessionveil.sinks.run_table import RunTable
from sessionveil.storage import Location

log = logging.getLogger(__name__)

_CHANGES_SCHEMA = f"{SILVER_SCHEMA}, added bigint, copies bigint, previous_run string"
_COPIES_PER_CHUNK = 100_000


class SilverHistory:
    """Stores, for each run, the rows whose occurrence count changed since the previous run.

    Silver rows have no IDs, so they are matched on all ten columns with null-safe equality.
    ``fold`` appends only a run's changes, in a single commit, so the table grows with the volume of
    changes rather than the number of runs. Duplicates are pre-aggregated before any shuffle, so a
    very common row does not become a hot key.
    """

    def __init__(self, location: Location):
        self._changes = RunTable(location, "changes")

    def run_ids(self) -> list[str]:
        return list(self._changes.manifests())

    def fold(self, run_id: str, snapshot: DataFrame) -> bool:
        """Append the next run's changes, computed from only its snapshot and the history.

        Returns False if the run is already recorded.
        """
        recorded_runs = self.run_ids()
        if run_id in recorded_runs:
            return False
        previous = max(recorded_runs, default=None)
        if previous and run_id < previous:
            raise ValueError(
                f"run {run_id} comes before run {previous}, which is folded already"
            )
        changes = self._compare(snapshot, run_id).withColumn(
            "previous_run", lit(previous).cast("string")
        )
        self._changes.write(run_id, lambda folder: folder.save(changes))
        return True

    def absorb(self, snapshots: RunTable) -> list[str]:
        """Record all new snapshots and expire those the history can reproduce, except the latest.

        Returns the expired run IDs. A snapshot is retained if it was rewritten after being
        recorded, or arrived too late to be recorded.
        """
        live_runs = list(snapshots.manifests())
        latest_recorded_run = self._changes.newest() or ""
        for run_id in live_runs:
            if run_id > latest_recorded_run:
                self.fold(run_id, snapshots.read(run_id, SILVER_SCHEMA))
        expired_runs, recorded_runs = [], self.run_ids()
        for run_id in live_runs[:-1]:
            if (
                run_id in recorded_runs
                and self._compare(
                    snapshots.read(run_id, SILVER_SCHEMA), run_id
                ).isEmpty()
            ):
                snapshots.expire(run_id)
                expired_runs.append(run_id)
            else:
                log.warning(
                    "the history doesn't reproduce run %s, so its snapshot stays",
                    run_id,
                )
        return expired_runs

    def read_run(self, run_id: str) -> DataFrame:
        """Reconstruct a past run's snapshot, including duplicates.

        Raises ``LookupError`` if the run is not in the history.
        """
        if run_id not in self.run_ids():
            raise LookupError(f"run {run_id} is not in the history")
        counts = (
            self._through(run_id)
            .groupBy(*SILVER_COLUMNS)
            .agg(F.sum("added").alias("copies"))
        )
        # One row's duplicates can make up a third of a snapshot; expand in chunks to avoid skew.
        chunks = counts.filter("copies > 0").withColumn(
            "first", expr(f"explode(sequence(0L, copies - 1, {_COPIES_PER_CHUNK}L))")
        )
        num_partitions = counts.sparkSession.sparkContext.defaultParallelism
        explode_copies = expr(
            f"explode(array_repeat(1, int(least(copies - first, {_COPIES_PER_CHUNK}))))"
        )
        repartitioned = chunks.repartition(num_partitions, *SILVER_COLUMNS, "first")
        return repartitioned.withColumn("copy", explode_copies).select(*SILVER_COLUMNS)

    def versions(self) -> DataFrame:
        """Return each row once per maximal range of consecutive runs with the same ``copies``.

        Each range spans ``first_run`` to ``last_run``, inclusive.
        """
        # A row changes at most once per run, which bounds the size of each window partition.
        valid_to = lead("previous_run").over(
            Window.partitionBy(*SILVER_COLUMNS).orderBy("run_id")
        )
        last_run = coalesce(valid_to, lit(self._changes.newest())).alias("last_run")
        run_ranges = self._changes.read_all(_CHANGES_SCHEMA).select(
            *SILVER_COLUMNS, col("run_id").alias("first_run"), last_run, "copies"
        )
        return run_ranges.filter("copies > 0")

    def _through(self, run_id: str) -> DataFrame:
        return self._changes.read_all(_CHANGES_SCHEMA).filter(col("run_id") <= run_id)

    def _compare(self, snapshot: DataFrame, run_id: str) -> DataFrame:
        """Return rows whose counts differ between ``snapshot`` and the history as of ``run_id``."""
        negated_history = self._through(run_id).selectExpr(
            *SILVER_COLUMNS, "-added AS added", "0L AS copies"
        )
        return (
            negated_history.union(snapshot.selectExpr(*SILVER_COLUMNS, "1L", "1L"))
            .groupBy(*SILVER_COLUMNS)
            .agg(F.sum("added").alias("added"), F.sum("copies").alias("copies"))
            .filter("added != 0")
        )
