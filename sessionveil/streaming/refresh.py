"""Refresh Silver and Gold whenever new Bronze files arrive."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sessionveil.privacy import DEFAULT_BUDGET, Budget
from sessionveil.privacy.analyses import (
    RESULTS_SCHEMA,
    TOTALS_SCHEMA,
    add_totals,
    compute_gold_results,
    compute_gold_totals,
)
from sessionveil.runs import get_or_create_batch_run_id
from sessionveil.sinks.gold import GoldStore
from sessionveil.sinks.silver import INCREMENTS, get_silver_run_table, write_silver
from sessionveil.sinks.versioned import VersionedTable
from sessionveil.sources.bronze import is_event_file
from sessionveil.sources.tables import repartition_small_scan, stream_table
from sessionveil.storage import Location, create_empty_df, resolve_output_folder
from sessionveil.streaming.runner import start

log = logging.getLogger(__name__)

POLL_INTERVAL = "30 seconds"


class Refresh(ABC):
    """Ingest micro-batches into Silver and publish full-history Gold runs from cumulative totals.

    The exact totals are stored under ``state``, which is as sensitive as Silver. Every run spends
    ``budget`` per analysis on the same sessions again. After ``max_runs`` runs, Silver is still
    updated but no further Gold runs are published.
    """

    def __init__(
        self,
        silver: Location,
        gold: Location,
        state: Location,
        *,
        include_exact: bool = True,
        budget: Budget = DEFAULT_BUDGET,
        max_runs: int | None = None,
    ):
        self._silver = silver
        self._state = state
        self._gold = GoldStore(gold.spark, gold.uri, include_exact=include_exact)
        self._totals = self._totals_table(state / "totals")
        self._budget = budget
        self._max_runs = max_runs

    def start(
        self, bronze_stream: DataFrame, every: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Publish Gold after every micro-batch. The checkpoint advances only on success."""
        return self._start(bronze_stream, self.refresh, every)

    def drain(self, bronze_stream: DataFrame) -> None:
        """Ingest a backlog in micro-batches, then spend the privacy budget on a single Gold run.

        A failure loses at most one batch of work. The refresh is complete only once the latest
        batch's run is in Gold, so the next drain publishes any pending run, even if no new files
        have arrived.
        """
        self._start(bronze_stream, self._take_in, every=None).awaitTermination()
        self._publish()

    def refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch and publish Gold. A replay reruns only the incomplete steps."""
        self._take_in(batch_df, batch_id)
        self._publish()

    def latest(self) -> DataFrame | None:
        """Return the latest Gold run, or None if none has been published."""
        run_ids = self._gold.run_ids()
        return self._gold.read(run_ids[-1]) if run_ids else None

    def _start(
        self,
        bronze_stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        every: str | None,
    ) -> StreamingQuery:
        writer = self._prepared(
            bronze_stream.filter(is_event_file())
        ).writeStream.outputMode("update")
        return start(writer.foreachBatch(handler), self._state, every)

    def _publish(self) -> None:
        run_id = self._newest_run()
        if run_id is None or self._gold.has_run(run_id):
            return
        if self._max_runs is not None and len(self._gold.run_ids()) >= self._max_runs:
            log.warning(
                "the budget of %d runs is spent, so Gold stays as it is", self._max_runs
            )
            return
        self._gold.publish(
            run_id,
            compute_gold_results(self._gold_totals(), self._budget),
            self._budget,
        )

    def _prepared(self, bronze_stream: DataFrame) -> DataFrame:
        return bronze_stream

    def _gold_totals(self) -> DataFrame:
        return self._totals.read()

    @abstractmethod
    def _totals_table(self, location: Location) -> VersionedTable:
        """Return the cumulative totals table, which has one version per batch."""

    @abstractmethod
    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch to Silver, committing the totals as the final step."""

    @abstractmethod
    def _newest_run(self) -> str | None:
        """Return the run id of the latest batch that requires a Gold run."""


class GoldRefresh(Refresh):
    """Refresh from immutable Bronze files. New data is written to ``increments/run_id=<id>/``."""

    def _totals_table(self, location: Location) -> VersionedTable:
        return VersionedTable(location, TOTALS_SCHEMA, add_totals)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        run_id = get_or_create_batch_run_id(self._state, batch_id)
        if self._totals.next_version() <= batch_id:
            run = write_silver(
                repartition_small_scan(batch_df, "file_path"),
                self._silver,
                run_id,
                INCREMENTS,
            )
            self._totals.commit(batch_id, compute_gold_totals(run.rows))

    def _newest_run(self) -> str | None:
        return get_silver_run_table(self._silver, INCREMENTS).newest()


def gold_refresh_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available Bronze files into ``silver/`` and ``gold/``; return the latest Gold run.

    The backlog counts as one refresh and spends the privacy budget once, regardless of batch count.
    """
    output = resolve_output_folder(spark, output_dir, "layers") / "refresh"
    refresh = GoldRefresh(output / "silver", output / "gold", output / "state")
    refresh.drain(stream_table(spark, data_dir, "bronze_files", any_order=True))
    gold_df = refresh.latest() or create_empty_df(spark, RESULTS_SCHEMA)
    return gold_df.select("analysis", "group_key", "raw_value", "dp_value")
