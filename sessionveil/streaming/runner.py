"""Helpers for starting streaming queries and writing to idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sessionveil.operators.ordered import latest_per_key
from sessionveil.session import defaults
from sessionveil.sinks.versioned import VersionedTable
from sessionveil.storage import (
    PARQUET_SETTINGS,
    Location,
    is_local,
    resolve_output_folder,
)
from sessionveil.workers import ship_package

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STREAM_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    writer: DataStreamWriter, location: Location, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint/`` under ``location``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", (location / "checkpoint").uri).trigger(
        **trigger
    )
    sc = location.spark.sparkContext
    settings = STREAM_SETTINGS | PARQUET_SETTINGS
    if is_local(location.spark):
        # Each shuffle partition has its own state store; the default 200 is too many locally.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    # Ship up front: files added during a batch are scoped to its session and removed with it.
    ship_package(location.spark)
    # A streaming query copies the session config at startup.
    with defaults(location.spark, settings):
        return writer.start()


def run_periodically(
    spark: SparkSession, action: Callable[[], object], every: str
) -> StreamingQuery:
    """Run ``action`` now and at every trigger interval. The action must track its own progress."""

    def run_action(_: DataFrame, batch_id: int) -> None:
        action()

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        rate_stream.writeStream.foreachBatch(run_action),
        resolve_output_folder(spark, None, "clock"),
        every,
    )


def skip_batch(batch_df: DataFrame) -> None:
    """Run an already written batch through the no-op sink so that Spark still commits its state."""
    batch_df.write.format("noop").mode("overwrite").save()


def batch_folder(table: Location, batch_id: int) -> Location:
    """Return the partition folder for a batch in an append-only table."""
    return table / f"batch_id={batch_id}"


def with_key_totals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union each batch with one running count row (``rows_so_far``) per key, in update mode.

    This exposes per-key history to ``foreachBatch``. Spark keeps one count per key in state and
    uses partial aggregation, so hot keys cost no more than others and no Python UDF is needed.
    """
    return stream.unionByName(
        count_rows_per_key(stream, keys), allowMissingColumns=True
    )


def count_rows_per_key(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    return stream.groupBy(*keys).agg(count("*").alias("rows_so_far"))


class LiveTable:
    """A materialised streaming aggregation, upserted after every micro-batch."""

    def __init__(self, location: Location, schema: str, keys: Sequence[str]):
        self._location = location
        self._table = VersionedTable(
            location,
            f"{schema}, batch_id bigint",
            lambda df: latest_per_key(df, keys, "batch_id"),
        )

    def start(
        self,
        aggregated_df: DataFrame,
        every: str | None = None,
        after_update: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Start the query. ``after_update`` runs before Spark commits a batch, even on replay."""

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            versioned_df = updates_df.withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            )
            if not self._table.commit(batch_id, versioned_df):
                skip_batch(updates_df)
            after_update()

        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        return start(writer, self._location, every)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")
