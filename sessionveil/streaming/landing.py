"""Ingest broker messages into the Bronze store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from sessionveil.functions.clock import utc_day
from sessionveil.sinks.messages import to_bronze_files
from sessionveil.sources.bronze import EVENTS_FOLDER, read_bronze
from sessionveil.sources.tables import stream_table
from sessionveil.storage import Location, resolve_output_folder
from sessionveil.streaming.runner import batch_folder
from sessionveil.streaming.seen import SeenIds


def start_landing(
    events_df: DataFrame, bronze: Location, every: str | None = None
) -> StreamingQuery:
    """Deduplicate raw messages and append them to a store in the ``packed`` layout.

    Each batch is published atomically as a new, immutable folder. Duplicates are combined before
    the shuffle, and ingested ids are tracked in bitmaps.
    """
    store = bronze / EVENTS_FOLDER
    if (store / "_spark_metadata").exists():
        raise ValueError(
            f"{store} belongs to a file sink, whose log would hide what lands there"
        )

    def write_batch(messages_df: DataFrame, batch_id: int) -> None:
        files_df = to_bronze_files(messages_df, "message_id", col("enqueued_at"))
        store.publish_once(
            batch_folder(store, batch_id).name, lambda folder: folder.save(files_df)
        )

    return SeenIds(bronze).start(events_df, write_batch, every)


def bronze_landing_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest broker messages into ``bronze/``, and read them back as the Silver layer would."""
    bronze = resolve_output_folder(spark, output_dir, "landing") / "bronze"
    events_df = stream_table(spark, data_dir, "session_events", any_order=True)
    start_landing(events_df, bronze).awaitTermination()
    return read_bronze(spark, bronze.uri, "packed").select(
        regexp_extract("file_path", r"(-?\d+)\.json$", 1)
        .cast("bigint")
        .alias("message_id"),
        utc_day("modified_at").alias("landed_day"),
        col("file_text").alias("document"),
    )
