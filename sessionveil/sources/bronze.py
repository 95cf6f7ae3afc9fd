"""The Bronze store: raw JSON documents under ``events/``.

Every reader returns one row per document with ``file_path`` (relative to the store),
``modified_at`` and ``file_text``. A store has one of three layouts:

``files``
    One document per file, at any depth and with any extension.
``lines``
    JSON Lines files. All documents in a file share its path and modification time.
``packed``
    Parquet files containing the three columns. Use this at scale, where listing one file per
    session would cost more than reading it.

In the ``files`` layout, every file produces a row, with null text if it is unreadable, and
streaming reads use a ``ChangeLog``. The other layouts are written by Spark, so names that start
with ``_`` or ``.`` are not treated as data files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    lit,
    replace,
    substr,
    try_validate_utf8,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from sessionveil.schemas import TABLE_SCHEMAS
from sessionveil.sources.listing import list_files, add_file_contents
from sessionveil.sources.tables import (
    create_file_stream_reader,
    read_table,
    repartition_small_scan,
)
from sessionveil.storage import Location, create_empty_df

EVENTS_FOLDER = "events"
LAYOUTS = ("files", "lines", "packed")


def is_event_file() -> Column:
    return col("file_path").startswith(f"{EVENTS_FOLDER}/")


def read_bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read event files from the ``bronze_files`` table, ready for parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, "bronze_files").filter(is_event_file()), "file_path"
    )


def read_bronze_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read event file writes from the ``bronze_writes`` table, ready for parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, "bronze_writes").filter(is_event_file()), "write_id"
    )


def read_bronze(
    spark: SparkSession,
    location: str,
    layout: str = "files",
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read all documents from the store at ``location``. Content is only loaded if it is used.

    A store with the ``files`` layout is listed once, unless ``listing`` specifies which files to
    read, such as a ``FileIndex`` or a subset of one.
    """
    store = Location(spark, location)
    if not (store / EVENTS_FOLDER).exists():
        if not store.exists():
            raise FileNotFoundError(f"there is no Bronze store at {store}")
        return create_empty_df(spark, TABLE_SCHEMAS["bronze_files"])
    if layout != "files":
        return _load(spark.read, store, layout)
    files = list_files(store, [EVENTS_FOLDER]) if listing is None else listing
    return add_file_contents(
        store, files.filter(is_event_file()).select("file_path", "modified_at")
    )


def stream_bronze(spark: SparkSession, location: str, layout: str) -> DataFrame:
    """Stream documents from a ``lines`` or ``packed`` store as they arrive."""
    return _load(
        create_file_stream_reader(spark, any_order=True),
        Location(spark, location),
        layout,
    )


def _load(
    reader: DataFrameReader | DataStreamReader, store: Location, layout: str
) -> DataFrame:
    events_uri = (store / EVENTS_FOLDER).uri
    reader = reader.option("recursiveFileLookup", "true")
    if layout == "packed":
        return reader.schema(TABLE_SCHEMAS["bronze_files"]).parquet(events_uri)
    if layout != "lines":
        raise ValueError(f"expected the layout 'lines' or 'packed', not {layout!r}")
    lines = reader.text(events_uri, lineSep="\n").filter(
        btrim("value", lit(" \t\r")) != ""
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return lines.select(
        substr(path, lit(len(store.qualified()) + 2)).alias("file_path"),
        col("_metadata.file_modification_time").alias("modified_at"),
        try_validate_utf8("value").alias("file_text"),
    )
