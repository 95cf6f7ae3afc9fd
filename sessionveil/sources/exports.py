"""Session exports: UTF-8 JSON Lines files with one nested session per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from sessionveil.sources.tables import read_table, repartition_small_scan


def read_export_files(spark: SparkSession, location: str) -> DataFrame:
    """Read all files under ``location`` as rows of ``line_id``, ``file_name`` and ``line_text``.

    Large files are read in parallel. ``line_id`` is unique and increases within each file.
    """
    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
    )


def read_export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``export_lines`` table, returning the same columns as ``read_export_files``."""
    return repartition_small_scan(
        read_table(spark, data_dir, "export_lines"), "line_id"
    )
