"""Batch and streaming readers for input tables, and builders for small public tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.streaming import DataStreamReader

from sessionveil.schemas import TABLE_SCHEMAS

BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def create_file_stream_reader(
    spark: SparkSession, *, any_order: bool = False
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age (Spark's default limit is one week).

    Set ``any_order`` if the job does not depend on row order. A large backlog is then split into
    several micro-batches, so a failure loses less work.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", BATCH_BYTES) if any_order else reader


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, *, any_order: bool = False
) -> DataFrame:
    """Read a table as a file stream.

    Unless ``any_order`` is set, each micro-batch includes all new files, so rows that are appended
    in order also arrive in order. For batches that are both ordered and bounded, see
    ``OrderedBacklog``.
    """
    reader = create_file_stream_reader(spark, any_order=any_order).schema(
        TABLE_SCHEMAS[table_name]
    )
    # Use a glob so that the path matches either a single file or a folder of files.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def repartition_small_scan(df: DataFrame, column: str) -> DataFrame:
    """Repartition a scan with few splits across all cores, for expensive per-row processing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, column)
    )


def create_small_table(
    spark: SparkSession, schema: str, **columns: Sequence
) -> DataFrame:
    """Create a DataFrame of parameters or fitted values from one sequence per column."""
    return spark.createDataFrame(pa.table(columns), schema)


def cross_join_domains(rows: DataFrame, **domains: Sequence) -> DataFrame:
    """Cross join ``rows`` with the values of each fixed, public domain."""
    for name, values in domains.items():
        if isinstance(values, range):
            domain_array = sequence(lit(values[0]), lit(values[-1]), lit(values.step))
        else:
            domain_array = lit(list(values))
        rows = rows.withColumn(name, explode(domain_array))
    return rows


def build_public_grid(spark: SparkSession, **domains: Sequence) -> DataFrame:
    """Return the Cartesian product of fixed, public domains, including cells with no data."""
    return cross_join_domains(spark.range(1, numPartitions=1), **domains).drop("id")
