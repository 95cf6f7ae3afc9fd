"""SparkSession creation and default configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, JSON with duplicate keys has to be parsed in Python.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Checkpoints hold session-level rows, so they should not outlive their DataFrames.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs exceed the default codegen cache of 100 classes, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives each stream and micro-batch its own class loader, forcing recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it.

    You can also use your own session, since results do not depend on these settings.
    """
    builder = SparkSession.builder.appName("sessionveil")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
