"""Join rows to per-group aggregates when the join key is heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

SLICE_ROWS = 1_000_000
# Bounds the broadcast size. Any key beyond this limit has under 1/4,096 of the rows.
MAX_HOT_KEYS = 4_096


def skew_aware_join(
    rows: DataFrame, groups: DataFrame, key: str, *, size: str, spread_by: str
) -> DataFrame:
    """Inner join ``rows`` to ``groups``, which has one row per key with its row count in ``size``.

    Adaptive query execution can't split a hot key when the other side was just aggregated by that
    key. Instead, hot keys are salted by a hash of ``spread_by`` into slices of about ``SLICE_ROWS``
    rows, and only their rows in ``groups`` are replicated, once per slice.
    """
    largest = (
        groups.filter(col(size) > SLICE_ROWS)
        .orderBy(desc(size), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(
        largest.select(key, ceil(col(size) / SLICE_ROWS).alias("_slices"))
    )
    num_slices = coalesce("_slices", lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_slice", pmod(xxhash64(spread_by), num_slices)
    )
    all_salts = explode(sequence(lit(0), num_slices - 1))
    replicated = groups.join(hot_keys, key, "left").withColumn("_slice", all_salts)
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [key, "_slice"])
        .drop("_slice")
    )
