"""Contribution bounding per privacy unit (Wilson et al., PoPETs 2020).

Sampling uses a hash of the seed and the unit's own rows, so it is deterministic across retries
and independent between units. Each limit is applied both before and after its shuffle, so a
heavily skewed unit doesn't send all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    lit,
    ln,
    min_by,
    shiftrightunsigned,
    xxhash64,
)

from sessionveil.functions.values import all_not_null
from sessionveil.operators.ordered import first_per_group


@dataclass(frozen=True)
class Unit:
    """The privacy unit's ID column and its contribution limits on groups and rows per group."""

    column: str
    max_groups: int = 1
    max_rows: int = 1

    def __post_init__(self):
        if self.max_groups < 1 or self.max_rows < 1:
            raise ValueError(f"{self} must allow at least one group and one row")


def _sampling_hash(seed: int, salt: str, columns: Sequence[str]) -> Column:
    return xxhash64(lit(f"{salt} {seed}"), *columns)


def limit_groups_per_unit(
    df: DataFrame, unit: Unit, keys: Sequence[str], seed: int
) -> DataFrame:
    """Keep the rows of up to ``unit.max_groups`` uniformly sampled groups per unit."""
    # The keys break ties, so groups with colliding hashes never share a rank.
    sampling_window = Window.partitionBy(unit.column).orderBy(
        _sampling_hash(seed, "group", [unit.column, *keys]), *keys
    )
    ranked_df = df.withColumn("_place", dense_rank().over(sampling_window))
    return ranked_df.filter(col("_place") <= unit.max_groups).drop("_place")


def bound_contributions(
    df: DataFrame, unit: Unit, keys: Sequence[str], row_id_col: str, seed: int = 0
) -> DataFrame:
    """Uniformly sample groups per unit, and rows within each group, up to the unit's limits.

    Rows with a null unit or key are dropped. ``row_id_col`` identifies a row within a unit.
    """
    key_cols = [unit.column, *keys]
    order_cols = [_sampling_hash(seed, "row", [*key_cols, row_id_col]), row_id_col]
    sampled_df = first_per_group(
        df.filter(all_not_null(*key_cols)),
        key_cols,
        order_cols,
        unit.max_rows,
        "_place",
    )
    return limit_groups_per_unit(sampled_df.drop("_place"), unit, keys, seed)


def sample_value_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, seed: int
) -> DataFrame:
    """Return the value of one uniformly sampled row for each combination of ``keys``.

    Duplicate rows need no ID because this uses weighted sampling: each distinct value gets an
    exponential variate with a rate equal to its row count, and the smallest is selected.
    """
    uniform = (
        shiftrightunsigned(_sampling_hash(seed, "value", [*keys, value_col]), 11) + 1
    ) / 2.0**53
    return (
        df.groupBy(*keys, value_col)
        .count()
        .groupBy(*keys)
        .agg(min_by(value_col, -ln(uniform) / col("count")).alias(value_col))
    )
