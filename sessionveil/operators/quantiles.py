"""Compute exact percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sessionveil.operators.ordered import OrderedGroups


def exact_percentiles(
    frequencies: DataFrame,
    key: str,
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return, per key, the smallest value whose cumulative frequency reaches each percentile.

    ``frequencies`` is a materialised table with one row per non-null key and value, with the
    number of occurrences in ``count_col``. Null values are ignored.
    """
    non_null = frequencies.filter(col(value_col).isNotNull()).select(
        key, value_col, count_col
    )
    # Add each group's total as a row with a null value. It sorts first, so a running sum propagates
    # it to every other row, which avoids a join on a hot key.
    totals = non_null.groupBy(key).agg(F.sum(count_col).alias("_rows"))
    combined = non_null.unionByName(totals, allowMissingColumns=True).fillna(
        0, [count_col, "_rows"]
    )
    groups = OrderedGroups.fit(non_null, [key], [value_col])

    def percentile_expr(percent: int) -> Column:
        return F.min(
            when(col("_rank") * 100 >= col("_total") * percent, col(value_col))
        )

    return (
        groups.running_sum(combined, _rank=count_col, _total="_rows")
        .groupBy(key)
        .agg(
            *(
                percentile_expr(percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
