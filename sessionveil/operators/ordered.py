"""Window functions for heavily skewed data.

A Spark window sorts each group in a single task, and one shared visitor id can account for a third
of the data. These operators range-partition such a group into slices by its sort order. Each slice
is an ordinary window partition, and state from preceding slices, such as their row count, comes
from a small table of per-slice aggregates. Sampling only determines the slice boundaries; the
results are exact for any boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from sessionveil.storage import checkpoint

SLICE_ROWS = 25_000
# The slice count is capped at this value, or four per core on a large cluster; beyond that, slices
# grow with the data. These limits bound the size of both broadcast tables.
MAX_SLICES = 2_048
MAX_CLUSTER_SLICES = 65_536
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` with null-safe equality and sorted by the ``order`` columns.

    Nulls sort first. ``cuts`` holds the boundaries at which each hot group starts a new slice, at
    most ``most_cuts`` per group. Rows that tie in ``order`` are always in the same slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        total: int | None = None,
        slice_rows: int = SLICE_ROWS,
    ) -> OrderedGroups:
        """Detect groups that are too large for one task and compute their slice boundaries.

        This reads ``keys`` and ``order`` up to twice, so pass a scan or a materialised DataFrame.
        The result can be applied to any DataFrame with a similar distribution. Pass the row count
        as ``total`` if it is known.
        """
        total = df.count() if total is None else total
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_slices = min(
            max(MAX_SLICES, 4 * cores), MAX_CLUSTER_SLICES, total // slice_rows
        )
        if num_slices < 2:
            return cls(keys, order)

        sample_size = num_slices * SAMPLES_PER_SLICE
        boundaries = checkpoint(
            df.select(*keys, _position(order).alias("_cut"))
            .filter("_cut IS NOT NULL")
            .sample(min(1.0, sample_size / total), seed=0)
            .repartition(1)
            .limit(2 * sample_size)
            .withColumn(
                "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
            )
            .filter(col("_rank") % SAMPLES_PER_SLICE == 0)
            .groupBy(*(col(key).alias(f"_{key}") for key in keys))
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )
        max_boundaries = boundaries.agg(F.max(size("_cuts"))).first()[0]
        return (
            cls(keys, order, boundaries, max_boundaries)
            if max_boundaries
            else cls(keys, order)
        )

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each group, as a bigint."""
        row_num = F.row_number().over(self._in_slice()).cast("bigint")
        if self.cuts is None:
            return df.withColumn(name, row_num)
        with_offsets = self._carry(df, {"_before": count("*")}, F.sum)
        return with_offsets.select(
            *df.columns, (row_num + coalesce("_before", lit(0))).alias(name)
        )

    def running_sum(self, df: DataFrame, **amounts: Column | str) -> DataFrame:
        """Add cumulative sums of non-null amounts within each group, including the current row."""
        window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {name: F.sum(amount).over(window) for name, amount in amounts.items()}
        if self.cuts is None:
            return df.withColumns(sums)
        slice_totals = {f"_{name}": F.sum(amount) for name, amount in amounts.items()}
        return self._carry(df, slice_totals, F.sum).select(
            *df.columns,
            *(
                (sums[name] + coalesce(f"_{name}", lit(0))).alias(name)
                for name in amounts
            ),
        )

    def previous(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Deduplicate rows and add the previous row's value of ``column``, if any.

        Deduplicating after the slices are aggregated saves a shuffle in that aggregation.
        """
        lagged = lag(column).over(self._in_slice())
        if self.cuts is None:
            return df.distinct().withColumn(name, lagged)
        last_value = max_by(column, _position(self.order))
        deduplicated = self._carry(df, {"_last": last_value}, last).distinct()
        is_first_in_slice = F.row_number().over(self._in_slice()) == 1
        return deduplicated.select(
            *df.columns,
            when(is_first_in_slice, col("_last")).otherwise(lagged).alias(name),
        )

    def _in_slice(self) -> WindowSpec:
        partition_cols = self.keys if self.cuts is None else (*self.keys, "_slice")
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _same_group(self) -> Column:
        return reduce(and_, (col(key).eqNullSafe(col(f"_{key}")) for key in self.keys))

    def _with_slice(self, df: DataFrame, join_type: str) -> DataFrame:
        """Add the ``_slice`` index to rows in hot groups, by binary search over the boundaries."""
        sort_key = _position(self.order)
        strides = [2**bit for bit in reversed(range(self.most_cuts.bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            candidate = index + stride
            return when(get("_cuts", candidate - 1) <= sort_key, candidate).otherwise(
                index
            )

        slice_id = when(
            col("_cuts").isNotNull(), F.aggregate(lit(strides), lit(0), advance)
        )
        joined = df.join(broadcast(self.cuts), self._same_group(), join_type)
        return joined.select(*df.columns, slice_id.alias("_slice"))

    def _carry(
        self,
        df: DataFrame,
        aggregates: dict[str, Column],
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Add each row's slice index and the aggregates combined over its group's earlier slices."""
        group_window = Window.partitionBy(*self.keys)
        preceding = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggregates = (
            self._with_slice(df, "inner")
            .groupBy(*self.keys, "_slice")
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(
                *(col(key).alias(f"_{key}") for key in self.keys),
                col("_slice").alias("_into"),
                *(combine(name).over(preceding).alias(name) for name in aggregates),
            )
        )
        same_slice = self._same_group() & (col("_slice") == col("_into"))
        return (
            self._with_slice(df, "left")
            .join(broadcast(prefix_aggregates), same_slice, "left")
            .select(*df.columns, "_slice", *aggregates)
        )


def _position(order: Sequence[str]) -> Column:
    return struct(*order) if len(order) > 1 else col(order[0])


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number.

    For limits up to 1,000, Spark applies the limit in every task before the shuffle, so a hot
    group is never shuffled in full to a single partition.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_num).filter(col(name) <= limit)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the greatest ``order`` value for each key."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(max_by(struct(*value_cols), order).alias("_row"))
    return latest.filter("_row IS NOT NULL").select(*keys, "_row.*").select(*df.columns)
