"""Deduplicate a stream by id, storing seen ids as bitmaps instead of one row per id."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, shiftright
from pyspark.sql.streaming import StreamingQuery

from sessionveil.sinks.versioned import VersionedTable
from sessionveil.storage import Location
from sessionveil.streaming.runner import start

# Each row is a bitmap of 2^6 consecutive ids, so sparse ids cost no more than one row per id.
_RANGE_BITS = 6
# Lookups scan from the batch's min to max id range within each region of 2^16 ranges.
_REGION_BITS = 16
_MAX_REGIONS = 64


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    # Sort so that lookups can use min/max statistics for data skipping.
    merged_df = bitmaps.groupBy("id_range").agg(bit_or("ids").alias("ids"))
    return merged_df.sortWithinPartitions("id_range")


class SeenIds:
    """Track the bigint ids seen in a stream, using one bitmap per id range.

    Producers assign sequential ids, so this needs up to 64 times fewer rows than Spark's built-in
    deduplication, and each batch reads only nearby ranges. Ids never expire, so duplicates are
    dropped however late they arrive. Duplicates are combined before any shuffle to avoid skew.
    """

    def __init__(self, location: Location, id_column: str = "message_id"):
        self._location = location
        self._column = id_column
        self._table = VersionedTable(
            location / "seen", "id_range bigint, ids bigint", _merge_bitmaps
        )

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        every: str | None = None,
    ) -> StreamingQuery:
        """Call ``handler`` for each batch with one row per previously unseen id, and the batch id.

        ``handler`` must be idempotent, since it receives the same rows again after a failure.
        """

        def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._table.next_version() <= batch_id:
                deduped_df = batch_df.dropDuplicates([self._column])
                handler(
                    self._unseen(deduped_df, batch_df) if batch_id else deduped_df,
                    batch_id,
                )
                bitmaps = batch_df.select(
                    self._range().alias("id_range"), self._bit().alias("ids")
                )
                self._table.commit(batch_id, _merge_bitmaps(bitmaps))

        return start(
            stream.writeStream.foreachBatch(deduplicate_batch), self._location, every
        )

    def bitmaps(self) -> DataFrame:
        return self._table.read()

    def _range(self) -> Column:
        return shiftright(self._column, _RANGE_BITS)

    def _bit(self) -> Column:
        return expr(f"shiftleft(1L, int(`{self._column}` & {2**_RANGE_BITS - 1}))")

    def _unseen(self, deduped_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        min_max_exprs = F.min(self._range()), F.max(self._range())
        regions = batch_df.groupBy(shiftright(self._range(), _REGION_BITS)).agg(
            *min_max_exprs
        )
        bounds = regions.take(_MAX_REGIONS + 1)
        if len(bounds) > _MAX_REGIONS:
            bounds = batch_df.agg(*min_max_exprs).collect()
        range_filters = (col("id_range").between(low, high) for *_, low, high in bounds)
        seen_df = (
            self.bitmaps()
            .filter(reduce(or_, range_filters, lit(False)))
            .toDF("_range", "_seen")
        )
        joined_df = deduped_df.withColumn("_range", self._range()).join(
            seen_df, "_range", "left"
        )
        is_new = coalesce("_seen", lit(0)).bitwiseAND(self._bit()) == 0
        return joined_df.filter(is_new).select(*deduped_df.columns)
