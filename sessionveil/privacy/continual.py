"""Private running totals on a single budget (Chan, Shi and Song, ACM TISSEC 2011)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
)

from sessionveil.privacy.noise import Noise
from sessionveil.sources.tables import cross_join_domains


def _next_multiple(step: Column, span: int) -> Column:
    return ceil(step / span) * span


@dataclass(frozen=True)
class CounterTree:
    """Running totals over steps 1 to ``horizon``, built from noisy counts of nested intervals.

    Each step closes one node: the longest interval in ``spans`` that ends at that step. A row
    contributes to at most one node per span, and a total sums only a few nodes, so noise doesn't
    accumulate over time. Noise is sampled once per node, when it closes. A late-arriving row that
    misses its shortest interval still counts in the longer ones, without weakening the privacy
    guarantee.
    """

    horizon: int
    epsilon: float
    spans: Sequence[int] = (1, 24, 168)

    def draw_nodes(
        self, counts_df: DataFrame, groups_df: DataFrame, steps: range, noise: Noise
    ) -> DataFrame:
        """Compute the noisy count ``dp_node`` for each public group and newly closed step.

        ``counts_df`` holds the number of ``rows`` received so far per group and ``step``.
        """
        keys = [*groups_df.columns, "step"]
        step = col("step")
        closing_steps = array_distinct(
            array(*(_next_multiple(step, span) for span in self.spans))
        )
        node_counts_df = (
            counts_df.withColumn("step", explode(closing_steps))
            .groupBy(*keys)
            .agg(F.sum("rows").alias("rows"))
        )
        num_levels = len(self.spans)
        row_count = coalesce("rows", lit(0))
        noisy_count = noise.laplace(
            "node", keys, row_count, num_levels, self.epsilon, num_levels
        )
        nodes_df = cross_join_domains(groups_df, step=steps).join(
            node_counts_df, keys, "left"
        )
        return nodes_df.select(*keys, noisy_count.alias("dp_node"))

    def totals(self, nodes_df: DataFrame, steps: range) -> DataFrame:
        """Return ``dp_node`` and running ``dp_total`` at ``steps``, given all nodes up to them."""
        group_cols = [
            column for column in nodes_df.columns if column not in ("step", "dp_node")
        ]
        step = col("step")
        # A node contributes to every total until a longer interval containing it closes.
        replaced_at = coalesce(
            *(
                when(step % span != 0, _next_multiple(step, span))
                for span in self.spans[1:]
            ),
            lit(self.horizon + 1),
        )
        return (
            nodes_df.withColumn("_at", explode(sequence(step, replaced_at - 1)))
            .filter(col("_at").between(steps[0], steps[-1]))
            .groupBy(*group_cols, col("_at").cast("int").alias("_at"))
            .agg(
                F.sum(when(step == col("_at"), col("dp_node"))).alias("dp_node"),
                F.sum("dp_node").alias("dp_total"),
            )
            .withColumnRenamed("_at", "step")
        )
