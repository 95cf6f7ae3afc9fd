"""Audit privacy loss with membership inference attacks (Jagielski et al., NeurIPS 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from sessionveil.privacy.analyses import Analysis
from sessionveil.privacy.budget import Budget
from sessionveil.privacy.noise import Noise, normal_tail_inverse
from sessionveil.sources.tables import cross_join_domains

# Failure probability of one confidence bound. It is tiny because every group has several bounds.
CONFIDENCE_BOUND_ALPHA = 1e-7


def simulate_attacks(
    analysis: Analysis,
    totals_df: DataFrame,
    budget: Budget,
    num_trials: int,
    noise: Noise,
) -> DataFrame:
    """Release every group ``num_trials`` times each with and without a canary session.

    The canary has the value farthest from the group's mean. The result has one row per group and
    ``attack``, counting the trials in which the attack's event occurred in the dataset it predicts
    (``hits``, true positives) and in the neighbouring one (``false_alarms``, false positives).
    """
    row_count = col("rows")
    total = col("total")
    canary_count = col("planted")
    if analysis.value:
        lower, upper = analysis.bounds
        increases_metric = total <= row_count * ((lower + upper) / 2)
        canary_value = when(increases_metric, upper).otherwise(lower)
        baseline_metric = coalesce(try_divide(total, row_count), lit(lower))
        canary_metric = (total + canary_value) / (row_count + 1)
    else:
        increases_metric = lit(True)
        canary_value = lit(0)
        baseline_metric = row_count
        canary_metric = row_count + 1
    targets_df = totals_df.filter(col("analysis") == analysis.name).withColumns(
        {
            "sessions": row_count,
            "direction": when(increases_metric, 1).otherwise(-1),
            "extreme": canary_value,
            "mark_without": baseline_metric,
            "mark_with": canary_metric,
        }
    )
    num_partitions = totals_df.sparkSession.sparkContext.defaultParallelism
    scenarios_df = cross_join_domains(targets_df, planted=(0, 1)).repartition(
        num_partitions
    )
    scenarios_df = cross_join_domains(
        scenarios_df, trial=range(num_trials)
    ).withColumns(
        {
            "rows": row_count + canary_count,
            "total": total + canary_count * col("extreme"),
        }
    )
    releases_df = analysis.release(
        scenarios_df, budget, noise, draw_keys=("planted", "trial")
    )

    dp_value = col("dp_value")
    direction = col("direction")
    attack_events = {
        "released": (dp_value.isNotNull(), 1),
        "withheld": (dp_value.isNull(), 0),
        "shifted": ((dp_value - col("mark_with")) * direction >= 0, 1),
        "unshifted": ((dp_value - col("mark_without")) * direction <= 0, 0),
    }
    outcomes = [
        struct(
            lit(attack).alias("attack"),
            count_if(event & (canary_count == prediction)).alias("hits"),
            count_if(event & (canary_count != prediction)).alias("false_alarms"),
        )
        for attack, (event, prediction) in attack_events.items()
    ]
    return (
        releases_df.groupBy("analysis", "group_key", "sessions")
        .agg(array(*outcomes).alias("outcomes"))
        .select("analysis", "group_key", "sessions", inline("outcomes"))
    )


def epsilon_lower_bound(num_trials: int, delta: float) -> Column:
    """Lower-bound epsilon using Wilson score intervals on ``hits`` and ``false_alarms``."""
    z = normal_tail_inverse(CONFIDENCE_BOUND_ALPHA)

    def build_wilson_bound(count_col: str, sign: str) -> str:
        margin = f"{z}D * sqrt({count_col} * (1 - {count_col} / {num_trials}) + {z * z / 4}D)"
        return f"({count_col} + {z * z / 2}D {sign} {margin}) / {num_trials + z * z}D"

    ratio = f"({build_wilson_bound('hits', '-')} - {delta!r}D) / ({build_wilson_bound('false_alarms', '+')})"
    return expr(f"ln(greatest({ratio}, 1D))")
