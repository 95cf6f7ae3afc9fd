"""Measure re-identification and disclosure risks in Silver and Gold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    lag,
    lit,
    octet_length,
    spark_partition_id,
)

from sessionveil.functions.clock import interval_index, utc_day
from sessionveil.functions.values import ceil_log2
from sessionveil.operators.ordered import first_per_group
from sessionveil.operators.silver import silver_from_events
from sessionveil.privacy import DEFAULT_BUDGET, Budget, Noise
from sessionveil.privacy.analyses import ANALYSES, compute_gold_totals
from sessionveil.privacy.audit import simulate_attacks, epsilon_lower_bound
from sessionveil.sources.tables import read_table

# Silver columns whose values an attacker could know from external sources.
QUASI_IDENTIFIERS = ("date", "continent", "country", "device", "browser", "os")


def silver_uniqueness_risk(
    spark: SparkSession, data_dir: str, max_k: int = 10
) -> DataFrame:
    """Compute Silver's k-anonymity distribution to measure re-identification risk without ids.

    An equivalence class is a set of rows with identical quasi-identifiers, and ``k`` is its visitor
    count, capped at ``max_k``. Large classes are never materialised or joined: all rows start in
    the ``max_k`` bucket, and rows in smaller classes are then reassigned to their actual ``k``.
    """
    silver = silver_from_events(
        read_table(spark, data_dir, "session_events"), ["visitor_id"]
    )
    sessions = silver.filter("visitor_id IS NOT NULL").select(
        _equivalence_class_key().alias("class"), "visitor_id", lit(1).alias("sessions")
    )
    candidates = _get_first_visitors_per_class(sessions, max_k)
    first_visitors = first_per_group(
        candidates, ["class"], ["visitor_id"], max_k
    ).withColumn("k", F.max("position").over(Window.partitionBy("class")))
    baseline = sessions.selectExpr(
        "visitor_id", f"{max_k} AS k", "sessions", "0 AS classes"
    )
    # Keep one visitor from each large class so that the class is still counted.
    adjustments = first_visitors.filter(f"k < {max_k} OR position = 1").selectExpr(
        "visitor_id",
        f"""inline(array(
            struct(k, sessions, int(position = 1) AS classes),
            struct({max_k} AS k, -sessions AS sessions, 0 AS classes)))""",
    )
    return (
        baseline.union(adjustments)
        .groupBy("k", "visitor_id")
        .agg(F.sum("sessions").alias("sessions"), F.sum("classes").alias("classes"))
        .filter("sessions > 0")
        .groupBy("k")
        .agg(
            F.sum("classes").alias("classes"),
            F.sum("sessions").alias("sessions"),
            count("*").alias("visitors"),
        )
        .selectExpr("*", "sessions / sum(sessions) OVER () AS session_share")
    )


def _equivalence_class_key() -> Column:
    """Encode the quasi-identifiers as one string key, cheaper to sort and shuffle than six columns.

    Values are length-prefixed and nulls are encoded as '-', so keys cannot collide.
    """
    parts = (concat(octet_length(name), lit(":"), name) for name in QUASI_IDENTIFIERS)
    return concat(*(coalesce(part, lit("-")) for part in parts))


def _get_first_visitors_per_class(sessions: DataFrame, limit: int) -> DataFrame:
    """Count sessions per class and visitor, exactly for at least the first ``limit`` per class.

    Those visitors also rank within ``limit`` in every input partition they appear in, so Spark can
    drop rows beyond that rank before the first shuffle. No group in that shuffle is larger than an
    input partition, even if a class is heavily skewed towards one visitor.
    """
    partition_window = Window.partitionBy("class", "split").orderBy("visitor_id")
    top_ranked = (
        sessions.withColumn("split", spark_partition_id())
        .withColumn("rank", dense_rank().over(partition_window))
        .filter(col("rank") <= limit)
    )
    partial_counts = _sum_sessions_per_visitor(top_ranked, "class", "split")
    return _sum_sessions_per_visitor(partial_counts, "class")


def _sum_sessions_per_visitor(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``sessions`` per group and visitor. Windows reuse the ranking's shuffle and sort."""
    window = Window.partitionBy(*keys).orderBy("visitor_id")
    session_count = F.sum("sessions").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        df.withColumns(
            {"sessions": session_count, "previous": lag("visitor_id").over(window)}
        )
        .filter("previous IS DISTINCT FROM visitor_id")
        .select(*keys, "visitor_id", "sessions")
    )


def gold_differencing_exposure(
    spark: SparkSession, data_dir: str, refresh_seconds: int = 30
) -> DataFrame:
    """Count sessions exposed to a differencing attack on two consecutive exact Gold runs.

    A session's exact time leaks when it is the only new one for its device in a refresh interval.
    """
    silver = silver_from_events(
        read_table(spark, data_dir, "session_events"), ["enqueued_at"]
    )
    return (
        silver.filter("total_time_on_page IS NOT NULL")
        .groupBy(
            "device",
            utc_day("enqueued_at").alias("refresh_day"),
            interval_index("enqueued_at", refresh_seconds),
        )
        .count()
        .groupBy("device", "refresh_day")
        .agg(
            F.sum("count").alias("sessions"),
            count("*").alias("refreshes"),
            count_if(col("count") == 1).alias("exposed_sessions"),
        )
        .selectExpr("*", "exposed_sessions / sessions AS exposed_share")
    )


def visitor_privacy_loss(
    spark: SparkSession, data_dir: str, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Compute the visitor-level privacy loss under Gold's session-level guarantee.

    By group privacy, k sessions incur k times the epsilon. Visitors are bucketed by session count,
    rounded up to a power of two; ``worst_epsilon`` covers one run and both of its analyses.
    """
    silver = silver_from_events(
        read_table(spark, data_dir, "session_events"), ["visitor_id"]
    )
    per_visitor = silver.filter("visitor_id IS NOT NULL").groupBy("visitor_id").count()
    epsilon_per_session = float(budget.epsilon * len(ANALYSES))
    return (
        per_visitor.groupBy(F.pow(2, ceil_log2("count")).cast("bigint").alias("up_to"))
        .agg(
            count("*").alias("visitors"),
            F.sum("count").alias("sessions"),
            (F.max("count") * epsilon_per_session).alias("worst_epsilon"),
        )
        .selectExpr("*", "sessions / sum(sessions) OVER () AS session_share")
    )


def dp_guarantee_audit(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = DEFAULT_BUDGET,
    trials: int = 5_000,
) -> DataFrame:
    """Audit Gold's DP guarantee by simulating releases with and without a canary session.

    Returns the strongest of four attacks for each group, with its lower bound on epsilon. The audit
    passes if that bound is within the budget. It can refute the guarantee but cannot prove it;
    5,000 trials are enough to refute epsilon 5 for a release without noise.
    """
    totals = compute_gold_totals(
        silver_from_events(read_table(spark, data_dir, "session_events"))
    )
    noise = Noise()
    attacks = reduce(
        DataFrame.union,
        (
            simulate_attacks(analysis, totals, budget, trials, noise)
            for analysis in ANALYSES
        ),
    ).withColumn("epsilon_lower_bound", epsilon_lower_bound(trials, budget.delta))
    strength_order = [
        desc("epsilon_lower_bound"),
        expr("false_alarms - hits"),
        "attack",
    ]
    return first_per_group(
        attacks, ["analysis", "group_key"], strength_order, 1
    ).select(
        *attacks.columns,
        lit(trials).alias("trials"),
        lit(float(budget.epsilon)).alias("epsilon_claimed"),
        (col("epsilon_lower_bound") <= budget.epsilon).alias("claim_holds"),
    )
