"""Privacy budget accounting for releases. Amounts are decimals, so sums are exact."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import partial, reduce
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    sort_array,
    struct,
)

from sessionveil.functions.clock import utc_day
from sessionveil.functions.values import sum_or_zero
from sessionveil.operators.ordered import OrderedGroups, first_per_group
from sessionveil.storage import checkpoint

EPSILON_SUM_TYPE = "decimal(20,3)"
DELTA_SUM_TYPE = "decimal(24,12)"

# Requests that match on these columns refer to the same release.
RELEASE_KEYS = ("account", "run_id", "analysis")

# Above this row count, balances and grants use a shuffle join instead of a broadcast join.
MAX_BROADCAST_ROWS = 500_000

_REQUEST_ORDER = ("requested_at", "request_id")
_VALID_BUDGET_SQL = "coalesce(epsilon > 0 AND delta >= 0 AND delta < 1, false)"


@dataclass(frozen=True)
class BudgetLimit:
    """The lifetime privacy budget of one account."""

    epsilon: Decimal = Decimal(100)
    delta: Decimal = Decimal("0.00003")

    def covers(self, epsilon: str, delta: str) -> str:
        """Return a SQL predicate that checks both expressions are within the limit."""
        return f"({epsilon} <= {self.epsilon:f}BD AND {delta} <= {self.delta:f}BD)"


def first_charges(requests: DataFrame) -> DataFrame:
    """Return the earliest valid request per release. Later ones are replays and are not charged."""
    earliest = F.min(struct(*_REQUEST_ORDER, "epsilon", "delta"))
    return (
        requests.filter(_VALID_BUDGET_SQL)
        .groupBy(*RELEASE_KEYS)
        .agg(earliest.alias("earliest"))
        .select(*RELEASE_KEYS, "earliest.*")
        .select(*requests.columns)
    )


def build_daily_ledger(
    charges: DataFrame, allowance: BudgetLimit = BudgetLimit()
) -> DataFrame:
    """Return each account's daily and cumulative budget spend by UTC day."""
    cumulative = Window.partitionBy("account").orderBy("spend_day")
    return (
        charges.groupBy("account", utc_day("requested_at").alias("spend_day"))
        .agg(
            F.count("*").alias("releases"),
            F.sum("epsilon").cast(EPSILON_SUM_TYPE).alias("epsilon_spent"),
            F.sum("delta").cast(DELTA_SUM_TYPE).alias("delta_spent"),
        )
        .withColumns(
            {
                "epsilon_total": F.sum("epsilon_spent")
                .over(cumulative)
                .cast(EPSILON_SUM_TYPE),
                "delta_total": F.sum("delta_spent")
                .over(cumulative)
                .cast(DELTA_SUM_TYPE),
            }
        )
        .withColumn(
            "over_budget", ~expr(allowance.covers("epsilon_total", "delta_total"))
        )
    )


def evaluate_budget_requests(
    requests: DataFrame, allowance: BudgetLimit = BudgetLimit(), lookahead: int = 1_000
) -> DataFrame:
    """Evaluate each account's requests in order, returning each decision and the running totals.

    A request is ``invalid``, a ``replay`` of a granted release, ``granted`` if it fits the
    account's remaining budget, or otherwise ``refused``.
    """
    queued = requests.withColumn("turn", struct(*_REQUEST_ORDER))
    grants = _find_grants(queued, allowance, lookahead)
    decisions = queued.join(grants, list(RELEASE_KEYS), "left").selectExpr(
        "account",
        *_REQUEST_ORDER,
        "IF(turn = granted_turn, epsilon, 0) AS epsilon",
        "IF(turn = granted_turn, delta, 0) AS delta",
        f"""CASE WHEN NOT {_VALID_BUDGET_SQL} THEN 'invalid'
                 WHEN turn > granted_turn THEN 'replay'
                 WHEN turn = granted_turn THEN 'granted'
                 ELSE 'refused' END AS decision""",
    )
    groups = OrderedGroups.fit(requests, ["account"], _REQUEST_ORDER)
    return groups.running_sum(
        decisions, epsilon_total="epsilon", delta_total="delta"
    ).select(
        "request_id",
        "account",
        "decision",
        col("epsilon_total").cast(EPSILON_SUM_TYPE),
        col("delta_total").cast(DELTA_SUM_TYPE),
    )


def _find_grants(
    queued: DataFrame, allowance: BudgetLimit, lookahead: int
) -> DataFrame:
    """Return the ``granted_turn`` of every granted release.

    Each decision depends on the previous ones, but an account may be too large for a single task,
    so two kinds of pass alternate. One evaluates the next ``lookahead`` requests of each account
    sequentially, which completes most accounts. The other grants in bulk up to each account's next
    refusal. After each pass, requests that can no longer be granted are dropped. Only refusals
    between grants need extra passes, and these are rare because the remaining budget only shrinks.
    """
    within_budget = allowance.covers("spent_epsilon + epsilon", "spent_delta + delta")
    waiting = (
        queued.filter(_VALID_BUDGET_SQL)
        .selectExpr(
            *RELEASE_KEYS,
            "turn",
            "epsilon",
            "delta",
            f"CAST(0 AS {EPSILON_SUM_TYPE}) AS spent_epsilon",
            f"CAST(0 AS {DELTA_SUM_TYPE}) AS spent_delta",
        )
        .filter(within_budget)
    )
    grants_by_pass, total_grants = [], 0
    for run_pass in cycle(
        (partial(_decide_next, lookahead=lookahead), _grant_until_refusal)
    ):
        granted, accounts = run_pass(waiting, allowance)
        num_unfinished, num_grants = accounts.agg(
            count_if("has_more"), sum_or_zero("grants")
        ).first()
        grants_by_pass.append(granted)
        total_grants += num_grants
        if not num_unfinished:
            return _broadcast_if_small(
                reduce(DataFrame.union, grants_by_pass), total_grants
            )
        balances = accounts.filter("has_more").drop("has_more", "grants")
        waiting = checkpoint(
            waiting.drop("spent_epsilon", "spent_delta")
            .join(_broadcast_if_small(balances, num_unfinished), "account")
            .filter(f"turn > last_turn AND {within_budget}")
            .drop("last_turn")
            .join(
                _broadcast_if_small(granted, num_grants),
                list(RELEASE_KEYS),
                "left_anti",
            )
        )


def _broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` is at most ``MAX_BROADCAST_ROWS``.

    Spark can't estimate a checkpoint's size, and would otherwise shuffle all requests by a hot key.
    """
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def _grant_until_refusal(
    waiting: DataFrame, allowance: BudgetLimit
) -> tuple[DataFrame, DataFrame]:
    """Return the grants before each account's next refusal, and its balance at that point.

    Until that refusal, the first request for a release is granted and the others are replays.
    """
    first_requests = checkpoint(
        waiting.groupBy(*RELEASE_KEYS, "spent_epsilon", "spent_delta")
        .agg(F.min(struct("turn", "epsilon", "delta")).alias("first"))
        .select(*RELEASE_KEYS, "spent_epsilon", "spent_delta", "first.*")
    )
    running_totals = OrderedGroups.fit(
        first_requests, ["account"], ["turn"]
    ).running_sum(first_requests, more_epsilon="epsilon", more_delta="delta")
    within_budget = allowance.covers(
        "spent_epsilon + more_epsilon", "spent_delta + more_delta"
    )
    evaluated = checkpoint(running_totals.withColumn("fits", expr(within_budget)))
    epsilon, delta = (
        expr(f"spent_{name} + IF(fits, more_{name}, 0)")
        for name in ("epsilon", "delta")
    )
    accounts = evaluated.groupBy("account").agg(
        F.max(epsilon).cast(EPSILON_SUM_TYPE).alias("spent_epsilon"),
        F.max(delta).cast(DELTA_SUM_TYPE).alias("spent_delta"),
        expr("min(IF(fits, NULL, turn)) AS last_turn"),
        expr("NOT bool_and(fits) AS has_more"),
        expr("count_if(fits) AS grants"),
    )
    granted = evaluated.filter("fits").select(
        *RELEASE_KEYS, col("turn").alias("granted_turn")
    )
    return granted, checkpoint(accounts)


def _decide_next(
    waiting: DataFrame, allowance: BudgetLimit, lookahead: int
) -> tuple[DataFrame, DataFrame]:
    """Fold over each account's next ``lookahead`` requests, returning its grants and new balance."""
    request = struct(
        "turn", struct("run_id", "analysis").alias("release"), "epsilon", "delta"
    )
    within_budget = allowance.covers(
        "book.epsilon + next.epsilon", "book.delta + next.delta"
    )
    fold_sql = f"""aggregate(
        queue,
        struct(spent_epsilon AS epsilon, spent_delta AS delta, slice(queue, 1, 0) AS granted),
        (book, next) -> IF(
            {within_budget} AND NOT array_contains(book.granted.release, next.release),
            struct(CAST(book.epsilon + next.epsilon AS {EPSILON_SUM_TYPE}) AS epsilon,
                   CAST(book.delta + next.delta AS {DELTA_SUM_TYPE}) AS delta,
                   concat(book.granted, array(next)) AS granted),
            book))"""
    accounts = checkpoint(
        first_per_group(
            waiting,
            ["account"],
            [f"turn.{field}" for field in _REQUEST_ORDER],
            lookahead,
        )
        .groupBy("account", "spent_epsilon", "spent_delta")
        .agg(sort_array(collect_list(request)).alias("queue"))
        .withColumn("book", expr(fold_sql))
        .selectExpr(
            "account",
            "book.epsilon AS spent_epsilon",
            "book.delta AS spent_delta",
            "book.granted",
            "size(book.granted) AS grants",
            f"size(queue) = {lookahead} AS has_more",
            "element_at(queue, -1).turn AS last_turn",
        )
    )
    granted = accounts.select("account", inline("granted")).select(
        "account", "release.*", col("turn").alias("granted_turn")
    )
    return granted, accounts.drop("granted")
