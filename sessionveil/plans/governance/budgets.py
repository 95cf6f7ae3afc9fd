"""Track and enforce per-account privacy budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionveil.operators.spending import (
    BudgetLimit,
    build_daily_ledger,
    evaluate_budget_requests,
    first_charges,
)
from sessionveil.schemas import TABLE_SCHEMAS
from sessionveil.sinks.versioned import VersionedTable
from sessionveil.sources.tables import read_table
from sessionveil.storage import resolve_output_folder


def privacy_budget_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget_limit: BudgetLimit = BudgetLimit(),
) -> DataFrame:
    """Merge release requests into the charges table and write each account's daily spend.

    Loading is idempotent because each release is charged only once. Accounts that exceed
    ``budget_limit`` are flagged, but their requests are not rejected.
    """
    output = resolve_output_folder(spark, output_dir, "budget")
    charges = VersionedTable(
        output / "charges", TABLE_SCHEMAS["release_requests"], first_charges
    )
    requests = read_table(spark, data_dir, "release_requests")
    charges.commit(charges.next_version(), first_charges(requests))
    return (output / "ledger").write(build_daily_ledger(charges.read(), budget_limit))


def privacy_budget_gate(
    spark: SparkSession, data_dir: str, budget_limit: BudgetLimit = BudgetLimit()
) -> DataFrame:
    """Approve or reject requests sequentially so that no account exceeds its budget limit."""
    return evaluate_budget_requests(
        read_table(spark, data_dir, "release_requests"), budget_limit
    )
