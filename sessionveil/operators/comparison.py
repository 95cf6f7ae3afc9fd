"""Compare private results with exact ones. The output is for tuning and must never be released."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from sessionveil.functions.values import round_half_even


def with_error_metrics(df: DataFrame, exact_col: str, private_col: str) -> DataFrame:
    """Add ``diff_absolute`` (the signed error) and ``diff_percent`` (null if the exact value is 0)."""
    error = col(private_col) - col(exact_col)
    percent_error = round_half_even(try_divide(error, col(exact_col)) * 100, 2)
    return df.withColumns({"diff_absolute": error, "diff_percent": percent_error})
