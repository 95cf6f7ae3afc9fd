"""Helpers for parsing numbers and dates from strings, and for basic arithmetic."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    rint,
    substring_index,
    when,
)

from sessionveil.functions import as_column

NUMERIC_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]+)?\z"
YYYYMMDD_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def whole_number(text: Column | str) -> Column:
    """Parse a numeric string as a bigint, truncating decimals. Return null for other strings."""
    text = as_column(text)
    return when(
        text.rlike(NUMERIC_PATTERN), substring_index(text, ".", 1).cast("bigint")
    )


def parse_yyyymmdd(text: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date. Return null for other formats and invalid dates."""
    text = as_column(text)
    parts = (text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(YYYYMMDD_PATTERN), concat_ws("-", *parts).try_cast("date"))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < float("inf"), value)


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]``, preserving nulls, which ``least`` alone would skip."""
    value = as_column(value)
    return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))


def ceil_log2(number: Column | str) -> Column:
    """Return the smallest k >= 0 such that ``number <= 2^k``.

    Uses the bit length because a floating-point logarithm can be inexact at powers of two.
    """
    number = as_column(number)
    return when(number <= 1, 0).otherwise(length(F.bin(number - 1)))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even by scaling, rounding and rescaling, as pandas does. Never returns -0.0."""
    scale = 10**decimals
    return rint(value * scale) / scale + 0.0
