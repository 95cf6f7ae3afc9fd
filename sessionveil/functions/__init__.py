"""Column expressions. None of them depends on the session's time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

# Options of ``from_json`` for what this library wrote itself, which may hold strings of any length.
INTERNAL_JSON_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that later filters read instead of computing it again.

    Catalyst copies a plain projection into every filter above it, but never a generator.
    """
    return rows.withColumn(name, explode(array(value)))
