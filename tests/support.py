"""Helpers for building test data directories and comparing query results."""

import math
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sessionveil.schemas import TABLE_SCHEMAS


@cache
def _arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


def _connect():
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    return connection


class Tables:
    """A directory of Parquet tables. ``add`` appends one file per table to simulate a stream."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.path = str(folder)

    def add(self, **tables):
        for name, records in tables.items():
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            pq.write_table(
                pa.Table.from_pylist(list(records), _arrow_schema(name)), part_path
            )
        return self

    def records(self, name):
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def query(self, sql):
        """Run SQL against the tables in DuckDB and return an Arrow table."""
        connection = _connect()
        for name in TABLE_SCHEMAS:
            path = self.folder / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()

    def rows(self, sql):
        return rows(self.query(sql))


def rows(result):
    """Convert a DataFrame or Arrow table to a list of tuples with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def index_by_key(records, width=1):
    """Index rows by their first ``width`` columns. Keys must be unique; 1-tuples are unwrapped."""

    def unwrap(values):
        return values[0] if len(values) == 1 else values

    index = {unwrap(row[:width]): unwrap(row[width:]) for row in records}
    assert len(index) == len(records), "a key occurs twice"
    return index


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value:.6e}" for value in row if isinstance(value, float)]
    normalized = [
        value.timestamp() if hasattr(value, "tzinfo") else value for value in non_floats
    ]
    return repr(normalized), rounded_floats


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(map(_values_equal, left, right)), (
            left,
            right,
        )


def _normalize_type(data_type):
    return "timestamp" if pa.types.is_timestamp(data_type) else data_type


def assert_same_table(df, expected):
    """Assert that a DataFrame has the same column names, types and rows as an Arrow table."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_same_rows(rows(actual), rows(expected))


def plan_metrics(df, operator, metric):
    """Execute a DataFrame and return ``metric`` for each matching plan operator, top-down."""

    def walk(node):
        if node.nodeName() == operator:
            yield node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    fresh_df = df.select("*")
    fresh_df.collect()
    return list(walk(fresh_df._jdf.queryExecution().executedPlan()))


def file_contents(folder):
    """Map the relative path of every file under ``folder`` to its bytes, to detect changes."""
    files = sorted(path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


@contextmanager
def failing(owner, method, when=lambda *args: True):
    """Expect the block to end in a made-up failure, which a method raises for chosen arguments."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise OSError("made-up failure")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
