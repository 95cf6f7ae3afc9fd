"""Shared DataFrame helpers for the corpus operators: document keys, salting and materialization."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from sessionveil.session import defaults
from sessionveil.storage import Location

# Composite document key. The text hash (version) distinguishes rows that incorrectly share an id.
DOCUMENT_KEYS = ["doc_id", "version"]
MIN_SALTS = 64

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def encode_utf8(column: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(F.array(value), lambda x: func(x))[0]


def remove_at_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at zero-based ``positions`` from a non-empty array, in linear time."""

    def select_remaining(array: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(array) - 1), positions)
        return transform(remaining, lambda position: array[position])

    return bound(items, select_remaining)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def packed(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return struct(*map(_quote_identifier, rows.columns)).alias("row")


def pack_with_document_keys(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``version`` and a ``row`` struct containing all input columns."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        F.hash("text").alias("version"),
        packed(docs),
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text`` for documents with a non-null id."""
    rows = pack_with_document_keys(docs).filter("doc_id IS NOT NULL")
    return rows.select(*DOCUMENT_KEYS, col("row.text").alias("text"))


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand ``row`` into columns and add ``results``, replacing any fields with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns.update({name: result.alias(name) for name, result in results.items()})
    return rows.select(*columns.values())


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column with the same name."""
    combined = rows.select(packed(rows), struct_col.alias("result"))
    fields = combined.schema["result"].dataType.names
    return unpack_rows(combined, **{name: col("result")[name] for name in fields})


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table, with one row per key, to wide rows.

    Uses a shuffle hash join so the wide side is neither sorted nor broadcast.
    """
    return rows.join(lookup.hint("shuffle_hash"), list(keys), how)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    num_salts = max(MIN_SALTS, get_shuffle_partitions(rows))
    return rows.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(num_salts)).cast("int")
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    where: str = "true",
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups whose aggregates satisfy ``where``.

    Each aggregation is a ``(function, column)`` pair. The function must be able to merge its own
    partial results (sum, min, max, bit_or). Groups are salted by ``salt_cols`` so that a hot key
    is spread across tasks, whereas a plain window would send all of its rows to one.
    """
    salted = _with_salt(rows, salt_cols)
    group_window = Window.partitionBy(*keys)
    partials = salted.groupBy(*keys, "_salt").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    totals = partials.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return attach(salted, totals.filter(where), [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on salted keys, replicating each key's few ``lookup`` rows once per salt in use."""
    salted = _with_salt(rows, salt_cols)
    replicated = (
        salted.select(*keys, "_salt").distinct().join(lookup.hint("merge"), list(keys))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def materialize(rows: DataFrame, folder: Location) -> DataFrame:
    """Write ``rows`` to a new table in a shared folder, clean up shuffle files and read it back."""
    table = folder / uuid.uuid4().hex
    with defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        table.save(rows, compression="zstd")
    return table.read(rows.schema)
