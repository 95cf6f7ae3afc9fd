"""A Silver table with schema evolution: columns are added as producers send new keys."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    from_json,
    inline,
    lit,
    map_from_arrays,
    transform,
)

from sessionveil.operators.new_fields import common_type, with_new_fields
from sessionveil.operators.silver import flatten_documents, is_complete
from sessionveil.schemas import SILVER_SCHEMA, SILVER_COLUMNS
from sessionveil.sinks.run_table import Manifest, RunTable
from sessionveil.storage import Location, create_empty_df

# More keys than this means producers are encoding data in key names. Fail rather than guess.
MAX_COLUMNS = 5_000
# Well below the variant size limit, so that large values are never copied into a variant.
_VARIANT_BYTES = 2**20

_BASE_SCHEMA = f"write_id bigint, {SILVER_SCHEMA}, spellings map<string, string>"
_COLUMN_METADATA_SCHEMA = (
    "struct<n: int, column_name: string, run_type: string, final_type: string>"
)


def extract_rows_with_new_fields(
    writes_df: DataFrame, exclude: Collection[str] = ()
) -> DataFrame:
    """Return the valid, complete writes with their Silver columns and new ``fields``.

    New fields may contain personal data. List a column in ``exclude`` to drop it along with all
    its nested fields.
    """
    flattened_df = flatten_documents(with_new_fields(writes_df, exclude))
    return flattened_df.filter(col("reason").isNull() & is_complete()).drop("reason")


class EvolvingSilver:
    """Stores runs with ``write_id``, the ten Silver columns and a typed column per new key path.

    Columns are only added or widened, and existing runs are not rewritten: each run records its
    columns in its manifest, and ``read`` casts them to the final types. When a numeric cast would
    reformat or round a value, ``spellings`` preserves the original text, so widening to string
    is always lossless.
    """

    def __init__(self, location: Location):
        self._runs = RunTable(location, "runs")
        self._spark = location.spark

    def write_run(self, run_id: str, rows: DataFrame, source: str = "") -> None:
        """Atomically write or overwrite one run from ``extract_rows_with_new_fields`` output.

        Column types are resolved over this run and all earlier runs. ``source`` records the run's
        lineage. ``rows`` is evaluated twice, so materialise it first.
        """
        kinds = _collect_value_kinds(
            manifest for run, manifest in self._runs.manifests().items() if run < run_id
        )
        kinds_df = (
            rows.select(inline("fields")).groupBy("name").agg(collect_set("kind"))
        )
        for name, run_kinds in kinds_df.take(MAX_COLUMNS + 1):
            kinds[name].update(run_kinds)
        if len(kinds) > MAX_COLUMNS:
            raise ValueError(
                f"over {MAX_COLUMNS} new keys; exclude the object that holds them"
            )
        typed_df = _project_typed_columns(rows, _resolve_column_types(kinds))
        columns = {
            name: {"type": data_type, "kinds": sorted(kinds[name])}
            for name, data_type in _resolve_column_types(kinds).items()
        }
        details = {"source": source, "columns": columns}
        self._runs.write(run_id, lambda folder: folder.save(typed_df), details)

    def sources(self) -> dict[str, str]:
        return {
            run_id: manifest.details["source"]
            for run_id, manifest in self._runs.manifests().items()
        }

    def column_types(self) -> dict[str, str]:
        """Return the final type of every column added by any run."""
        return _resolve_column_types(
            _collect_value_kinds(self._runs.manifests().values())
        )

    def read(self) -> DataFrame:
        """Read all runs as one table with ``run_id``. A column is null in runs that predate it."""
        final_types = self.column_types()
        runs_by_schema = defaultdict(dict)
        for run_id, manifest in self._runs.manifests().items():
            runs_by_schema[
                tuple(_resolve_column_types(_collect_value_kinds([manifest])).items())
            ][run_id] = manifest
        widened_dfs = (
            self._runs.read_all(_schema(dict(stored_types)), runs).selectExpr(
                "write_id",
                *SILVER_COLUMNS,
                *_build_widening_exprs(dict(stored_types), final_types),
                "run_id",
            )
            for stored_types, runs in runs_by_schema.items()
        )
        empty_df = create_empty_df(
            self._spark, f"{_schema(final_types)}, run_id string"
        )
        return reduce(DataFrame.union, widened_dfs, empty_df)

    def values(self) -> DataFrame:
        """Unpivot the added columns of ``read`` into one row per non-null value, as a string.

        ``run_type`` is the column's type as of that run; ``final_type`` is its type over all runs.
        """
        manifests = self._runs.manifests()
        final_types = self.column_types()
        types_by_run = {
            run_id: _resolve_column_types(
                _collect_value_kinds(
                    manifest for run, manifest in manifests.items() if run <= run_id
                )
            )
            for run_id in manifests
        }
        metadata_by_run = {
            run_id: [
                {
                    "n": n,
                    "column_name": name,
                    "run_type": types[name],
                    "final_type": final_types[name],
                }
                for n, name in enumerate(final_types)
                if name in types
            ]
            for run_id, types in types_by_run.items()
        }
        columns = from_json(
            lit(json.dumps(metadata_by_run)),
            f"map<string, array<{_COLUMN_METADATA_SCHEMA}>>",
        )
        casts = ", ".join(f"string(`{name}`)" for name in final_types)
        silver_df = self.read().withColumn(
            "texts", expr(f"CAST(array({casts}) AS array<string>)")
        )
        texts = col("texts")
        original_texts = col("spellings")

        def with_value(column: Column) -> Column:
            value = coalesce(original_texts[column["column_name"]], texts[column["n"]])
            return column.withField("value", value)

        # The added columns are sparse, so filter out nulls before exploding them into rows.
        non_null_columns = F.filter(
            columns[col("run_id")], lambda column: texts[column["n"]].isNotNull()
        )
        cells = inline(transform(non_null_columns, with_value))
        return silver_df.select("write_id", "run_id", cells).drop("n")


def _collect_value_kinds(manifests: Iterable[Manifest]) -> dict[str, set[str]]:
    """Collect the value kinds observed in each column across the given runs."""
    kinds = defaultdict(set)
    for manifest in manifests:
        for name, column in manifest.details["columns"].items():
            kinds[name].update(column["kinds"])
    return kinds


def _resolve_column_types(kinds: Mapping[str, set[str]]) -> dict[str, str]:
    return {name: common_type(kinds[name]) for name in sorted(kinds)}


def _schema(types: Mapping[str, str]) -> str:
    return "".join(
        [
            _BASE_SCHEMA,
            *(f", `{name}` {data_type}" for name, data_type in types.items()),
        ]
    )


def _project_typed_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    def build_type_predicate(target_type: str) -> str:
        names = (
            f"'{name}'" for name, data_type in types.items() if data_type == target_type
        )
        return f"name IN ({', '.join(names) or 'NULL'})"

    original_texts_sql = f"""map_filter(texts, (name, text) -> text != CASE
        WHEN {build_type_predicate("double")} THEN string(double(text))
        WHEN {build_type_predicate("bigint")} THEN string(bigint(text)) END)"""
    texts_df = rows.withColumn("texts", map_from_arrays("fields.name", "fields.text"))
    with_originals_df = texts_df.withColumn("spellings", expr(original_texts_sql))
    typed_exprs = [f"inline(array({_typed_struct_sql(types)}))"] if types else []
    return with_originals_df.selectExpr(
        "write_id", *SILVER_COLUMNS, "spellings", *typed_exprs
    )


def _typed_struct_sql(types: Mapping[str, str]) -> str:
    """Build SQL that converts the ``texts`` map to a struct with one typed field per column.

    Map lookups rescan the map for every column, whereas a variant cast only visits the few keys
    present in the row. Variants have a size limit, so large rows fall back to lookups.
    """
    schema = ", ".join(f"`{name}`: {data_type}" for name, data_type in types.items())
    lookups = (
        f"CAST(texts['{name}'] AS {data_type}) AS `{name}`"
        for name, data_type in types.items()
    )
    size_sql = "aggregate(fields, 0L, (n, f) -> n + octet_length(f.name) + octet_length(f.text))"
    return f"""IF({size_sql} <= {_VARIANT_BYTES},
        CAST(to_variant_object(texts) AS struct<{schema}>), struct({", ".join(lookups)}))"""


def _cast_sql(name: str, stored_type: str | None, target_type: str) -> str:
    value = f"CAST({f'`{name}`' if stored_type else 'NULL'} AS {target_type})"
    is_numeric_to_string = (
        stored_type in ("bigint", "double") and target_type == "string"
    )
    return f"coalesce(spellings['{name}'], {value})" if is_numeric_to_string else value


def _build_widening_exprs(
    stored_types: Mapping[str, str], final_types: Mapping[str, str]
) -> list[str]:
    """Build select expressions for ``spellings`` and the added columns in their final types.

    When a bigint is widened to double, its original text is preserved in ``spellings``.
    """
    widened_names = (
        name
        for name in stored_types
        if (stored_types[name], final_types[name]) == ("bigint", "double")
    )
    map_args = ", ".join(f"'{name}', string(`{name}`)" for name in widened_names)
    new_entries_sql = f"map_filter(map({map_args}), (name, text) -> isnotnull(text) AND isnull(spellings[name]))"
    return [
        (
            f"map_concat(spellings, {new_entries_sql}) AS spellings"
            if map_args
            else "spellings"
        ),
        *(
            f"{_cast_sql(name, stored_types.get(name), data_type)} AS `{name}`"
            for name, data_type in final_types.items()
        ),
    ]
