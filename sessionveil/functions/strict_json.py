"""Strict JSON parsing: exactly one object of any size, keeping the last value of a duplicate key.

Type coercion rules: a number or boolean in a string field keeps its original literal. A number or
numeric string in an integer field is truncated. Any other type mismatch yields null.

The rules are applied on top of Spark's variant type, which, unlike ``from_json``, distinguishes a
missing key from a null value.

Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped in
an array and followed by a random sentinel. The sentinel is the second element only if the input is
exactly one value.

Spark also rejects some valid JSON: over 1,000 nesting levels or digits, keys over 50,000
characters, strings over 20 million characters, and duplicate keys unless
``spark.sql.variant.allowDuplicateKeys`` is enabled. Only rejected inputs fall back to a Python
parser, which has no such limits and determines the final result.
"""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    from_json,
    get,
    lit,
    ltrim,
    schema_of_variant,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from sessionveil.functions import json_tokens, with_computed_once
from sessionveil.functions.values import whole_number
from sessionveil.workers import ship_package

UNREADABLE = "unreadable"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"

_BYTE_ORDER_MARK = "\ufeff"
_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_ROOT = "$[0]"
_MAX_SHALLOW_BRACKETS = 100
_NAMED_FIELDS_SCHEMA = (
    "map<string, struct<json_type: string, text: string, whole: bigint>>"
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Group 2 captures the next number or boolean field value. Group 1 captures the preceding text,
# consuming each string literal whole so that nothing inside a string can match.
_NEXT_UNQUOTED_VALUE_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?![ \t\r\n]*+[-0-9tf]))*+:[ \t\r\n]*+)({_NUMBER_PATTERN}|true|false)'


def _parse_sql(json_col: str, all_text: bool = False) -> str:
    """Build SQL to parse a column. ``all_text`` reads numbers and booleans as verbatim strings."""
    json_sql = f"IF(startswith(`{json_col}`, '{_BYTE_ORDER_MARK}'), substr(`{json_col}`, 2), `{json_col}`)"
    if all_text:
        json_sql = f"""regexp_replace({json_sql}, r'{_NEXT_UNQUOTED_VALUE_PATTERN}', '$1"$2"')"""
    return f"""try_parse_json(concat('[', {json_sql}, ',"{_END_SENTINEL}"]'))"""


def _field_sql(parsed_col: str, path: str, data_type: str) -> str:
    return f"try_variant_get({parsed_col}, '{_ROOT}.{path}', '{data_type}')"


def _build_struct_type(leaf_types: Mapping[str, str]) -> str:
    """Build the DDL for a nested struct from a mapping of dotted paths to types."""
    children = defaultdict(dict)
    for path, data_type in leaf_types.items():
        key, _, subpath = path.partition(".")
        children[key][subpath] = data_type
    fields = (
        f"{key}: {subtree.get('') or _build_struct_type(subtree)}"
        for key, subtree in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def _classify_parse_error(json_col: str, parsed_col: Column | str) -> Column:
    json_col = col(json_col)
    is_single_value = try_variant_get(parsed_col, "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )
    is_object = ltrim(
        json_col, lit(_BYTE_ORDER_MARK + json_tokens.WHITESPACE)
    ).startswith("{")
    return (
        when(json_col.isNull(), UNREADABLE)
        .when(~is_single_value, NOT_JSON)
        .when(~is_object, NOT_OBJECT)
    )


def with_tokenized(
    df: DataFrame,
    output_col: str,
    json_col: Column,
    extract: Callable[[dict], Any],
    schema: str,
) -> DataFrame:
    """Parse JSON in Python and add a struct with the error (``fault``) or result (``object``).

    ``extract`` converts the parsed object to a value matching ``schema``. Null input yields null at
    almost no cost, so pass null for every row that Spark can parse natively.
    """
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(f"fault string, object {schema}")
    arrow_type = to_arrow_type(result_schema)

    def tokenize(texts: pa.Array) -> pa.Array:
        not_null = texts.is_valid()
        results = pa.array(
            (_read(text.as_py(), extract) for text in texts.filter(not_null)),
            arrow_type,
        )
        not_null = not_null.to_numpy(zero_copy_only=False)
        return results.take(pa.array(not_null.cumsum() - 1, mask=~not_null))

    return with_computed_once(
        df, output_col, arrow_udf(tokenize, result_schema)(json_col.cast("binary"))
    )


def _read(json_bytes: bytes, extract: Callable[[dict], Any]) -> dict:
    try:
        value = json_tokens.parse(
            json_bytes.decode(errors="replace").removeprefix(_BYTE_ORDER_MARK)
        )
    except ValueError:
        return {"fault": NOT_JSON}
    return (
        {"object": extract(value)} if isinstance(value, dict) else {"fault": NOT_OBJECT}
    )


def _extract_named_fields(
    document: dict, paths: Sequence[str]
) -> list[tuple[str, tuple]]:
    """Extract the values at each dotted path and its parent paths, skipping missing keys."""
    values_by_path = {}
    for keys in (path.split(".") for path in paths):
        value = document
        for depth, key in enumerate(keys, start=1):
            if not isinstance(value, dict) or key not in value:
                break
            values_by_path[".".join(keys[:depth])] = value = value[key]
    converters = (json_tokens.json_type, json_tokens.as_text, json_tokens.whole_part)
    return [
        (path, tuple(convert(value) for convert in converters))
        for path, value in values_by_path.items()
    ]


@dataclass(frozen=True)
class JsonColumn:
    """A JSON string column, parsed once by ``attach`` and then accessed field by field.

    Fields are declared up front in ``texts``, ``integers`` and ``booleans``, because extracting
    them in a single pass is faster than looking each one up separately.
    """

    text: str
    texts: Sequence[str] = ()
    integers: Sequence[str] = ()
    booleans: Sequence[str] = ()
    parsed: str = "parsed_json"
    tokenized: str = "tokenized_json"

    def parse(
        self,
        df: DataFrame,
        extract: Callable[[dict], Any],
        schema: str,
        shallow: bool = False,
    ) -> DataFrame:
        """Add the ``parsed`` and ``tokenized`` columns, applying ``extract`` to JSON Spark rejects.

        ``schema_of_variant`` overflows the stack on deeply nested values that Spark can still
        parse. To use it on whole documents, set ``shallow``, which routes potentially deep
        documents to the Python fallback.
        """
        parse_expr = _parse_sql(self.text)
        if shallow:
            without_brackets = f"replace(replace(`{self.text}`, '{{'), '[')"
            bracket_count = (
                f"octet_length(`{self.text}`) - octet_length({without_brackets})"
            )
            parse_expr = (
                f"IF({bracket_count} <= {_MAX_SHALLOW_BRACKETS}, {parse_expr}, NULL)"
            )
        df = with_computed_once(df, self.parsed, expr(parse_expr))
        rejected_json = when(col(self.parsed).isNull(), col(self.text))
        return with_tokenized(df, self.tokenized, rejected_json, extract, schema)

    def attach(self, df: DataFrame) -> DataFrame:
        # Only JSON strings can be cast to binary, whereas any value can be cast to a Spark string.
        leaf_types = dict.fromkeys(self.texts, "binary")
        leaf_types |= dict.fromkeys([*self.integers, *self.booleans], "variant")
        df = self.parse(
            df,
            partial(_extract_named_fields, paths=list(leaf_types)),
            _NAMED_FIELDS_SCHEMA,
        )
        if leaf_types:
            df = with_computed_once(
                df, "fetched_json", self.value(_build_struct_type(leaf_types))
            )
        if self.texts:
            # Variants reformat numbers, so reparse the rare rows that lack an expected string.
            lacks_string = " OR ".join(
                f"fetched_json.{path} IS NULL" for path in self.texts
            )
            needs_reparse = f"{self.parsed} IS NOT NULL AND ({lacks_string})"
            reparsed = expr(
                f"IF({needs_reparse}, {_parse_sql(self.text, all_text=True)}, NULL)"
            )
            df = with_computed_once(df, "written_json", reparsed)
        return df

    def fault(self) -> Column:
        """Return the parse error code, or null if the input is exactly one JSON object."""
        tokenized = col(self.tokenized)
        native_error = _classify_parse_error(self.text, self.parsed)
        return when(tokenized.isNull(), native_error).otherwise(tokenized["fault"])

    def value(self, data_type: str = "variant") -> Column:
        """Cast the Spark-parsed value to ``data_type``, with null wherever the cast fails."""
        return try_variant_get(self.parsed, _ROOT, data_type)

    def text_at(
        self, path: str, absent: str | None = None, or_parent: bool = False
    ) -> Column:
        """Return a field declared in ``texts``. With ``or_parent``, fall back to a scalar parent.

        Defaults to ``absent`` if the key is missing or its parent is not an object.
        """
        candidates = [f"string(fetched_json.{path})"]
        for lookup_path in (path, path.rpartition(".")[0])[: 1 + or_parent]:
            verbatim_sql = _field_sql("written_json", lookup_path, "binary")
            candidates += [
                f"string({verbatim_sql})",
                f"{self._token(lookup_path)}.text",
            ]
        text = expr(f"coalesce({', '.join(candidates)})")
        verbatim_sql = _field_sql("written_json", path, "variant")
        is_absent = expr(f"{verbatim_sql} IS NULL AND {self._token(path)} IS NULL")
        return text if absent is None else coalesce(text, when(is_absent, absent))

    def integer_at(self, path: str, absent: int | None = None) -> Column:
        """Return a field declared in ``integers``.

        Defaults to ``absent`` if the key is missing or its parent is not an object.
        """
        value = col(f"fetched_json.{path}")
        token = expr(self._token(path))
        text = value.try_cast("binary").cast("string")
        number = value.try_cast("bigint")
        return (
            when(
                token.isNotNull(), coalesce(token["whole"], whole_number(token["text"]))
            )
            .when(value.isNull(), absent)
            .when(text.isNotNull(), whole_number(text))
            .when(number.isNotNull() & (schema_of_variant(value) != "BOOLEAN"), number)
        )

    def boolean_at(self, path: str) -> Column:
        """Return a field declared in ``booleans``, or null if the value is not a boolean."""
        value = f"fetched_json.{path}"
        token = self._token(path)
        return expr(
            f"""CASE WHEN {token}.json_type = 'boolean' THEN boolean({token}.text)
                     WHEN try_cast({value} AS boolean) IS NULL THEN NULL
                     WHEN schema_of_variant({value}) = 'BOOLEAN' THEN boolean({value}) END"""
        )

    def _token(self, path: str) -> str:
        return f"{self.tokenized}.object['{path}']"


def with_string_struct(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Parse ``json_col``, adding an error code (``fault``) and a struct of strings (``object``).

    ``from_json`` is three times as fast as variant parsing for whole nested objects, so it is
    tried first. Only rows that the strict parsing rules might affect are reparsed.
    """

    def apply_strict_rules(parsed: Column) -> Column:
        strings = try_variant_get(parsed, _ROOT, schema.replace(": string", ": binary"))
        result = struct(
            _classify_parse_error(json_col, parsed).alias("fault"),
            strings.cast(schema).alias("object"),
        )
        return when(parsed.isNotNull() | col(json_col).isNull(), result)

    struct_type = StructType.fromDDL(schema)
    strict_result = _evaluate_once(
        expr(_parse_sql(json_col, all_text=True)), apply_strict_rules
    )
    parsed_df = with_computed_once(
        df, "reading", coalesce(_try_fast_parse(json_col, struct_type), strict_result)
    )
    rejected_json = when(col("reading").isNull(), col(json_col))
    parsed_df = with_tokenized(
        parsed_df,
        "tokenized",
        rejected_json,
        partial(_coerce_to_schema, data_type=struct_type),
        schema,
    )
    final_result = coalesce("reading", "tokenized")
    return parsed_df.withColumn("reading", final_result).select(
        *df.columns, "reading.*"
    )


def _coerce_to_schema(value: Any, data_type: DataType) -> Any:
    """Coerce a parsed value to a nested schema of strings, replacing type mismatches with null."""
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: _coerce_to_schema(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [_coerce_to_schema(element, data_type.elementType) for element in value]
    return json_tokens.as_text(value) if isinstance(data_type, StringType) else None


def _try_fast_parse(json_col: str, schema: StructType) -> Column:
    """Parse with ``from_json``. Return null unless the object unambiguously matches ``schema``."""
    array_type = ArrayType(
        StructType([*schema, StructField(_END_SENTINEL, BooleanType())])
    )
    parsed_envelope = from_json(
        concat(
            lit(f'{{"{_END_SENTINEL}":['),
            json_col,
            lit(f',{{"{_END_SENTINEL}":true}}]}}'),
        ),
        StructType().add(_END_SENTINEL, array_type).add("damaged", StringType()),
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "damaged",
        },
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        value, sentinel = (get(envelope[_END_SENTINEL], index) for index in (0, 1))
        is_valid = (
            envelope["damaged"].isNull() & value.isNotNull() & sentinel[_END_SENTINEL]
        )
        return when(
            is_valid,
            _evaluate_once(value.dropFields(_END_SENTINEL), accept_if_verbatim),
        )

    def accept_if_verbatim(value: Column) -> Column:
        joined_leaves = concat_ws("\x01", lit(""), *_iter_string_leaves(value, schema))
        # from_json may reformat non-string values found in a string field: objects, arrays,
        # overflowing numbers, decimals and negative zero.
        maybe_reformatted = joined_leaves.rlike(r'\x01(?:[\[{"]|-?[0-9]++\.)') | col(
            json_col
        ).contains("-0")
        result = struct(lit(None).cast("string").alias("fault"), value.alias("object"))
        return when(~maybe_reformatted, result)

    return _evaluate_once(parsed_envelope, unwrap_if_valid)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _iter_string_leaves(
    value: Column, data_type: DataType, in_array: bool = False
) -> Iterator[Column]:
    """Yield each string leaf of a nested column. Leaves inside arrays are yielded as arrays."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_leaves(value[field.name], field.dataType, in_array)
    elif isinstance(data_type, ArrayType):
        elements = flatten(array_compact(value)) if in_array else value
        yield from _iter_string_leaves(elements, data_type.elementType, True)
    else:
        yield value
