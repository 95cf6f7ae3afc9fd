"""Extract Bronze document fields that are not in the message schema, at any nesting depth."""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import lru_cache, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from sessionveil.functions.json_tokens import JsonNumber, as_text, serialise, whole_part
from sessionveil.functions.strict_json import with_tokenized
from sessionveil.schemas import MESSAGE_SCHEMA

# The kind for a bigint that a double can't represent exactly. All other kinds are Spark type names.
WIDE_BIGINT = "wide bigint"

_FIELDS_SCHEMA = "array<struct<name: string, kind: string, text: string>>"


def column_name(*keys: str) -> str:
    """Encode a key path as a column name, such as ``/device/language`` or ``/trace%4eo``.

    Bytes other than a to z, digits and ``_`` are percent-encoded, so distinct paths never collide
    with each other, regardless of case or special characters, or with a Silver column name.
    """
    return "".join(map(_encode_path_segment, keys))


@lru_cache(maxsize=4_096)
def _encode_path_segment(key: str) -> str:
    return (
        "/"
        + re.sub(
            rb"[^a-z0-9_]", lambda match: b"%%%02x" % match[0][0], as_text(key)
        ).decode()
    )


def with_new_fields(files: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Add ``fields``: the ``name``, ``kind`` and ``text`` of each value not in the message schema.

    Objects are flattened to any depth and arrays are kept as JSON text. Nulls are skipped, as are
    the column names in ``exclude`` and their nested fields. Numbers keep their original formatting.
    This runs in Python, because SQL can't traverse arbitrary nesting and Spark's parser reformats
    numbers.
    """
    known = set()
    for field in StructType.fromDDL(MESSAGE_SCHEMA):
        child_keys = (
            field.dataType.names if isinstance(field.dataType, StructType) else []
        )
        known |= {
            column_name(field.name),
            *(column_name(field.name, key) for key in child_keys),
        }
    extract = partial(_extract_new_fields, known=known, exclude=set(exclude))
    tokenized = with_tokenized(
        files, "fields", col("file_text"), extract, _FIELDS_SCHEMA
    )
    return tokenized.withColumn("fields", col("fields.object"))


def _extract_new_fields(
    document: dict, known: set[str], exclude: set[str]
) -> list[tuple]:
    fields, stack = {}, [("", document)]
    while stack:
        parent_path, members = stack.pop()
        for key, value in members.items():
            if (
                value is None
                or (name := parent_path + _encode_path_segment(key)) in exclude
            ):
                continue
            if isinstance(value, dict):
                stack.append((name, value))
            elif name not in known:
                fields[name] = serialise(value) if isinstance(value, list) else value
    return [
        (name, _infer_kind(value), as_text(value)) for name, value in fields.items()
    ]


def _infer_kind(value: Any) -> str:
    if not isinstance(value, JsonNumber):
        return "boolean" if isinstance(value, bool) else "string"
    if not value.lstrip("-").isdigit():
        return "double"
    integer = whole_part(value)
    return (
        "string"
        if integer is None
        else "bigint" if abs(integer) <= 2**53 else WIDE_BIGINT
    )


def common_type(kinds: Collection[str]) -> str:
    """Return the narrowest type that represents all of ``kinds`` losslessly."""
    kinds_by_type = {
        "boolean": {"boolean"},
        "bigint": {"bigint", WIDE_BIGINT},
        "double": {"bigint", "double"},
    }
    return next(
        (name for name, allowed in kinds_by_type.items() if allowed.issuperset(kinds)),
        "string",
    )
