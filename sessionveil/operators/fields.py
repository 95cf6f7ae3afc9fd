"""Profile the key paths and JSON types found in Bronze documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    flatten,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    substring_index,
    transform,
)

from sessionveil.functions.json_tokens import as_text, json_type
from sessionveil.operators.silver import DOCUMENT
from sessionveil.storage import checkpoint

_OBJECT_SCHEMA = "map<string, variant>"
_TYPED_FIELDS_SCHEMA = "array<struct<key_path: string, json_type: string>>"

# Maps each variant type that JSON parsing can produce to its JSON type.
JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def document_fields() -> Column:
    """Return a parsed document's fields as an array of ``key_path`` and variant ``value`` structs.

    Includes the top-level keys and the keys of top-level objects, formatted as ``parent.key``.
    """

    def with_children(field: Column) -> Column:
        children = transform(
            map_entries(field.value.try_cast(_OBJECT_SCHEMA)),
            lambda child: _field_struct(
                concat_ws(".", field.key, child.key), child.value
            ),
        )
        return concat(
            array(_field_struct(field.key, field.value)), coalesce(children, array())
        )

    return flatten(
        transform(map_entries(DOCUMENT.value(_OBJECT_SCHEMA)), with_children)
    )


def _tokenized_fields(document: dict) -> list[tuple[bytes, str]]:
    """Return a tokenized document's key paths, as in ``document_fields``, and their JSON types."""
    fields = list(document.items())
    for parent, value in document.items():
        if isinstance(value, dict):
            fields += [(f"{parent}.{key}", child) for key, child in value.items()]
    return [(as_text(key_path), json_type(value)) for key_path, value in fields]


def _field_struct(key_path: Column, value: Column) -> Column:
    return struct(key_path.alias("key_path"), value.alias("value"))


def variant_type(value: Column) -> Column:
    """Return the top-level type of a variant, as a key of ``JSON_TYPES``."""
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)


def profile_fields(files: DataFrame) -> DataFrame:
    """Return the document count, share, and first and last seen times per key path and JSON type.

    There are few distinct schemas, so documents are counted by schema and only one document per
    schema is flattened.
    """
    schema_counts = checkpoint(
        DOCUMENT.parse(files, _tokenized_fields, _TYPED_FIELDS_SCHEMA, shallow=True)
        .filter(DOCUMENT.fault().isNull())
        .groupBy(
            schema_of_variant(DOCUMENT.value()).alias("shape"),
            col(DOCUMENT.tokenized)["object"].alias("listed"),
        )
        .agg(
            any_value(DOCUMENT.parsed).alias(DOCUMENT.parsed),
            count("*").alias("documents"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
        .drop("shape")
    )
    total_documents = schema_counts.agg(F.sum("documents")).scalar()
    json_types = create_map(
        *(lit(name) for pair in JSON_TYPES.items() for name in pair)
    )

    def to_typed_field(field: Column) -> Column:
        json_type = json_types[variant_type(field.value)]
        return struct(field.key_path.alias("key_path"), json_type.alias("json_type"))

    # A path can occur twice in one document, because a top-level key may itself contain a dot.
    fields = array_distinct(
        coalesce("listed", transform(document_fields(), to_typed_field))
    )
    return (
        schema_counts.select(inline(fields), "documents", "first_seen", "last_seen")
        .groupBy("key_path", "json_type")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "key_path",
            "json_type",
            "documents",
            (col("documents") / total_documents).alias("share"),
            "first_seen",
            "last_seen",
        )
    )
