"""Fuzz the JSON readers against Python's parser with synthetic, randomly corrupted documents."""

import random

import pytest
from pyspark.sql.functions import lit

from sessionveil.functions import json_tokens
from sessionveil.operators.exports import parse_lines
from sessionveil.operators.silver import flatten_documents
from sessionveil.plans.ingest import bronze
from sessionveil.plans.layers.gold import bronze_to_gold_run
from sessionveil.schemas import SILVER_COLUMNS
from tests import plain_python as plain
from tests.samples import MALFORMED_JSON, EDGE_CASE_JSON_OBJECTS, bronze_file
from tests.support import index_by_key, rows

TEXT, INTEGER = "text", "integer"
PRODUCT_SCHEMA = dict.fromkeys(
    (
        "productAction",
        "v2ProductName",
        "productSKU",
        "v2ProductCategory",
        "productPrice",
    ),
    TEXT,
)
EXPORT_SCHEMA = {
    **dict.fromkeys(("fullVisitorId", "visitId", "visitStartTime", "date"), TEXT),
    "geoNetwork": dict.fromkeys(("country", "continent", "city", "region"), TEXT),
    "device": dict.fromkeys(("browser", "operatingSystem", "deviceCategory"), TEXT),
    "hits": [{"type": TEXT, "time": TEXT, "product": [PRODUCT_SCHEMA]}],
}
SCHEMA = EXPORT_SCHEMA | {
    "visitNumber": INTEGER,
    "summary": dict.fromkeys(
        ("num_pageviews", "num_events", "total_time_on_page"), INTEGER
    ),
}
EDGE_CASE_VALUES = (
    r"""null true false 0 -0 -7 2.50 -0.0 1e3 1E+2 12990000.5 0.00000001 "" "12.9" "-3" "x" "{}"
    "[" "a\"b" "\\" "é😀" "\u007b" ":1.5" {} [] [1] [null] [[]] {"a":1,"a":2} {"type":1}"""
).split()


def generate_json(rng, schema):
    """Generate JSON for a schema, with occasional edge-case values and missing or duplicate keys."""
    if rng.random() < 0.025:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(schema, list):
        return (
            "["
            + ",".join(generate_json(rng, schema[0]) for _ in range(rng.randint(0, 2)))
            + "]"
        )
    if isinstance(schema, dict):
        keys = [
            key for key in schema for _ in range(rng.choices((0, 1, 2), (1, 50, 1))[0])
        ]
        colon = rng.choice([":", ": ", "\t:\n"])
        return (
            "{"
            + ",".join(
                f'"{key}"{colon}{generate_json(rng, schema[key])}' for key in keys
            )
            + "}"
        )
    return (
        str(rng.randrange(100)) if schema == INTEGER else f'"word {rng.randrange(9)}"'
    )


def corrupt_json(rng, text):
    offset = rng.randint(0, len(text))
    inserted = rng.choice(["", "", *'{}[]",:\\ '])
    num_removed = rng.choice([0, 1, len(text)])
    return text[:offset] + inserted + text[offset + num_removed :]


@pytest.fixture(
    scope="module", params=["", f'"long":{"7" * 1_100},'], ids=["plain", "refused"]
)
def texts(request):
    """Return JSON samples, optionally with a number too long for Spark to force Python parsing."""
    rng = random.Random(0)
    generated = (generate_json(rng, SCHEMA) for _ in range(6_000))
    fuzzed = [
        corrupt_json(rng, text) if rng.random() < 0.25 else text for text in generated
    ]
    samples = [*fuzzed, *EDGE_CASE_JSON_OBJECTS, *MALFORMED_JSON]
    return [text.replace('{"', f'{{{request.param}"', 1) for text in samples]


def test_tokenizer_matches_python_parser(texts):
    for text in (text for text in texts if not text.startswith("\ufeff")):
        document, reason = plain.parse(text)
        if reason == "not_json":
            with pytest.raises(ValueError):
                json_tokens.parse_tokens(text)
        elif reason:
            assert not isinstance(json_tokens.parse_tokens(text), dict)
        else:
            serialised = json_tokens.serialise(json_tokens.parse_tokens(text))
            assert serialised == plain.compact(document)


def coerce_to_schema(value, schema):
    if isinstance(schema, dict):
        fields = {
            key: coerce_to_schema(plain.at(value, key), schema[key]) for key in schema
        }
        return fields if isinstance(value, dict) else None
    if isinstance(schema, list):
        entries = [
            coerce_to_schema(entry, schema[0]) for entry in plain.list_or_empty(value)
        ]
        return entries if isinstance(value, list) else None
    return plain.text(value)


def test_flatten_documents_matches_python_parser(spark, texts):
    files_df = spark.createDataFrame(enumerate(texts), "id int, file_text string")
    flat = index_by_key(
        rows(flatten_documents(files_df).select("id", "reason", *SILVER_COLUMNS))
    )
    for file_id, text in enumerate(texts):
        document, reason = plain.parse(text)
        assert flat[file_id][0] == reason, text
        assert reason or flat[file_id][1:] == plain.flat_row(document), text


def test_parse_lines_matches_python_parser(spark, texts):
    lines_df = spark.createDataFrame(enumerate(texts), "line_id int, line_text string")
    parsed = index_by_key(
        rows(parse_lines(lines_df.withColumn("file_name", lit("a"))).drop("file_name"))
    )
    for line_id, text in enumerate(texts):
        (kind, session), (document, reason) = parsed[line_id], plain.parse(text)
        assert (kind == "session") == (reason is None), text
        assert reason or session == coerce_to_schema(document, EXPORT_SCHEMA), text


def make_nested_json(depth, leaf="1"):
    return '[{"a":' * (depth // 2) + leaf + "}]" * (depth // 2)


def test_parses_documents_exceeding_spark_parser_limits(spark):
    digits, key = "7" * 1_100, "k" * 60_000
    valid = [
        make_nested_json(1_100),
        make_nested_json(5_000, '"]}\\""'),
        f"[{make_nested_json(1_200)},[],{make_nested_json(600)}]",
    ]
    valid += [digits, f"[-{digits}.5e3]", f'{{"{key}":{{"{key}":["{key}"]}}}}']
    invalid = [
        make_nested_json(1_100, "1,"),
        make_nested_json(5_000, "NaN"),
        make_nested_json(1_100)[:-1],
        make_nested_json(1_100, '"'),
    ]
    invalid += [
        make_nested_json(3_000).replace("}]}", "]}}", 1),
        f"0{digits}",
        f"{{{digits}:1}}",
    ]
    invalid += [f'{{"{key}\\x":1}}', f"{digits}}} {{"]
    texts = [
        f'{{"more":{value},"date":"a","visitNumber":2}}' for value in (*valid, *invalid)
    ]
    texts.append(f'{{"date":{digits},"visitNumber":2.{digits}}}')

    files_df = spark.createDataFrame(enumerate(texts), "id int, file_text string")
    flat = index_by_key(
        rows(flatten_documents(files_df).select("id", "reason", "date", "visit_number"))
    )
    assert [flat[n] for n in range(len(valid))] == [(None, "a", 2)] * len(valid)
    assert {flat[len(valid) + n][0] for n in range(len(invalid))} == {"not_json"}
    assert flat[len(texts) - 1] == (None, digits, 2)


def test_tokenizer_has_no_nesting_depth_limit():
    text = make_nested_json(150_000, '"core"')
    assert json_tokens.serialise(json_tokens.parse(text)) == text
    with pytest.raises(ValueError):
        json_tokens.parse(text[:-1])


def test_nesting_just_below_parser_limit_does_not_overflow_stack(spark, tables):
    nested = '{"a":' * 995 + "1" + "}" * 995
    text = f'{{"visitNumber":{nested},"consent":{{"analytics":{nested}}},"hits":[{{"type":{nested}}}]}}'
    tables.add(bronze_files=[bronze_file("a", text)])
    files_df = spark.read.parquet(f"{tables.path}/bronze_files.parquet")
    flat_df = flatten_documents(files_df, ["visit_number", "consent"])
    assert rows(flat_df.select("reason", "visit_number", "consent")) == [
        (None, None, None)
    ]
    assert bronze.bronze_schema_drift(spark, tables.path).count() == 5
    lines_df = parse_lines(
        files_df.selectExpr("1 line_id", "file_path file_name", "file_text line_text")
    )
    assert rows(lines_df.select("kind", "session.hits.type")) == [("session", [None])]


def test_oversized_documents_preserve_keys_types_and_values(spark, tables):
    long_string = "é" + "w" * 20_100_000
    digits = "7" * 1_100
    key = "k" * 60_000
    texts = {
        "string": f'{{"device":"{long_string}","consent":{{"analytics":false}}}}',
        "number": f'{{"n":{digits},"in":{{"n":-{digits}e9}}}}',
        "keys": f'{{"{key}a":1,"{key}b":{{"{key}":null}}}}',
        "deep": f'{{"deep":{make_nested_json(100_000)}}}',
        "list": f'["{long_string}"]',
        "cut": f'{{"device":"{long_string}"',
    }
    tables.add(bronze_files=[bronze_file(name, text) for name, text in texts.items()])
    rejects_df = bronze.bronze_rejects(spark, tables.path).drop("modified_at")
    assert index_by_key(rows(rejects_df)) == {
        "events/list": "not_object",
        "events/cut": "not_json",
    }
    assert index_by_key(
        rows(bronze.bronze_schema_drift(spark, tables.path)["key_path", "json_type"])
    ) == {
        "device": "string",
        "consent": "object",
        "consent.analytics": "boolean",
        "n": "number",
        "in": "object",
        "in.n": "number",
        f"{key}a": "number",
        f"{key}b": "object",
        f"{key}b.{key}": "null",
        "deep": "array",
    }
    files_df = spark.read.parquet(f"{tables.path}/bronze_files.parquet")
    flat_df = flatten_documents(
        files_df.filter("file_path = 'events/string'"), ["device", "consent"]
    )
    assert rows(flat_df.select("reason", "device", "consent")) == [
        (None, long_string, False)
    ]
    assert (long_string,) in rows(
        bronze_to_gold_run(spark, tables.path).select("group_key")
    )


def test_duplicate_keys_are_parsed_regardless_of_session_config(spark):
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    session = spark.newSession()
    session.conf.set(conf_key, "false")
    files_df = session.sql(
        """SELECT '{"date":1.50,"date":2.50}' AS file_text, 1 AS line_id"""
    )
    assert rows(flatten_documents(files_df, ["date"]).drop("line_id")) == [
        (None, "2.50")
    ]
    lines_df = files_df.selectExpr(
        "line_id", "'a' AS file_name", "file_text AS line_text"
    )
    assert rows(parse_lines(lines_df).select("kind", "session.date")) == [
        ("session", "2.50")
    ]
    assert session.conf.get(conf_key) == "false"
