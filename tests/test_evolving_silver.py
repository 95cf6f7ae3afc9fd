"""Test Silver schema evolution: new columns and type widening. All documents are synthetic."""

import json
import string
from collections import defaultdict
from datetime import timedelta

import pytest

from sessionveil.operators.new_fields import column_name
from sessionveil.plans.layers.silver import silver_schema_evolution
from sessionveil.schemas import SILVER_COLUMNS
from sessionveil.sinks import evolving_silver
from sessionveil.sinks.evolving_silver import (
    EvolvingSilver,
    extract_rows_with_new_fields,
)
from sessionveil.storage import Location
from tests import plain_python as plain
from tests.samples import MALFORMED_JSON, MONDAY, EDGE_CASE_JSON_OBJECTS, bronze_write
from tests.support import (
    assert_same_rows,
    failing,
    file_contents,
    index_by_key,
    plan_metrics,
    rows,
)

WEEK = 7 * 86_400
MESSAGE = plain.message({}, 1)
UNESCAPED_BYTES = (string.ascii_lowercase + string.digits + "_").encode()


def extract_new_fields(value, path=()):
    if isinstance(value, dict):
        return [
            field
            for key in value
            for field in extract_new_fields(value[key], (*path, key))
        ]
    if value is None or plain.at(MESSAGE, *path) is not plain.MISSING:
        return []
    escaped = (
        [chr(b) if b in UNESCAPED_BYTES else f"%{b:02x}" for b in key.encode()]
        for key in path
    )
    return [("".join("/" + "".join(key) for key in escaped), value)]


def infer_type(values):
    if all(isinstance(value, bool) for value in values):
        return "boolean"
    if not all(isinstance(value, plain.RawJsonNumber) for value in values):
        return "string"
    integers = [int(value) for value in values if not set(value) & set(".eE")]
    if len(integers) == len(values):
        return "bigint" if all(-(2**63) <= n < 2**63 for n in integers) else "string"
    return "double" if all(abs(n) <= 2**53 for n in integers) else "string"


def expected_tables(source):
    """Return the expected new-field values and Silver rows, each prefixed with its write ID."""
    columns, silver_rows = defaultdict(list), []
    for write in source.records("bronze_writes"):
        document, parse_error = plain.parse(write["file_text"])
        if parse_error or not write["file_path"].startswith("events/"):
            continue
        day = write["arrived_at"].date()
        for row in plain.silver_rows([document]):
            silver_rows.append((write["write_id"], *row))
            for name, value in extract_new_fields(document):
                columns[name].append(
                    (write["write_id"], day - timedelta(day.weekday()), value)
                )
    values = []
    for name, cells in columns.items():
        weeks = {week for _, week, _ in cells}
        types = {
            as_of: infer_type([v for _, week, v in cells if week <= as_of])
            for as_of in weeks
        }
        for write_id, week, value in cells:
            text = (
                plain.compact(value) if isinstance(value, list) else plain.text(value)
            )
            values.append((write_id, name, week, types[week], types[max(weeks)], text))
    return values, silver_rows


def assert_loaded(spark, source, output, **options):
    expected_values, expected_silver = expected_tables(source)
    result_df = silver_schema_evolution(spark, source.path, str(output), **options)
    assert_same_rows(rows(result_df), expected_values)
    table = EvolvingSilver(Location(spark, output / "evolving_silver"))
    assert_same_rows(
        rows(table.read().select("write_id", *SILVER_COLUMNS)), expected_silver
    )
    return table


def read_run_files(output, week):
    week_start = MONDAY + timedelta(weeks=week)
    return file_contents(
        output / "evolving_silver" / "runs" / f"run_id={week_start:%Y%m%d}000000"
    )


def test_loads_all_data_under_schema_drift(spark, generated, output):
    assert len(assert_loaded(spark, generated, output).column_types()) > 100


def test_empty_input_produces_no_values(spark, empty, output):
    assert_loaded(spark, empty, output)


def test_all_new_fields_round_trip(spark, tables, output):
    nested = {
        "tags": ["x", {"a": None}],
        "a": {"b": {"c": 1}, "e": {}},
        "a/b": {"c": 2},
        "no": None,
    }
    special_keys = {
        "it's \\`": 3,
        "OS": "é",
        "os": [],
        "É": 1,
        "spellings": 1,
        "visitId": {"a": True},
    }
    wide = {f"k{n}": n for n in range(150)}
    payloads = [
        *EDGE_CASE_JSON_OBJECTS,
        *MALFORMED_JSON,
        None,
        json.dumps(nested | special_keys | wide),
    ]
    writes = [
        bronze_write(n, "same", text, n % 2 * WEEK) for n, text in enumerate(payloads)
    ]
    writes.append(bronze_write(-1, "Events/a", '{"elsewhere":1}'))
    assert_loaded(spark, tables.add(bronze_writes=writes), output)


def test_null_cells_are_not_exploded_into_rows(spark, tables):
    writes = [bronze_write(n, "a", json.dumps({f"k{n}": n})) for n in range(20)]
    result_df = silver_schema_evolution(spark, tables.add(bronze_writes=writes).path)
    assert plan_metrics(result_df, "Generate", "numOutputRows") == [20]


@pytest.mark.parametrize("size", [0, 2**21])
def test_type_inference_is_independent_of_row_size(spark, tables, output, size):
    padded_json = (
        f'{{"n":-0,"x":1e2,"on":true,"word":"07","no":null,"pad":"{"p" * size}"}}'
    )
    payloads = [padded_json, '{"n":5}', "{}", "", None]
    writes = [bronze_write(n, "a", text, WEEK) for n, text in enumerate(payloads)]
    writes += [writes[1], bronze_write(9, "b", "{}")]
    table = assert_loaded(spark, tables.add(bronze_writes=writes), output)
    assert sorted(
        rows(table.read().select("write_id", "/n", "/x", "/on", "/word"))
    ) == [
        (0, 0, 100.0, True, "07"),
        *[(1, 5, None, None, None)] * 2,
        (2, None, None, None, None),
        (9, None, None, None, None),
    ]


def test_adds_columns_and_widens_types_without_rewriting_runs(spark, tables, output):
    weekly_payloads = [
        f'{{"score":{2**53},"trace":{2**53 + 1},"flag":true,"zero":-0,"low":{-(2**63)}}}',
        f'{{"score":2.50,"trace":1e2,"flag":1,"high":{2**63},"fine":0.{"3" * 50},"vast":1e400}}',
        '{"score":"high","flag":{"on":false},"fine":7}',
    ]
    types = []
    for week, text in enumerate(weekly_payloads):
        tables.add(bronze_writes=[bronze_write(week, "a", text, week * WEEK)])
        prior_runs = [read_run_files(output, i) for i in range(week)]
        table = assert_loaded(spark, tables, output)
        assert [read_run_files(output, i) for i in range(week)] == prior_runs and all(
            prior_runs
        )
        types.append(
            [dict(table.read().dtypes)[name] for name in ("/score", "/trace", "/flag")]
        )
    assert types == [
        ["bigint", "bigint", "boolean"],
        ["double", "string", "string"],
        ["string", "string", "string"],
    ]
    assert index_by_key(
        rows(table.read().select("write_id", "/score", "/fine", "/flag/on"))
    ) == {
        0: (str(2**53), None, None),
        1: ("2.50", pytest.approx(1 / 3), None),
        2: ("high", 7, False),
    }


def test_late_data_atomically_rewrites_only_affected_run(spark, tables, output):
    writes = [bronze_write(1, "a", '{"n":1}'), bronze_write(2, "b", '{"n":2}', WEEK)]
    table = assert_loaded(spark, tables.add(bronze_writes=writes), output)
    original_values = rows(table.values())
    second_run = read_run_files(output, 1)

    tables.add(bronze_writes=[bronze_write(3, "c", '{"n":0.5,"more":true}', 1)])
    with failing(Location, "write_bytes"):
        silver_schema_evolution(spark, tables.path, str(output))
    assert_same_rows(rows(table.values()), original_values)
    assert_loaded(spark, tables, output)
    first_run = read_run_files(output, 0)
    assert_loaded(spark, tables, output, redo=MONDAY.date())
    assert (
        read_run_files(output, 1) == second_run
        and read_run_files(output, 0) != first_run
    )


def test_long_or_deeply_nested_fields_are_not_truncated(spark, tables):
    key = "k" * 70_000
    digits = "7" * 1_100
    long_string = "w" * 20_100_000
    deep_list = "[" * 30_000 + '"core",1.50' + "]" * 30_000
    deep_obj = '{"d":' * 30_000 + "true" + "}" * 30_000
    long_fields = f'"{key}a":{digits},"{key}b":0.{digits},"w":"{long_string}"'
    tables.add(
        bronze_writes=[
            bronze_write(1, "a", f'{{{long_fields},"l":{deep_list},"o":{deep_obj}}}')
        ]
    )
    result_df = silver_schema_evolution(spark, tables.path)
    assert index_by_key(
        rows(result_df.select("column_name", "final_type", "value"))
    ) == {
        f"/{key}a": ("string", digits),
        f"/{key}b": ("double", f"0.{digits}"),
        "/l": ("string", deep_list),
        "/o" + "/d" * 30_000: ("boolean", "true"),
        "/w": ("string", long_string),
    }


def test_exceeding_column_limit_fails_unless_fields_are_excluded(
    spark, output, monkeypatch
):
    monkeypatch.setattr(evolving_silver, "MAX_COLUMNS", 2)
    text = json.dumps({"User": {"email": "a@example.org", "ids": {"x": 1}}, "Users": 2})
    writes_df = spark.createDataFrame([(1, text)], "write_id bigint, file_text string")
    table = EvolvingSilver(Location(spark, output))
    with pytest.raises(ValueError, match="exclude"):
        table.write_run("1", extract_rows_with_new_fields(writes_df))
    table.write_run(
        "1", extract_rows_with_new_fields(writes_df, exclude=[column_name("User")])
    )
    assert table.column_types() == {"/%55sers": "bigint"}
