"""Test the batch jobs that write Silver and Gold. All malformed documents are synthetic."""

import json
import logging
import re

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from sessionveil.catalog import get_sql_definitions
from sessionveil.operators.comparison import with_error_metrics
from sessionveil.operators.silver import silver_from_documents
from sessionveil.plans.layers import gold, silver
from sessionveil.privacy import DEFAULT_BUDGET
from sessionveil.schemas import SILVER_COLUMNS
from sessionveil.session import defaults
from sessionveil.sinks import json_array
from sessionveil.sinks.gold import GoldStore
from sessionveil.sinks.json_array import read_json_array, write_json_array
from sessionveil.sinks.silver import read_silver
from sessionveil.sources.bronze import read_bronze_table
from sessionveil.storage import Location
from tests import plain_python as plain
from tests.gold_checks import COUNTS, MEANS, assert_gold, assert_private_values
from tests.samples import MONDAY, bronze_file, event
from tests.support import (
    Tables,
    assert_same_rows,
    assert_same_table,
    file_contents,
    index_by_key,
    rows,
)

RUN = "20240401000000"
LATER_RUN = "20240402000000"


def read_gold_file(store_dir, run_id, analysis):
    return json.loads(
        (store_dir / "dp_results" / f"run_id={run_id}" / f"{analysis}.json").read_text()
    )


def test_silver_snapshot_contains_complete_rows(spark, any_tables):
    snapshot_df = silver.bronze_to_silver_run(spark, any_tables.path)
    assert snapshot_df.columns == list(SILVER_COLUMNS)
    assert_same_rows(rows(snapshot_df), plain.bronze_silver_rows(any_tables))


def test_rerun_overwrites_only_its_own_partition(spark, tmp_path, output):
    def run_silver_job(run_id, date):
        files = [bronze_file("a", json.dumps({"date": date}))]
        source = Tables(tmp_path / date).add(bronze_files=files)
        silver.bronze_to_silver_run(spark, source.path, str(output), run_id)

    run_silver_job(RUN, "first")
    run_silver_job(LATER_RUN, "second")
    run_silver_job(LATER_RUN, "third")
    stored_df = read_silver(Location(spark, output / "silver")).select("run_id", "date")
    assert index_by_key(rows(stored_df)) == {RUN: "first", LATER_RUN: "third"}


def test_visitor_id_is_included_only_when_requested(spark, tables):
    tables.add(bronze_files=[bronze_file("a", '{"fullVisitorId":"007"}')])
    bronze_df = read_bronze_table(spark, tables.path)
    assert "visitor_id" not in silver_from_documents(bronze_df).columns
    assert (
        silver_from_documents(bronze_df, with_visitor=True).first().visitor_id == "007"
    )


def test_bronze_to_gold_output_matches_returned_rows(spark, filled, output, caplog):
    with caplog.at_level(logging.INFO, "sessionveil"):
        result = rows(gold.bronze_to_gold_run(spark, filled.path, str(output)))
    silver_rows = plain.bronze_silver_rows(filled)
    assert_gold(result, silver_rows)
    assert f"{len(silver_rows)} Silver rows" in caplog.text
    for _, _, exact, private, error, percent_error in result:
        assert error == (None if private is None else private - exact)
        if error is None or not exact:
            assert percent_error is None
        else:
            assert percent_error == pytest.approx(100 * error / exact, abs=0.0051)

    (snapshot_dir,) = (output / "silver" / "sessions").iterdir()
    run_id = re.fullmatch(r"run_id=(\d{14})", snapshot_dir.name)[1]
    expected_fields = {
        COUNTS: ["continent", "raw_count", "dp_count", "diff_absolute", "diff_percent"],
        MEANS: [
            "device",
            "raw_avg_time",
            "dp_avg_time",
            "diff_absolute",
            "diff_percent",
        ],
    }
    for analysis, field_names in expected_fields.items():
        records = read_gold_file(output / "gold", run_id, analysis)
        assert all(list(record) == field_names for record in records)
        returned_rows = sorted(row[1:] for row in result if row[0] == analysis)
        assert [tuple(record.values()) for record in records] == returned_rows

    skipped_df = spark.read.parquet(
        str(output / "silver" / "skipped" / snapshot_dir.name)
    )
    errors = {
        file["file_path"]: err
        for file, _, err in plain.parse_event_files(filled)
        if err
    }
    assert index_by_key(rows(skipped_df)) == errors
    assert min(errors) in caplog.text


@pytest.mark.parametrize("text", ['{"date":', '{"date":null}'])
def test_writes_nothing_when_silver_is_empty(spark, tables, output, text):
    tables.add(bronze_files=[bronze_file("a", text), bronze_file("corrupt", "{")])
    assert gold.bronze_to_gold_run(spark, tables.path, str(output)).isEmpty()
    assert not output.exists()


@pytest.mark.parametrize("missing", range(3))
def test_all_three_locations_are_required(spark, tmp_path, missing):
    locations = [None if n == missing else str(tmp_path) for n in range(3)]
    with pytest.raises(ValueError, match="required"):
        gold.run_bronze_to_gold(spark, *locations)


@pytest.mark.parametrize("run_id", ["../../elsewhere", "2024", "202411000000", ""])
def test_run_id_must_be_a_timestamp(spark, awkward, run_id):
    with pytest.raises(ValueError):
        gold.bronze_to_gold_run(spark, awkward.path, run_id=run_id)


def test_end_to_end_pipeline_counts_each_accepted_session_once(spark, filled, output):
    sessions = plain.accepted_sessions(filled).values()
    messages = [
        plain.parse(json.dumps(plain.message(session, 1)))[0] for session in sessions
    ]
    result = rows(gold.export_to_gold_run(spark, filled.path, str(output), RUN))
    assert_gold(result, plain.silver_rows(messages))
    assert spark.read.parquet(str(output / "export_bronze" / "events")).count() == len(
        messages
    )
    assert (output / "silver" / "sessions" / f"run_id={RUN}").is_dir()
    assert read_gold_file(output / "gold", RUN, MEANS)


def test_private_rerun_leaves_silver_and_gold_unchanged(spark, awkward, output):
    bronze_df = read_bronze_table(spark, awkward.path)
    paths = f"{output}/silver", f"{output}/gold"
    first = rows(
        gold.run_bronze_to_gold(
            spark, bronze_df, *paths, run_id=RUN, include_exact=False
        )
    )
    files_before = file_contents(output)
    subset_df = bronze_df.limit(50)
    rerun_df = gold.run_bronze_to_gold(
        spark, subset_df, *paths, run_id=RUN, include_exact=False
    )
    assert_same_rows(rows(rerun_df), first)
    assert file_contents(output) == files_before


def test_failed_overwrite_preserves_existing_gold(spark, awkward, output, monkeypatch):
    gold.bronze_to_gold_run(spark, awkward.path, str(output), RUN)
    files_before = file_contents(output / "gold")

    original_join_files = Location.join_files

    def fail_on_second_file(target, *args, **kwargs):
        if MEANS in target.uri:
            raise OSError("made-up failure")
        original_join_files(target, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "join_files", fail_on_second_file)
        gold.bronze_to_gold_run(spark, awkward.path, str(output), RUN)
    assert file_contents(output / "gold") == files_before

    previous_means = read_gold_file(output / "gold", RUN, MEANS)
    gold.bronze_to_gold_run(spark, awkward.path, str(output), RUN)
    assert read_gold_file(output / "gold", RUN, MEANS) != previous_means


@pytest.mark.parametrize("analyses", [(COUNTS, MEANS), (MEANS,), ()])
def test_gold_files_are_sorted_by_key_across_partitions(spark, output, analyses):
    results_df = spark.range(3_000, numPartitions=5).select(
        explode(lit(list(analyses)).cast("array<string>")).alias("analysis"),
        expr("string(id * 7919 % 3000) AS group_key"),
        expr("double(id) AS dp_value"),
    )
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        GoldStore(spark, str(output), include_exact=False).publish(
            RUN, results_df, DEFAULT_BUDGET
        )

    for analysis, key in ((COUNTS, "continent"), (MEANS, "device")):
        expected = sorted(map(str, range(3_000))) if analysis in analyses else []
        assert [
            record[key] for record in read_gold_file(output, RUN, analysis)
        ] == expected


def test_private_gold_is_accurate(spark, any_tables):
    result = rows(gold.private_gold_release(spark, any_tables.path))
    assert all(row[2] is not None and row[3:] == (5.0, 1e-6) for row in result)
    silver_rows = any_tables.rows(get_sql_definitions()["write_silver_parquet"])
    assert_private_values({row[:2]: row[2] for row in result}, silver_rows)


def test_private_gold_is_idempotent_and_omits_raw_values_and_rare_keys(
    spark, tables, output
):
    rare_event = event(99, continent="Atlantis", device_category="periscope")
    tables.add(session_events=[*map(event, range(40)), rare_event])

    def run_release(run_id):
        return sorted(
            rows(gold.private_gold_release(spark, tables.path, str(output), run_id))
        )

    first = run_release(RUN)
    store = output / "shared_gold"
    assert read_gold_file(store, RUN, MEANS) == [
        {"device": "desktop", "dp_avg_time": first[0][2]}
    ]
    assert read_gold_file(store, RUN, COUNTS) == [
        {"continent": "Europe", "dp_count": first[1][2]}
    ]
    written_files = file_contents(store)
    assert not re.search(b"Atlantis|periscope|raw_", b"".join(written_files.values()))

    assert run_release(RUN) == first
    assert file_contents(store) == written_files
    assert run_release(LATER_RUN) != first
    assert_same_rows(
        rows(GoldStore(spark, str(store), include_exact=False).spending()),
        [
            (run, analysis, 5.0, 1e-6)
            for run in (RUN, LATER_RUN)
            for analysis in (COUNTS, MEANS)
        ],
    )


@pytest.mark.parametrize("include_exact", [True, False])
def test_exact_and_shareable_runs_require_separate_stores(
    spark, tables, output, include_exact
):
    bronze_df = read_bronze_table(
        spark, tables.add(bronze_files=[bronze_file("a", "{}")]).path
    )
    paths = str(output / "silver"), str(output / "gold")
    gold.run_bronze_to_gold(spark, bronze_df, *paths, include_exact=include_exact)
    files_before = file_contents(output)
    with pytest.raises(ValueError, match="separate stores"):
        gold.run_bronze_to_gold(
            spark, bronze_df, *paths, include_exact=not include_exact
        )
    assert file_contents(output) == files_before


def test_baseline_round_trips_through_json(spark, any_tables):
    expected = any_tables.query(get_sql_definitions()["avg_pages_by_browser"])
    assert_same_table(gold.write_gold_json(spark, any_tables.path), expected)


def test_json_array_merges_part_files_in_order(spark, tmp_path):
    df = spark.range(5_000, numPartitions=3).select((-col("id")).alias("key"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_json_array(df, "key", Location(spark, tmp_path / "array.json"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    records = json.loads((tmp_path / "array.json").read_text())
    assert records == [{"key": key} for key in range(-4_999, 1)]


def test_large_json_array_round_trips_in_order_without_driver_merge(
    spark, output, monkeypatch
):
    target = Location(spark, output / "with space" / "array.json")
    write_json_array(spark.range(3), "id", target)
    monkeypatch.delattr(Location, "join_files")
    df = spark.range(10**6).selectExpr(
        "id * 7919 % 1000000 AS key", "'é\\n],' || id AS text"
    )
    settings = {
        "adaptive.coalescePartitions.enabled": "false",
        "files.maxPartitionBytes": "4m",
    }
    with defaults(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    ):
        write_json_array(df, "key", target)
        stored_df = read_json_array(target, df.schema)
        assert stored_df.rdd.getNumPartitions() > 8
        arrow_table = stored_df.toArrow()
    assert arrow_table["key"].to_pylist() == list(range(10**6))
    assert arrow_table["text"] == df.toArrow().sort_by("key")["text"]
    assert (
        json.loads((output / "with space" / "array.json").read_text())[-1]["key"]
        == 999_999
    )


@pytest.mark.parametrize("mounted", [True, False])
@pytest.mark.parametrize("count", [0, 1, 500])
def test_executor_merge_matches_driver_merge(
    spark, output, monkeypatch, mounted, count
):
    def write_and_read(name):
        with defaults(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            write_json_array(spark.range(count), "id", Location(spark, output / name))
        return (output / name).read_bytes()

    driver_json = write_and_read("driver.json")
    monkeypatch.setattr(json_array, "DRIVER_BYTES", 0)
    monkeypatch.setattr(json_array, "_is_mounted", lambda _: mounted)
    assert (
        write_and_read("executors.json") == driver_json
        and len(json.loads(driver_json)) == count
    )


def test_error_metrics_are_signed_and_round_half_to_even(spark):
    exact_df = spark.createDataFrame(
        [(1, 200), (2, 800), (3, 2), (4, 0)], "key int, raw long"
    )
    dp_df = spark.createDataFrame(
        [(1, 199.0), (2, 801.0), (4, 5.0)], "key int, dp double"
    )
    result_df = with_error_metrics(
        exact_df.join(dp_df, "key", "left"), "raw", "dp"
    ).drop("raw", "dp")
    assert index_by_key(rows(result_df)) == {
        1: (-1, -0.5),
        2: (1, 0.12),
        3: (None, None),
        4: (5, None),
    }


def test_backfill_overwrites_only_requested_day_partition(spark, tmp_path, output):
    source = Tables(tmp_path / "both").add(session_events=[event(1), event(2, 86_400)])
    gold.gold_history_backfill(spark, source.path, str(output))
    tuesday_partition = output / "gold_history" / "as_of_day=2024-02-06"
    files_before = file_contents(tuesday_partition)

    source.add(session_events=[event(3), event(4)])
    history_df = gold.gold_history_backfill(
        spark, source.path, str(output), redo=MONDAY.date()
    )
    assert sorted(rows(history_df.select("sessions"))) == [(2,), (2,), (3,), (3,)]
    assert file_contents(tuesday_partition) == files_before
