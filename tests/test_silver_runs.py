"""Test atomic overwrites of Silver runs and merging them into history. All data is synthetic."""

import json
import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import explode, expr, lit, raise_error

from sessionveil.plans.layers.silver import (
    bronze_to_silver_run,
    silver_snapshot_history,
)
from sessionveil.runs import run_id_from_date
from sessionveil.schemas import SILVER_SCHEMA
from sessionveil.sinks.run_table import EXPIRED
from sessionveil.sinks.silver import read_silver, get_silver_run_table, write_snapshot
from sessionveil.sinks.silver_history import SilverHistory
from sessionveil.storage import Location, create_empty_df
from tests import plain_python as plain
from tests.samples import bronze_file, bronze_write
from tests.support import Tables, assert_same_rows, failing, file_contents, rows

RUN = "20240401000000"
WEEK = 7 * 86_400


@pytest.fixture
def silver(spark, output):
    return Location(spark, output / "silver")


def make_snapshot(spark, *dates):
    """Build a Silver DataFrame with the given dates and nulls in all other columns."""
    dates_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(dates))).alias("date")
    )
    return create_empty_df(spark, SILVER_SCHEMA).unionByName(
        dates_df, allowMissingColumns=True
    )


def collect_dates(df):
    return sorted(day for (day,) in rows(df.select("date")))


def test_failed_overwrite_preserves_previous_run(spark, silver, output):
    write_snapshot(make_snapshot(spark, "old"), silver, RUN)
    before = file_contents(output)
    failing_df = make_snapshot(spark, "new").withColumn(
        "os", raise_error("made-up").cast("string")
    )
    with pytest.raises(Exception, match="made-up"):
        write_snapshot(failing_df, silver, RUN)
    assert file_contents(output) == before and collect_dates(read_silver(silver)) == [
        "old"
    ]


@pytest.mark.parametrize(
    "method, step, seen",
    [
        ("write_bytes", "v000001.json", "old"),
        ("save", f"run_id={RUN}", "new"),
        ("write_bytes", "v000002.json", "new"),
    ],
)
def test_overwrite_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, silver, output, method, step, seen
):
    def run(day):
        files = [bronze_file(name, json.dumps({"date": day})) for name in "ab"]
        source = Tables(tmp_path / day).add(bronze_files=files)
        bronze_to_silver_run(spark, source.path, str(output), RUN)

    run("old")
    with failing(Location, method, lambda target, *_: target.uri.endswith(step)):
        run("new")
    assert rows(read_silver(silver).select("run_id", "date")) == [(RUN, seen)] * 2
    run("last")
    parquet_df = spark.read.parquet(f"{silver}/sessions")
    assert (
        collect_dates(read_silver(silver)) == collect_dates(parquet_df) == ["last"] * 2
    )


def test_commit_needs_no_rename_and_truncated_manifest_is_ignored(
    spark, silver, output, monkeypatch
):
    monkeypatch.delattr(Location, "move_to")
    write_snapshot(make_snapshot(spark, "old"), silver, RUN)
    (silver / f"_manifests/sessions/run_id={RUN}/v000001.json").write_text(
        '{"folder": ".scr'
    )
    assert collect_dates(read_silver(silver)) == ["old"]
    assert collect_dates(write_snapshot(make_snapshot(spark, "new"), silver, RUN)) == [
        "new"
    ]
    assert (silver / "sessions").names() == [f"run_id={RUN}"]


def test_partition_without_manifest_requires_success_marker(spark, silver, output):
    for run_id in "12":
        (silver / f"sessions/run_id={run_id}").save(make_snapshot(spark, run_id))
    (output / "silver/sessions/run_id=2/_SUCCESS").unlink()
    assert collect_dates(read_silver(silver)) == ["1"]


def weekly_snapshots(writes):
    """Count the occurrences of each Silver row as of Sunday, for every week with writes."""
    rows_by_file, snapshots = {}, {}
    sorted_writes = sorted(writes, key=lambda row: (row["arrived_at"], row["write_id"]))
    for _, week_writes in groupby(
        sorted_writes, lambda row: row["arrived_at"].isocalendar()[:2]
    ):
        for write in week_writes:
            document, error = plain.parse(write["file_text"])
            if write["file_path"].startswith("events/"):
                rows_by_file[write["file_path"]] = (
                    [] if error else plain.silver_rows([document])
                )
        day = write["arrived_at"].date()
        sunday = day + timedelta(days=6 - day.weekday())
        snapshots[sunday] = Counter(
            row for file_rows in rows_by_file.values() for row in file_rows
        )
    return snapshots


def reference_history(snapshots):
    return [
        (*row, runs[0], runs[-1], count)
        for row in set().union(*snapshots.values())
        for count, consecutive_runs in groupby(
            snapshots, lambda sunday: snapshots[sunday][row]
        )
        if count and (runs := list(consecutive_runs))
    ]


@pytest.mark.parametrize("name", ["generated", "empty"])
def test_history_matches_reference_implementation(spark, request, name):
    source = request.getfixturevalue(name)
    expected = reference_history(weekly_snapshots(source.records("bronze_writes")))
    assert_same_rows(rows(silver_snapshot_history(spark, source.path)), expected)


def test_incremental_runs_skip_expired_snapshots_and_all_runs_stay_readable(
    spark, tables, output
):
    rng = random.Random(0)
    texts = [
        "{}",
        "{}",
        '{"date":"a","visitNumber":null}',
        '{"date":"A"}',
        '{"date":null}',
    ]
    texts += ["{", None]
    seconds = [-1, 0, 0, WEEK - 1, 3 * WEEK]
    writes = [
        bronze_write(n, str(rng.randrange(9)), rng.choice(texts), rng.choice(seconds))
        for n in range(50)
    ]
    early_writes = [row for row in writes if row["arrived_at"].day < 12]
    quiet_week_write = bronze_write(99, "other/a", "{}", 2 * WEEK)
    silver_snapshot_history(
        spark, tables.add(bronze_writes=early_writes).path, str(output)
    )
    silver = Location(spark, output / "weekly_silver")
    (expired_run,) = get_silver_run_table(silver).manifests(EXPIRED)
    for file in (
        output / "weekly_silver" / "sessions" / f"run_id={expired_run}"
    ).iterdir():
        file.unlink()

    tables.add(
        bronze_writes=[
            quiet_week_write,
            *(row for row in writes if row not in early_writes),
        ]
    )
    snapshots = weekly_snapshots(tables.records("bronze_writes"))
    actual = rows(silver_snapshot_history(spark, tables.path, str(output)))
    assert_same_rows(actual, reference_history(snapshots))
    history = SilverHistory(silver / "history")
    for sunday, expected in snapshots.items():
        assert Counter(rows(history.read_run(run_id_from_date(sunday)))) == expected
    assert (
        len(snapshots) == 4
        and list(get_silver_run_table(silver).manifests()) == history.run_ids()[-1:]
    )

    before = file_contents(output)
    assert_same_rows(
        rows(silver_snapshot_history(spark, tables.path, str(output))), actual
    )
    assert file_contents(output) == before


def test_failed_merge_preserves_history_and_modified_snapshot_does_not_expire(
    spark, silver
):
    history = SilverHistory(silver / "history")
    snapshots = get_silver_run_table(silver)
    assert history.fold(
        "1", write_snapshot(make_snapshot(spark, "a", "a"), silver, "1")
    )
    assert not history.fold("1", make_snapshot(spark, "other"))
    write_snapshot(make_snapshot(spark, "a", "b"), silver, "2")
    with failing(Location, "write_bytes"):
        history.absorb(snapshots)
    assert rows(history.versions().select("date", "last_run", "copies")) == [
        ("a", "1", 2)
    ]

    write_snapshot(make_snapshot(spark, "a"), silver, "1")
    assert history.absorb(snapshots) == [] and list(snapshots.manifests()) == ["1", "2"]
    assert collect_dates(history.read_run("2")) == ["a", "b"]
    with pytest.raises(ValueError, match="comes before"):
        history.fold("0", make_snapshot(spark, "late"))


def test_heavily_duplicated_row_is_stored_once(spark, silver):
    history = SilverHistory(silver)
    duplicates_df = make_snapshot(spark, "a").withColumn(
        "copy", expr("explode(sequence(1, 250001))")
    )
    history.fold("1", duplicates_df)
    assert history.versions().count() == 1 and history.read_run("1").count() == 250_001
