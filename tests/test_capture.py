"""Tests for Bronze file listing, indexing and change capture. All documents are synthetic."""

import hashlib
import json
import os
import random
import time
from datetime import datetime, timezone

import pytest

from sessionveil.cli import main
from sessionveil.plans.ingest.bronze import filter_modified_since
from sessionveil.sinks.change_log import ChangeLog
from sessionveil.sinks.gold import GoldStore
from sessionveil.sources import backlog, listing
from sessionveil.sources.bronze import read_bronze
from sessionveil.sources.file_index import FileIndex
from sessionveil.storage import Location
from sessionveil.streaming.capture import bronze_change_capture_stream, watch_store
from tests.gold_checks import COUNTS
from tests.samples import bronze_write
from tests.support import assert_same_rows, failing, file_contents, index_by_key, rows
from tests.test_streams import delete_last_commit


@pytest.fixture
def store(spark, tmp_path):
    (tmp_path / "bronze" / "events").mkdir(parents=True)
    return Location(spark, tmp_path / "bronze")


def write_file(store, name, content, second=1_000):
    path = os.path.join(os.fsencode(store.uri), b"events", os.fsencode(name))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)
    os.utime(path, (second, second))


def expected_change_log(writes):
    """Compute the expected change log by simulating consecutive 30-second polls."""
    latest_writes, last_metadata, changes = {}, {}, []
    for write in sorted(writes, key=lambda row: (row["arrived_at"], row["write_id"])):
        if write["file_path"].startswith("events/"):
            latest_writes[
                write["arrived_at"].timestamp() // 30 * 30 + 30, write["file_path"]
            ] = write
    for (poll_ts, path), write in sorted(latest_writes.items()):
        content = None if write["file_text"] is None else write["file_text"].encode()
        metadata = write["modified_at"], None if content is None else len(content)
        if last_metadata.get(path) != metadata:
            digest = None if content is None else hashlib.sha256(content).hexdigest()
            change_type = "overwritten" if path in last_metadata else "created"
            polled_at = datetime.fromtimestamp(poll_ts, timezone.utc)
            changes.append((path, polled_at, change_type, *metadata, digest))
        last_metadata[path] = metadata
    return changes


def test_change_log_matches_simulated_polling(spark, any_tables):
    actual = rows(bronze_change_capture_stream(spark, any_tables.path))
    assert_same_rows(actual, expected_change_log(any_tables.records("bronze_writes")))


def test_log_is_unaffected_by_batching_failures_and_replays(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr(backlog, "BATCH_ROWS", 60)
    rng = random.Random(0)
    texts = [None, "", "{}", "[]", "é", "{ }"]
    writes = [
        bronze_write(
            n, rng.choice("a_.bcdefg"), rng.choice(texts), arrival, rng.randrange(2)
        )
        for n, arrival in zip(
            rng.sample(range(999), 200), sorted(rng.choices(range(-90, 400), k=200))
        )
    ]
    tables.add(bronze_writes=writes[70:130]).add(bronze_writes=writes[:70])
    with failing(FileIndex, "note"):
        bronze_change_capture_stream(spark, tables.path, str(output), ended=False)
    partial_log = rows(
        bronze_change_capture_stream(spark, tables.path, str(output), ended=False)
    )
    delete_last_commit(output)

    tables.add(bronze_writes=writes[130:])
    actual = rows(bronze_change_capture_stream(spark, tables.path, str(output)))
    assert_same_rows(actual, expected_change_log(writes))
    assert set() < set(partial_log) < set(actual)
    change_log = ChangeLog(Location(spark, output / "capture"))
    assert change_log.read().select("write_id").distinct().count() == len(actual)

    before = file_contents(output / "capture" / "log")
    bronze_change_capture_stream(spark, tables.path, str(output))
    assert file_contents(output / "capture" / "log") == before


def test_late_write_is_captured_by_next_poll(spark, tables, output):
    for write in (bronze_write(1, "a", "{}", 40), bronze_write(2, "late", "{}", 5)):
        tables.add(bronze_writes=[write])
        changes_df = bronze_change_capture_stream(spark, tables.path, str(output))
    polls = index_by_key(
        rows(changes_df.selectExpr("file_path", "unix_seconds(polled_at) % 3600"))
    )
    assert polls == {"events/a": 60, "events/late": 90}


def test_detects_changes_for_skewed_path(spark, tables, output):
    skewed_writes = [
        bronze_write(n, "hot", "{}", 40 + 30 * (n > 70_000)) for n in range(1, 80_000)
    ]
    for writes in ([bronze_write(0, "hot", "")], skewed_writes):
        tables.add(bronze_writes=writes)
        changes_df = bronze_change_capture_stream(spark, tables.path, str(output))
    assert_same_rows(
        rows(changes_df), expected_change_log(tables.records("bronze_writes"))
    )


def test_directory_polling_logs_each_change_exactly_once(spark, store, output, caplog):
    def read_log():
        writes_df = (
            ChangeLog(Location(spark, output)).read().orderBy("arrived_at", "file_path")
        )
        return rows(writes_df.selectExpr("substr(file_path, 8)", "change", "file_text"))

    def poll():
        return ChangeLog(Location(spark, output)).poll(store)

    assert poll() == 0 and not output.exists()
    for name, content in {
        ".a/_b": b"{}",
        "bad": b"\xff",
        "c": b"[1]",
        "empty": b"",
    }.items():
        write_file(store, name, content)
    before = file_contents(store.uri)
    with failing(FileIndex, "note"):
        poll()
    assert poll() == 0 and file_contents(store.uri) == before
    assert "events/bad, events/empty" in caplog.text

    write_file(store, "c", b"[2]", second=5)
    write_file(store, "bad", b"1")
    write_file(store, "d", b"{}", second=1)
    assert poll() == 3
    assert read_log() == [
        (".a/_b", "created", "{}"),
        ("bad", "created", None),
        ("c", "created", "[1]"),
        ("empty", "created", ""),
        ("bad", "overwritten", "1"),
        ("c", "overwritten", "[2]"),
        ("d", "created", "{}"),
    ]


def test_watch_store_logs_changes_while_query_is_active(spark, store, output):
    change_log = ChangeLog(Location(spark, output))
    query = watch_store(store, change_log, every="200 milliseconds")
    try:
        write_file(store, "_late", b"")
        deadline = time.monotonic() + 120
        while (
            query.isActive
            and time.monotonic() < deadline
            and change_log.read().isEmpty()
        ):
            time.sleep(0.5)
    finally:
        query.stop()
    assert ("events/_late", "created") in rows(
        change_log.read().select("file_path", "change")
    )


def test_refresh_processes_overwritten_empty_and_hidden_files(
    spark, store, output, caplog
):
    def refresh(**continent_by_file):
        for name, continent in continent_by_file.items():
            document = (
                json.dumps({"geoNetwork": {"continent": continent}})
                if continent
                else ""
            )
            write_file(store, name, document.encode())
        path_args = [
            f"--{name}={output}/{name}" for name in ("silver", "gold", "state")
        ]
        main(["refresh", f"--bronze={store}", *path_args, "--once"])
        gold = GoldStore(spark, f"{output}/gold", include_exact=True)
        counts_df = gold.read(gold.run_ids()[-1]).filter(f"analysis = '{COUNTS}'")
        return len(gold.run_ids()), index_by_key(
            rows(counts_df.select("group_key", "raw_value"))
        )

    assert refresh(a="Asia", b="Oceania") == (1, {"Asia": 1, "Oceania": 1})
    assert refresh(a="Europe", b=None, _c="Europe") == refresh() == (2, {"Europe": 2})
    assert "skipped files" in caplog.text and "events/b" in caplog.text


def test_distributed_listing_returns_all_files(store, monkeypatch):
    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", 5)
    names = [
        *(f"flat-{n}" for n in range(60)),
        *(f"{n % 3}/_{n % 4}/{n}" for n in range(40)),
    ]
    for name in [*names, b"not \xff text"]:
        write_file(store, name, b"{}")
    actual = index_by_key(
        rows(listing.list_files(store, ["events/1", "events/"]).drop("modified_at"))
    )
    assert actual == {f"events/{name}": 2 for name in names} | {
        "events/not \\udcff text": None
    }


def test_index_extends_by_prefix_and_lets_reads_skip_listing(
    spark, store, output, monkeypatch
):
    index = FileIndex(Location(spark, output))
    for name in ("05/a", "05/b", "06/a"):
        write_file(store, name, b"{}")
    assert index.extend(store, ["events/05", "events/none"]).count() == 2
    write_file(store, "05/a", b"[]", second=2_000)
    write_file(store, "06/a", b"new", second=2_000)
    assert rows(index.extend(store, ["events/06"]).select("file_path")) == [
        ("events/06/a",)
    ]
    assert index.extend(store, ["events/06"]).isEmpty() and index.next_version() == 2
    assert index.extend(store, ["events"]).count() == 1 and index.read().count() == 3

    monkeypatch.delattr("sessionveil.sources.bronze.list_files")
    modified_df = read_bronze(
        spark, store.uri, listing=filter_modified_since(index.read(), 1_000)
    )
    assert index_by_key(rows(modified_df.drop("modified_at"))) == {
        "events/05/a": "[]",
        "events/06/a": "new",
    }


def test_read_bronze_avoids_joins_and_prunes_unused_fetch(spark, store):
    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    write_file(store, "a", b"{}")
    df = read_bronze(spark, store.uri)
    assert (
        "Join" not in get_physical_plan(df)
        and get_physical_plan(df.filter("file_text != ''")).count("fetch(") == 1
    )
    assert "fetch(" not in get_physical_plan(df.drop("file_text"))
