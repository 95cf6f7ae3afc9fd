"""Tests for Bronze reads, validation and maintenance. All corrupt documents are synthetic."""

import logging
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from sessionveil.plans.ingest import bronze
from sessionveil.plans.layers import silver
from sessionveil.sinks.silver import write_silver
from sessionveil.sources.bronze import read_bronze
from sessionveil.storage import Location
from tests import plain_python as plain
from tests.samples import MONDAY, bronze_file
from tests.support import Tables, assert_same_rows, file_contents, index_by_key, rows


def test_splits_bronze_into_rejected_and_valid_files(spark, any_tables, output):
    files = plain.parse_event_files(any_tables)
    assert_same_rows(
        rows(bronze.bronze_rejects(spark, any_tables.path, str(output))),
        [
            (file["file_path"], file["modified_at"], reason)
            for file, _, reason in files
            if reason
        ],
    )
    assert_same_rows(
        rows(bronze.skip_corrupt_documents(spark, any_tables.path)),
        [
            (file["file_path"], file["modified_at"])
            for file, _, reason in files
            if not reason
        ],
    )
    quarantine_df = spark.read.parquet(str(output / "quarantine")).select(
        "file_path", "file_text"
    )
    assert index_by_key(rows(quarantine_df)) == {
        file["file_path"]: file["file_text"] for file, _, reason in files if reason
    }


def test_scan_preserves_document_content(spark, filled):
    scanned = index_by_key(
        rows(bronze.scan_bronze_documents(spark, filled.path).drop("modified_at"))
    )
    assert scanned == {
        file["file_path"]: None if reason else file["file_text"]
        for file, _, reason in plain.parse_event_files(filled)
    }


@pytest.mark.parametrize(
    "query, columns",
    [
        (silver.flatten_bronze, slice(None)),
        (silver.normalize_geo, slice(1, 3)),
        (silver.normalize_device, slice(3, 6)),
    ],
)
def test_flattening_matches_reference_implementation(spark, filled, query, columns):
    expected = [
        (file["file_path"], *plain.flat_row(document)[columns])
        for file, document, reason in plain.parse_event_files(filled)
        if not reason
    ]
    assert_same_rows(rows(query(spark, filled.path)), expected)


def test_distinguishes_missing_keys_from_nulls(spark, tables):
    texts = [
        "{}",
        '{"date":null}',
        '{"geoNetwork":{"continent":null}}',
        '{"visitNumber":null}',
    ]
    tables.add(bronze_files=[bronze_file(str(n), text) for n, text in enumerate(texts)])
    unknown = ("unknown",) * 6
    assert_same_rows(
        rows(silver.build_silver(spark, tables.path)),
        [(*unknown, 0, 0, 0, 0), (*unknown, None, 0, 0, 0)],
    )


def test_layer_row_counts_reconcile_with_input_files(spark, any_tables):
    daily_counts = defaultdict(Counter)
    for file, document, reason in plain.parse_event_files(any_tables):
        date, continent, *_ = plain.flat_row(document)
        status = (
            "null_date"
            if date is None
            else "null_continent" if continent is None else "kept"
        )
        daily_counts[file["modified_at"].date()]["rejected" if reason else status] += 1
    expected = [
        (day, counts.total(), counts["rejected"], counts.total() - counts["rejected"])
        + (counts["null_date"], counts["null_continent"], counts["kept"])
        for day, counts in daily_counts.items()
    ]
    assert_same_rows(rows(silver.layer_row_counts(spark, any_tables.path)), expected)


def test_schema_drift_lists_every_key_and_type(spark, any_tables):
    valid = [
        (file, doc)
        for file, doc, reason in plain.parse_event_files(any_tables)
        if not reason
    ]
    mtimes_by_field = defaultdict(list)
    for file, document in valid:
        fields = list(document.items())
        for parent, value in document.items():
            if isinstance(value, dict):
                fields += [(f"{parent}.{key}", child) for key, child in value.items()]
        for field in {(path, plain.json_type(value)) for path, value in fields}:
            mtimes_by_field[field].append(file["modified_at"])
    expected = [
        (*field, len(mtimes), len(mtimes) / len(valid), min(mtimes), max(mtimes))
        for field, mtimes in mtimes_by_field.items()
    ]
    assert_same_rows(rows(bronze.bronze_schema_drift(spark, any_tables.path)), expected)


CUTOFF = int(MONDAY.timestamp()) + 1


@pytest.mark.parametrize(
    "checkpoint, new_files",
    [
        (f'{{"last_run_ts": {CUTOFF}}}', 1),
        (f'{{"last_run_ts": "{CUTOFF}.9"}}', 1),
        ('{"last_run_ts": 999999999999999}', 0),
        (f'{{"last_run_ts": {CUTOFF}', 3),
        ('{"last_run_ts": null}', 3),
        (None, 3),
    ],
)
def test_scans_only_files_modified_strictly_after_checkpoint(
    spark, tables, caplog, checkpoint, new_files
):
    files = [bronze_file(str(second), None, second) for second in range(3)]
    non_events = [
        bronze_file("events_old/9", "{}", 9),
        bronze_file(bronze.CHECKPOINT_FILE, checkpoint),
    ]
    tables.add(bronze_files=files + non_events)
    with caplog.at_level(logging.INFO, "sessionveil"):
        actual = rows(bronze.scan_modified_since(spark, tables.path))
    assert_same_rows(
        actual, [(f["file_path"], f["modified_at"]) for f in files[3 - new_files :]]
    )
    assert f"{new_files} event files are newer" in caplog.text


def test_compaction_overwrites_only_requested_partitions(spark, tmp_path, output):
    monday = [bronze_file(f"m{n}", "{}") for n in range(50)]
    initial = Tables(tmp_path / "first").add(
        bronze_files=[*monday, bronze_file("t", "old", 86_400)]
    )
    bronze.bronze_compaction(spark, initial.path, str(output))
    monday_partition = output / "archive" / "events" / "landed_day=2024-02-05"
    before = file_contents(monday_partition)
    assert len(list(monday_partition.glob("*.parquet"))) == 1

    updated = Tables(tmp_path / "again").add(
        bronze_files=[bronze_file("t", "\ufeffnew\n", 86_400)]
    )
    updated.add(bronze_files=[bronze_file("not redone", "{}", 86_399)])
    tuesday = MONDAY.date() + timedelta(days=1)
    assert (
        bronze.bronze_compaction(spark, updated.path, str(output), redo=tuesday).count()
        == 51
    )
    assert file_contents(monday_partition) == before
    archive_df = read_bronze(spark, str(output / "archive"), "packed").select(
        "file_path", "file_text"
    )
    assert index_by_key(rows(archive_df))["events/t"] == "\ufeffnew\n"


def test_files_layout_is_read_recursively(spark, tmp_path):
    store = tmp_path / "a store+"
    contents = {
        "events/a.json": b'{\n "date": "1"\n}',
        "events/x=1/manual upload/b+c.txt": "é".encode(),
        "events/no-extension": b"\xff\xfe",
        "events_old/c.json": b"{}",
    }
    for second, (name, content) in enumerate(contents.items()):
        (store / name).parent.mkdir(parents=True, exist_ok=True)
        (store / name).write_bytes(content)
        os.utime(store / name, (MONDAY.timestamp() + second,) * 2)

    files_df = read_bronze(spark, str(store))
    assert index_by_key(rows(files_df.drop("modified_at"))) == {
        "events/a.json": '{\n "date": "1"\n}',
        "events/x=1/manual upload/b+c.txt": "é",
        "events/no-extension": None,
    }
    assert rows(bronze.filter_modified_since(files_df, CUTOFF)) == [
        ("events/no-extension", MONDAY + timedelta(seconds=2))
    ]


def test_counts_hidden_empty_and_unreadable_files(spark, tmp_path):
    events_dir = tmp_path / "bronze" / "events"
    contents = {"plain": "{}", "_named": "{}", ".folder/in": "{}", "empty": ""}
    for name, text in contents.items():
        (events_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (events_dir / name).write_text(text)
    # Simulate a Hadoop checksum file, which is not a document, and an unreadable symlink.
    (events_dir / ".plain.crc").write_bytes(b"crc\0")
    (events_dir / "torn").symlink_to("torn")

    silver = Location(spark, tmp_path / "silver")
    run = write_silver(
        read_bronze(spark, str(events_dir.parent)), silver, "20240401000000"
    )
    assert (run.skipped_files, run.bronze_rows, run.rows.count()) == (2, 3, 3)
    skipped_df = spark.read.parquet(f"{silver}/skipped").select("file_path", "reason")
    assert index_by_key(rows(skipped_df)) == {
        "events/empty": "not_json",
        "events/torn": "unreadable",
    }


def test_lines_layout_yields_one_document_per_line(spark, tmp_path):
    events_dir = tmp_path / "a store+" / "events"
    events_dir.mkdir(parents=True)
    (events_dir / "a b+c.jsonl").write_bytes(b'{"a":1}\r\n \r\n\n{"a":\r2}')
    files_df = read_bronze(spark, str(events_dir.parent), "lines").drop("modified_at")
    assert rows(files_df) == [
        ("events/a b+c.jsonl", text) for text in ('{"a":1}\r', '{"a":\r2}')
    ]


def test_read_accepts_empty_store_and_raises_on_missing_store(spark, tmp_path):
    assert read_bronze(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_bronze(spark, str(tmp_path / "mistyped"))
