"""Tests for reading a table in bounded, ordered batches regardless of file order."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sessionveil.catalog import get_sql_definitions
from sessionveil.sinks.messages import from_messages
from sessionveil.sources import backlog
from sessionveil.sources.backlog import OrderedBacklog
from sessionveil.sources.tables import stream_table
from sessionveil.storage import Location
from sessionveil.streaming import feed
from tests.support import (
    assert_same_rows,
    assert_same_table,
    failing,
    file_contents,
    rows,
)


def make_backlog(spark, folder, files, **options):
    (folder / "a table").mkdir(exist_ok=True)
    for values in files:
        part_path = (
            folder / "a table" / f"{len(list((folder / 'a table').iterdir()))}.parquet"
        )
        pq.write_table(
            pa.table({"seq": pa.array(values, pa.int64())}), part_path, **options
        )
    table, state = (Location(spark, folder / name) for name in ("a table", "state"))
    return OrderedBacklog(table, "seq bigint", "seq", state)


def read_batch_values(source, batch_id):
    values = [value for (value,) in rows(source.rows(batch_id))]
    return sorted(values, key=lambda value: (value is not None, value))


@pytest.mark.parametrize("interleaved", [False, True])
def test_batches_are_bounded_and_ordered(spark, tmp_path, monkeypatch, interleaved):
    monkeypatch.setattr(backlog, "BATCH_ROWS", 100)
    monkeypatch.setattr(backlog, "DRIVER_FOOTERS", 9)
    values = [None, -(2**63), *(n**3 for n in range(-300, 297)), 2**63 - 1]
    files = [
        values[n::10] if interleaved else values[60 * n : 60 * n + 60]
        for n in range(10)
    ]
    row_group_size = 60 if interleaved else 25
    source = make_backlog(
        spark, tmp_path, [*files[::-1], []], row_group_size=row_group_size
    )
    batches = [
        read_batch_values(source, batch_id) for batch_id in range(source.admit())
    ]
    assert [value for batch in batches for value in batch] == values
    assert len(batches) >= 4 and max(map(len, batches)) <= 155
    assert (tmp_path / "state" / "sorted").exists() == interleaved


def test_appends_batches_for_new_files_without_statistics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(backlog, "BATCH_ROWS", 2)
    source = make_backlog(
        spark, tmp_path, [[5, 5, 6], [1, 2, 5]], write_statistics=False
    )
    with failing(Location, "move_to"):
        source.admit()
    assert (source.admit(), source.admit()) == (2, 0)
    restarted = make_backlog(spark, tmp_path, [[0, 9]])
    assert restarted.admit() == 1
    assert [read_batch_values(restarted, i) for i in range(3)] == [
        [1, 2, 5, 5, 5],
        [6],
        [0, 9],
    ]


def test_feed_processes_unordered_files_and_resumes_from_failed_batch(
    spark, awkward, tables, output, monkeypatch
):
    monkeypatch.setattr(backlog, "BATCH_ROWS", 100)
    rng = random.Random(0)
    nearly_sorted = sorted(
        awkward.records("raw_sessions"),
        key=lambda row: row["arrival_seq"] + rng.randrange(90),
    )
    for start in rng.sample(range(0, 300, 50), 6):
        tables.add(raw_sessions=nearly_sorted[start : start + 50])
    with failing(feed, "write_messages", lambda _, topic, __: topic.uri.endswith("=1")):
        feed.session_feed_stream(spark, tables.path, str(output))
    topic = output / "live_feed" / "messages"
    published = file_contents(topic)

    actual_df = feed.session_feed_stream(spark, tables.path, str(output))
    assert_same_table(
        actual_df, tables.query(get_sql_definitions()["session_feed_stream"])
    )
    assert len(list(topic.iterdir())) == 3
    assert published and published.items() < file_contents(topic).items()


def test_feed_accepts_any_ordered_stream(spark, awkward, tables, output):
    location = Location(spark, output)
    sessions = awkward.records("raw_sessions")
    for batch in (sessions[:150], sessions[150:]):
        stream_df = stream_table(
            spark, tables.add(raw_sessions=batch).path, "raw_sessions"
        )
        feed.start_feed(stream_df, location).awaitTermination()
    messages_df = (location / "messages").read(
        "arrival_seq bigint, value string", recursive=True
    )
    visits_df = from_messages(messages_df).select(
        "arrival_seq", "visitor_id", "visit_number"
    )
    assert_same_rows(
        rows(visits_df), tables.rows(get_sql_definitions()["number_visits"])
    )
