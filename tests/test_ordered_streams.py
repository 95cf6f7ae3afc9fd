"""Test that order-dependent streams process a backlog in bounded batches for any file layout."""

import random
import uuid
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sessionveil.catalog import discover_queries, get_sql_definitions
from sessionveil.sources import backlog
from sessionveil.sources.backlog import OrderedBacklog, open_table_backlog
from sessionveil.sources.tables import stream_table
from sessionveil.storage import Location
from sessionveil.streaming import releases
from sessionveil.streaming.sessions import dedupe_sessions_stream, start_deduplication
from tests.samples import COUNTRIES, MONDAY, event
from tests.support import (
    assert_same_rows,
    assert_same_table,
    failing,
    file_contents,
    index_by_key,
    rows,
)

HOUR = 3_600


def add_shuffled(tables, table_name, records, sort_key, files):
    """Write records in random file order, with adjacent files overlapping in sort key range."""
    rng = random.Random(0)
    ranked = enumerate(sorted(records, key=lambda row: row[sort_key]))
    chunk_size = -(-len(records) // files)
    jittered = [
        row
        for _, row in sorted(
            ranked, key=lambda pair: pair[0] + rng.randrange(chunk_size)
        )
    ]
    for index in rng.sample(range(files), files):
        tables.add(
            **{table_name: jittered[index * chunk_size : (index + 1) * chunk_size]}
        )


@pytest.mark.parametrize(
    "name, table, order, written",
    [
        (
            "dedupe_sessions_stream",
            "session_events",
            "message_id",
            "deduplicated/sessions",
        ),
        (
            "bound_contributions_stream",
            "raw_sessions",
            "arrival_seq",
            "contributions/admitted",
        ),
    ],
)
def test_backlog_resumes_from_failed_batch(
    spark, awkward, tables, output, monkeypatch, name, table, order, written
):
    def is_second_batch(folder, _):
        return written in folder.uri and folder.uri.endswith("batch_id=1")

    stream = discover_queries()[name]
    records = awkward.records(table)
    monkeypatch.setattr(backlog, "BATCH_ROWS", len(records) // 5)
    add_shuffled(tables, table, records, order, files=3)
    with failing(Location, "save", is_second_batch):
        stream(spark, tables.path, str(output))
    first_batch = file_contents(output / written)

    actual = stream(spark, tables.path, str(output))
    assert_same_table(actual, tables.query(get_sql_definitions()[name]))
    assert first_batch and first_batch.items() < file_contents(output / written).items()


def test_deduplication_accepts_any_ordered_stream(spark, awkward, tables, output):
    events = sorted(
        awkward.records("session_events"), key=lambda row: row["message_id"]
    )
    for chunk in (events[:150], events[150:]):
        stream_df = stream_table(
            spark, tables.add(session_events=chunk).path, "session_events"
        )
        start_deduplication(stream_df, Location(spark, output)).awaitTermination()
    deduplicated_df = spark.read.parquet(str(output / "sessions")).select("message_id")
    expected = tables.query(get_sql_definitions()["dedupe_sessions_stream"]).select(
        ["message_id"]
    )
    assert_same_rows(rows(deduplicated_df), rows(expected))


@pytest.fixture
def three_days(tables, monkeypatch):
    """Twenty messages an hour, each delivered twice, with batch boundaries mid-hour and mid-day."""
    monkeypatch.setattr(backlog, "BATCH_ROWS", 1_000)
    events = [event(n, n * HOUR // 20) for n in range(3 * 24 * 20)]
    add_shuffled(tables, "session_events", events * 2, "enqueued_at", files=5)
    return tables.add(geo_countries=COUNTRIES)


def test_daily_releases_are_complete_across_backlog_batches(spark, three_days, output):
    with failing(
        releases.ReleaseSeries, "publish", lambda _, day, *__: day == "2024-02-06"
    ):
        releases.dp_daily_release_stream(spark, three_days.path, str(output))
    monday_files = file_contents(output / "gold")

    released = releases.dp_daily_release_stream(spark, three_days.path, str(output))
    assert index_by_key(rows(released.drop("continent"))) == {
        MONDAY.date() + timedelta(days=day): pytest.approx(480, abs=12)
        for day in range(3)
    }
    assert (
        monday_files and monday_files.items() < file_contents(output / "gold").items()
    )


def test_hourly_releases_are_complete_across_backlog_batches(spark, three_days, output):
    totals = releases.dp_running_total_stream(spark, three_days.path, str(output))
    assert index_by_key(
        rows(totals.filter("continent = 'Europe'").drop("continent"))
    ) == {
        MONDAY + timedelta(hours=hour): pytest.approx(20 * min(hour, 72), abs=60)
        for hour in range(1, 1_345)
    }
    assert len(list((output / "gold" / "running_totals").glob("through=*"))) == 4


def test_backlog_deduplicates_on_read(spark, tables, output):
    events = [event(1, continent="Asia"), *[event(2)] * 50_000, event(3, geo=None)]
    schema = "message_id bigint, enqueued_at timestamp, geo struct<continent: string>"
    folder = tables.add(session_events=events).path
    state = Location(spark, output)
    table = open_table_backlog(folder, "session_events", "enqueued_at", state, schema)
    received = []
    writer = table.keys("message_id", "geo", copies_by="message_id").writeStream
    writer = writer.foreachBatch(lambda batch_df, _: received.extend(rows(batch_df)))
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output}/at"
    ).awaitTermination()
    assert sorted(received) == [
        (1, {"continent": "Asia"}),
        (2, {"continent": "Europe"}),
        (3, None),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"coerce_timestamps": "ms"}, {"use_deprecated_int96_timestamps": True}],
)
def test_timestamps_are_ordered_in_every_encoding(
    spark, tmp_path, monkeypatch, options
):
    monkeypatch.setattr(backlog, "BATCH_ROWS", 2)
    millis = [None, -5, 0, 7, 8, 2**42]
    timestamps = pa.array(millis, pa.timestamp("ms", "UTC")).cast(
        pa.timestamp("us", "UTC")
    )
    pq.write_table(
        pa.table({"at": timestamps}), tmp_path / "times", row_group_size=2, **options
    )
    locations = Location(spark, tmp_path / "times"), Location(spark, tmp_path / "state")
    table = OrderedBacklog(locations[0], "at timestamp", "at", locations[1])
    batches = (
        table.rows(index).selectExpr("unix_millis(at)")
        for index in range(table.admit())
    )
    assert [[ts for (ts,) in rows(batch)] for batch in batches] == [
        [None, -5],
        [0, 7],
        [8, 2**42],
    ]


def mounted(spark, folder):
    """Mount a local directory in ViewFS and return a URI that Spark can open but Arrow cannot."""
    mount_table = f"t{uuid.uuid4().hex}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./folder", folder.as_uri())
    return f"viewfs://{mount_table}/folder"


def test_hadoop_only_source_is_sorted_into_state_directory(spark, awkward, output):
    actual = dedupe_sessions_stream(spark, mounted(spark, awkward.folder), str(output))
    assert_same_table(
        actual, awkward.query(get_sql_definitions()["dedupe_sessions_stream"])
    )
    assert (output / "deduplicated" / "backlog" / "sorted").exists()


@pytest.mark.parametrize(
    "name",
    ["session_feed_stream", "dedupe_sessions_stream", "bound_contributions_stream"],
)
def test_stream_runs_on_hadoop_only_filesystem(spark, awkward, tmp_path, name):
    actual = discover_queries()[name](
        spark, mounted(spark, awkward.folder), mounted(spark, tmp_path)
    )
    assert_same_table(actual, awkward.query(get_sql_definitions()[name]))
    assert not list(tmp_path.rglob("backlog"))


def test_daily_release_runs_on_hadoop_only_filesystem(spark, three_days, tmp_path):
    uris = mounted(spark, three_days.folder), mounted(spark, tmp_path)
    released = releases.dp_daily_release_stream(spark, *uris)
    assert rows(released.select("dp_count")) == [(pytest.approx(480, abs=12),)] * 3


def test_backlog_rejects_checkpoint_from_non_backlog_stream(spark, awkward, output):
    (output / "checkpoint").mkdir(parents=True)
    with pytest.raises(ValueError, match="counted again"):
        open_table_backlog(
            awkward.path, "raw_sessions", "arrival_seq", Location(spark, output)
        )
