"""Test that streaming results match batch results across micro-batches, restarts and replays."""

import json
import random
import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from sessionveil.catalog import discover_queries, get_sql_definitions
from sessionveil.plans.layers.gold import run_bronze_to_gold
from sessionveil.session import defaults
from sessionveil.sinks.gold import GoldStore
from sessionveil.sinks.silver import INCREMENTS, read_silver
from sessionveil.sources.tables import stream_table
from sessionveil.storage import Location
from sessionveil.streaming import delivery
from sessionveil.streaming.landing import bronze_landing_stream
from sessionveil.streaming.refresh import GoldRefresh, gold_refresh_stream
from sessionveil.streaming.releases import (
    dp_daily_release_stream,
    dp_running_total_stream,
)
from sessionveil.streaming.runner import STREAM_SETTINGS
from sessionveil.streaming.seen import SeenIds
from sessionveil.streaming.sessions import ContributionLimiter
from tests import plain_python as plain
from tests.gold_checks import COUNTS, assert_gold
from tests.samples import COUNTRIES, MONDAY, as_message, bronze_file, event, send
from tests.support import (
    assert_same_rows,
    assert_same_table,
    file_contents,
    index_by_key,
    rows,
)

DAY = 86_400


def split_into_batches(records, sort_column=None, num_batches=3):
    """Split records into batches, ordered by a column or randomly, and shuffle each batch."""
    rng = random.Random(0)
    ordered = sorted(
        records, key=lambda row: row[sort_column] if sort_column else rng.random()
    )
    batch_size = -(-len(ordered) // num_batches)
    batches = [
        ordered[start : start + batch_size]
        for start in range(0, len(ordered), batch_size)
    ]
    return [rng.sample(batch, len(batch)) for batch in batches]


def delete_last_commit(output):
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    for commits_dir in list(output.rglob("checkpoint/commits")):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name, table, order",
    [
        ("session_feed_stream", "raw_sessions", "arrival_seq"),
        ("bound_contributions_stream", "raw_sessions", "arrival_seq"),
        ("dedupe_sessions_stream", "session_events", "message_id"),
        ("hourly_traffic_stream", "session_events", None),
        ("delivery_metrics_stream", "send_log", None),
        ("delivery_total_stream", "send_log", None),
        ("delivery_bursts_stream", "send_log", None),
    ],
)
def test_stream_matches_batch_after_restarts_and_replay(
    spark, awkward, tables, output, name, table, order
):
    stream = discover_queries()[name]
    sql = get_sql_definitions()[name]
    for batch_index, batch in enumerate(
        split_into_batches(awkward.records(table), order)
    ):
        tables.add(**{table: batch})
        assert_same_table(stream(spark, tables.path, str(output)), tables.query(sql))
        if batch_index == 1:
            delete_last_commit(output)


def test_contribution_limiter_does_not_read_previous_output(spark, tables, output):
    limiter = ContributionLimiter(Location(spark, output))
    for day in range(4):
        visitors = ["loyal"] * 3 + [f"{day}-{n}" for n in range(7)]
        sessions = [
            {"arrival_seq": 10 * day + n, "visitor_id": visitor, "visit_date": str(day)}
            for n, visitor in enumerate(visitors)
        ]
        tables.add(raw_sessions=sessions)
        for query in limiter.start(stream_table(spark, tables.path, "raw_sessions")):
            query.awaitTermination()
        added = rows(
            limiter.read().filter(f"arrival_seq >= {10 * day} AND visitor_id = 'loyal'")
        )
        assert (
            sorted(row[3:] for row in added)
            == [(day + 1, 1), (day + 1, 2)][: 2 * (day < 3)]
        )
        # Delete the output so far to verify that later batches do not depend on it.
        for output_file in (output / "admitted").rglob("*.parquet"):
            output_file.unlink()


def test_windows_are_emitted_while_the_stream_runs(spark, tables, output):
    tables.add(
        send_log=[send(1, 1, 10.0), send(2, 9, 30.0), send(3, 9, 99.0, ok=False)]
    )
    metrics = delivery.DeliveryMetrics(Location(spark, output))
    query = metrics.start(
        stream_table(spark, tables.path, "send_log"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(metrics.read()) == [(MONDAY, 2, 0.2, 20.0, 10.0, 30.0)]
        tables.add(send_log=[send(4, 25, 5.0), send(1, 1, 10.0), send(5, 0, None)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert index_by_key(rows(metrics.read())) == {
        MONDAY: (3, 0.3, 20.0, 10.0, 30.0),
        MONDAY + timedelta(seconds=20): (1, 0.1, 5.0, 5.0, 5.0),
    }


def test_seen_ids_store_one_row_per_range_and_deduplicate_before_shuffle(
    spark, tables, output
):
    def capture_batch(new_ids_df, batch_id):
        batches.append(sorted(message_id for (message_id,) in rows(new_ids_df)))
        plans.append(new_ids_df._jdf.queryExecution().executedPlan().toString())

    dense = list(range(-6_400, 6_400))
    sparse = [-(2**63), *(n << 40 for n in range(1, 99))]
    seen_ids = SeenIds(Location(spark, output))
    batches = []
    plans = []
    for ids in (
        dense[::2] + [7] * 100_000,
        dense,
        [*sparse, 63],
        [2**63 - 1, *sparse],
        [],
    ):
        tables.add(send_log=[send(message_id, 0) for message_id in ids])
        stream_df = stream_table(spark, tables.path, "send_log").select("message_id")
        seen_ids.start(stream_df, capture_batch).awaitTermination()
    unseen_odd_ids = [message_id for message_id in dense[1::2] if message_id != 7]
    assert batches == [
        sorted([*dense[::2], 7]),
        unseen_odd_ids,
        sparse,
        [2**63 - 1],
        [],
    ]
    assert seen_ids.bitmaps().count() == len(dense) // 64 + len(sparse) + 1
    assert re.search(
        r"Exchange hashpartitioning\(message_id.*\n.*HashAggregate", plans[0]
    )


def test_late_send_merges_two_bursts_across_midnight(spark, tables, output):
    def process_sends(*sends):
        tables.add(send_log=sends)
        bursts_df = delivery.delivery_bursts_stream(spark, tables.path, str(output))
        return sorted(rows(bursts_df.select("sends", "failures")))

    assert process_sends(send(1, DAY - 6), send(2, DAY + 4, ok=False)) == [
        (1, 0),
        (1, 1),
    ]
    assert process_sends(send(3, DAY - 1, ok=None), send(4, DAY + 9.000001)) == [
        (1, 0),
        (3, 1),
    ]


def test_starting_stream_preserves_session_config(spark, awkward):
    original_conf = spark.conf.getAll
    delivery.delivery_total_stream(spark, awkward.path)
    assert spark.conf.getAll == original_conf


def test_bronze_landing_writes_each_message_once_unchanged(
    spark, filled, tables, output
):
    events = filled.records("session_events")
    previous_files = {}
    for batch_index, batch in enumerate(split_into_batches(events)):
        tables.add(session_events=batch)
        bronze = index_by_key(
            rows(bronze_landing_stream(spark, tables.path, str(output)))
        )
        current_files = file_contents(output / "bronze" / "events")
        assert previous_files.items() <= current_files.items()
        previous_files = current_files
        if batch_index == 1:
            delete_last_commit(output)

    assert {key: (day, json.loads(text)) for key, (day, text) in bronze.items()} == {
        row["message_id"]: (row["enqueued_at"].date(), as_message(row))
        for row in events
    }
    layer_paths = (str(output / layer) for layer in ("bronze", "silver", "gold"))
    gold = run_bronze_to_gold(spark, *layer_paths, layout="packed")
    assert_gold(
        rows(gold),
        plain.silver_rows(plain.parse(text)[0] for _, text in bronze.values()),
    )


def test_bronze_landing_rejects_directory_with_file_sink_metadata(
    spark, awkward, output
):
    (output / "bronze" / "events" / "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="file sink"):
        bronze_landing_stream(spark, awkward.path, str(output))


def test_each_refresh_includes_all_ingested_files(spark, filled, tables, output):
    for batch_index, batch in enumerate(
        split_into_batches(filled.records("bronze_files"))
    ):
        tables.add(bronze_files=batch)
        gold_df = gold_refresh_stream(spark, tables.path, str(output))
        assert_gold(rows(gold_df), plain.bronze_silver_rows(tables))
        if batch_index == 1:
            delete_last_commit(output)

    silver_df = read_silver(Location(spark, output / "refresh" / "silver"), INCREMENTS)
    assert_same_rows(rows(silver_df.drop("run_id")), plain.bronze_silver_rows(filled))
    run_ids = GoldStore(
        spark, str(output / "refresh" / "gold"), include_exact=True
    ).run_ids()
    assert run_ids == sorted(
        run_id for (run_id,) in rows(silver_df.select("run_id").distinct())
    )
    assert len(run_ids) == 3


def test_refresh_without_new_events_writes_nothing(spark, tables, output):
    def refresh_and_snapshot():
        gold_refresh_stream(spark, tables.path, str(output))
        return [
            file_contents(output / "refresh" / layer) for layer in ("silver", "gold")
        ]

    tables.add(bronze_files=[bronze_file("a", "{}")])
    snapshot = refresh_and_snapshot()
    assert refresh_and_snapshot() == snapshot
    tables.add(bronze_files=[bronze_file("trigger/checkpoint.json", "{}")])
    assert refresh_and_snapshot() == snapshot


def test_failed_refresh_is_retried_without_double_counting(
    spark, tables, output, monkeypatch
):
    def fail_publish(*_):
        raise OSError("made-up failure")

    tables.add(bronze_files=[bronze_file("a", "{}"), bronze_file("b", "{}")])
    refresh = GoldRefresh(
        *(Location(spark, output / name) for name in ("silver", "gold", "state"))
    )
    files_df = stream_table(spark, tables.path, "bronze_files")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(GoldStore, "publish", fail_publish)
        refresh.start(files_df, every=None).awaitTermination()
    refresh.start(files_df, every=None).awaitTermination()
    assert index_by_key(rows(refresh.latest()), 2)[COUNTS, "unknown"][0] == 2


def test_refresh_processes_backlog_in_bounded_batches(
    spark, tables, output, monkeypatch
):
    monkeypatch.setattr("sessionveil.sources.tables.BATCH_BYTES", 1)
    for name in "ab":
        tables.add(bronze_files=[bronze_file(name, "{}")])
    gold = index_by_key(rows(gold_refresh_stream(spark, tables.path, str(output))), 2)
    assert gold[COUNTS, "unknown"][0] == 2
    run_ids = GoldStore(
        spark, str(output / "refresh" / "gold"), include_exact=True
    ).run_ids()
    increments = Location(spark, output / "refresh" / "silver" / INCREMENTS).names(
        "run_id="
    )
    assert (len(increments), len(run_ids)) == (2, 1)


def test_drain_spends_budget_once_and_recovers_from_failure(
    spark, tables, output, monkeypatch
):
    def fail_publish(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr("sessionveil.sources.tables.BATCH_BYTES", 1)
    for name in "abc":
        tables.add(bronze_files=[bronze_file(name, "{}")])
    silver, gold, state = (
        Location(spark, output / name) for name in ("silver", "gold", "state")
    )
    refresh = GoldRefresh(silver, gold, state)
    files_df = stream_table(spark, tables.path, "bronze_files", any_order=True)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(GoldStore, "publish", fail_publish)
        refresh.drain(files_df)
    refresh.drain(files_df)

    counts_df = refresh.latest().filter(f"analysis = '{COUNTS}'")
    assert rows(counts_df.select("group_key", "raw_value")) == [("unknown", 3)]
    increments = sorted(
        rows(read_silver(silver, INCREMENTS).select("run_id").distinct())
    )
    assert len(increments) == 3
    assert GoldStore(spark, gold.uri, include_exact=True).run_ids() == list(
        increments[-1]
    )


def test_exhausted_privacy_budget_stops_gold_but_not_silver(spark, tables, output):
    silver, gold, state = (
        Location(spark, output / name) for name in ("silver", "gold", "state")
    )
    refresh = GoldRefresh(silver, gold, state, include_exact=False, max_runs=1)
    for name in "ab":
        tables.add(bronze_files=[bronze_file(name, "{}")])
        refresh.start(
            stream_table(spark, tables.path, "bronze_files"), None
        ).awaitTermination()
    assert len((gold / "dp_results").names()) == 1
    assert read_silver(silver, INCREMENTS).count() == 2


def test_daily_counts_are_accurate(spark, any_tables):
    exact_counts = any_tables.rows(
        """SELECT enqueued_at::DATE, geo.continent, count(DISTINCT message_id) FROM session_events
           WHERE visit_date IS NOT NULL AND geo.continent IS NOT NULL GROUP BY ALL"""
    )
    exact_counts = index_by_key(exact_counts, 2)
    released_counts = index_by_key(
        rows(dp_daily_release_stream(spark, any_tables.path)), 2
    )
    assert {key for key, count in exact_counts.items() if count >= 20} <= set(
        released_counts
    )
    for key, count in released_counts.items():
        assert exact_counts[key] > 1 and count == pytest.approx(
            exact_counts[key], abs=12
        )


def test_daily_counts_are_released_once_after_day_ends(spark, tables, output):
    def release(ended=False, into=output):
        result_df = dp_daily_release_stream(spark, tables.path, str(into), ended)
        return {day.day: count for day, _, count in rows(result_df)}

    tables.add(session_events=[event(n) for n in range(30)])
    assert release() == {}
    tables.add(session_events=[*(event(n) for n in range(60)), event(60, DAY)])
    monday_counts = release()
    assert monday_counts == {5: pytest.approx(60, abs=12)}

    delete_last_commit(output)
    tables.add(session_events=[event(n, DAY if n < 100 else 0) for n in range(61, 200)])
    assert release() == monday_counts
    final_counts = release(ended=True)
    assert final_counts == {5: monday_counts[5], 6: pytest.approx(40, abs=12)}

    gold_dir = output / "gold"
    budgets = [
        json.loads(path.read_text()) for path in sorted(gold_dir.rglob("budget.json"))
    ]
    assert [
        (budget["last_day"], budget["epsilon"], budget["delta"]) for budget in budgets
    ] == [
        ("2024-02-05", 5.0, 1e-6),
        ("2024-02-06", 5.0, 1e-6),
    ]
    # Even after losing its state, a stream must not resample noise for the same Gold output.
    fresh_dir = output.with_name("fresh")
    fresh_dir.mkdir()
    (fresh_dir / "gold").symlink_to(gold_dir)
    assert release(ended=True, into=fresh_dir) == final_counts


@pytest.mark.parametrize("stream", [dp_daily_release_stream, dp_running_total_stream])
def test_released_periods_are_evicted_from_state(spark, tables, output, stream):
    tables.add(geo_countries=COUNTRIES)
    for day in (0, 4):
        tables.add(session_events=[event(100 * day + n, day * DAY) for n in range(30)])
        stream(spark, tables.path, str(output), ended=False)
    (checkpoint,) = output.rglob("checkpoint")
    state_reader = spark.read.format("statestore")
    with defaults(spark, STREAM_SETTINGS):
        sizes = [
            state_reader.load(str(checkpoint), operatorId=op_id).count()
            for op_id in (0, 1)
        ]
    assert sorted(sizes) == [1, 30]


def test_messages_at_and_before_the_epoch_are_counted(spark, tables):
    epoch_offset = -int(MONDAY.timestamp())
    events = [event(n, epoch_offset - n % 2 * DAY) for n in range(800)]
    tables.add(session_events=events + events[:100], geo_countries=COUNTRIES)
    daily_counts = index_by_key(
        rows(dp_daily_release_stream(spark, tables.path).drop("continent"))
    )
    assert {day.isoformat(): count for day, count in daily_counts.items()} == {
        "1969-12-31": pytest.approx(400, abs=12),
        "1970-01-01": pytest.approx(400, abs=12),
    }
    assert_running_totals(
        index_by_key(rows(dp_running_total_stream(spark, tables.path)), 2), tables
    )


def assert_running_totals(totals, tables):
    continents = {row["continent"] for row in tables.records("geo_countries")}
    hours = [MONDAY + timedelta(hours=hour) for hour in range(1, 1_345)]
    assert set(totals) == {
        (hour, continent) for hour in hours for continent in continents
    }
    arrivals = tables.rows(
        "SELECT DISTINCT enqueued_at, geo.continent, message_id FROM session_events"
    )
    for continent in continents:
        pending = sorted(
            (ts for ts, region, _ in arrivals if region == continent), reverse=True
        )
        total_count = len(pending)
        for hour in hours:
            while pending and pending[-1] < hour:
                pending.pop()
            assert totals[hour, continent] == pytest.approx(
                total_count - len(pending), abs=40
            )


def test_running_totals_cover_every_hour_in_public_range(spark, any_tables):
    totals = index_by_key(rows(dp_running_total_stream(spark, any_tables.path)), 2)
    assert_running_totals(totals, any_tables)


def test_running_totals_are_appended_hourly_and_never_revised(spark, tables, output):
    def release(ended=False):
        return index_by_key(
            rows(dp_running_total_stream(spark, tables.path, str(output), ended)), 2
        )

    tables.add(geo_countries=COUNTRIES)
    previous_totals = {}
    for batch_index, hour in enumerate([-3, 5, 30, 168, 200]):
        batch = [event(1_000 * batch_index + n, hour * 3_600 + n) for n in range(300)]
        tables.add(session_events=batch + batch)
        totals = release()
        assert len(totals) == 4 * max(hour, 0)
        assert previous_totals.items() <= totals.items()
        previous_totals = totals
        if batch_index == 2:
            delete_last_commit(output)
    final_totals = release(ended=True)
    assert previous_totals.items() <= final_totals.items()
    assert_running_totals(final_totals, tables)
