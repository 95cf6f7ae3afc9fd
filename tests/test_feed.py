"""Test export ingestion and message publishing. All malformed lines are synthetic."""

import json
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, struct, when

from sessionveil.operators.exports import EmptyExportError
from sessionveil.operators.resampling import (
    EmptyStratumError,
    count_strata,
    draw_by_city,
)
from sessionveil.plans.ingest import exports, feed
from sessionveil.plans.ingest.sessions import resample_by_city
from sessionveil.sources.tables import read_table
from tests import plain_python as plain
from tests.samples import as_export_line, export
from tests.support import assert_same_rows, index_by_key, rows

WITH_CITY = '{"geoNetwork":{"city":"Lyon"}}'


def test_file_check_counts_every_line(spark, any_tables):
    expected = []
    for name, lines in plain.parse_export_files(any_tables).items():
        bad_ids = [line_id for line_id, line in lines.items() if line == "bad"]
        has_city = [
            plain.has_city(line) for line in lines.values() if isinstance(line, dict)
        ]
        status = (
            "bad_line"
            if bad_ids
            else ("empty", "one_stratum", "ok")[len(set(has_city))]
        )
        line_stats = (
            list(lines.values()).count("blank"),
            len(bad_ids),
            min(bad_ids, default=None),
        )
        expected.append(
            (name, *line_stats, has_city.count(True), has_city.count(False), status)
        )
    assert_same_rows(rows(exports.export_file_check(spark, any_tables.path)), expected)


def test_scan_loads_sessions_from_valid_files(spark, filled, output):
    expected = []
    for line_id, session in plain.accepted_sessions(filled).items():
        message = plain.message(session, None)
        ids = [
            message[key]
            for key in ("fullVisitorId", "visitId", "visitStartTime", "date")
        ]
        dimensions = [*message["geoNetwork"].values(), *message["device"].values()]
        counts = message["summary"]["num_hits"], len(plain.products(session))
        expected.append((line_id, *ids, *dimensions, *counts))
    assert_same_rows(
        rows(exports.scan_sessions_jsonl(spark, filled.path, str(output))), expected
    )

    files = plain.parse_export_files(filled)
    corrupt_files = {name for name in files if "bad" in files[name].values()}
    assert (
        set(index_by_key(rows(spark.read.parquet(str(output / "refused")))))
        == corrupt_files
    )


def test_typed_sessions_round_trip_losslessly(spark, awkward, tables, output):
    sessions = awkward.records("raw_sessions")
    tables.add(
        export_lines=export(all=[json.dumps(as_export_line(row)) for row in sessions])
    )
    exports.scan_sessions_jsonl(spark, tables.path, str(output))
    stored_df = (
        spark.read.parquet(str(output / "sessions")).orderBy("line_id").drop("line_id")
    )
    assert rows(stored_df) == [tuple(row.values())[1:] for row in sessions]


def test_export_without_sessions_raises_and_logs_corrupt_file(spark, tables, caplog):
    tables.add(export_lines=export(blank=["", " "], cut_off=["{}", '{"date":']))
    with pytest.raises(EmptyExportError):
        exports.scan_sessions_jsonl(spark, tables.path)
    assert "cut_off" in caplog.text


@pytest.mark.parametrize("line", [WITH_CITY, "{}"])
def test_feed_requires_both_strata(spark, tables, line):
    tables.add(export_lines=export(only=[line, line]))
    with pytest.raises(EmptyStratumError):
        feed.session_feed_run(spark, tables.path)


def test_feed_publishes_one_numbered_message_per_draw(spark, filled, output):
    sessions = plain.accepted_sessions(filled)
    result = index_by_key(rows(feed.session_feed_run(spark, filled.path, str(output))))
    published = sorted(rows(spark.read.parquet(str(output / "messages"))))
    assert [draw_no for draw_no, *_ in published] == list(range(1, len(sessions) + 1))

    visit_counts = Counter()
    for draw_no, line_id, text in published:
        visitor_id = plain.text(plain.at(sessions[line_id], "fullVisitorId"))
        visit_counts[visitor_id] += 1
        expected = plain.message(sessions[line_id], visit_counts[visitor_id])
        assert json.loads(text) == expected
        counts = *expected["summary"].values(), len(expected["purchases"])
        assert result[draw_no] == (
            line_id,
            visitor_id,
            visit_counts[visitor_id],
            *counts,
        )

    num_with_city = sum(
        plain.has_city(sessions[line_id]) for _, line_id, _ in published
    )
    assert num_with_city == pytest.approx(
        0.8 * len(sessions), abs=2.5 * math.sqrt(len(sessions))
    )


def test_messages_from_typed_sessions_match_reference(spark, filled):
    published = index_by_key(rows(feed.publish_session_events(spark, filled.path)))
    sessions = sorted(
        filled.records("raw_sessions"), key=lambda row: row["arrival_seq"]
    )
    assert len(published) == len(sessions)
    visit_counts = Counter()
    for session in sessions:
        visit_counts[session["visitor_id"]] += 1
        expected = plain.message(
            as_export_line(session), visit_counts[session["visitor_id"]]
        )
        assert json.loads(published[session["arrival_seq"]]) == expected


def test_sampling_depends_on_seed_but_not_partitioning(spark, awkward):
    baseline = rows(
        resample_by_city(spark, awkward.path).select("draw_no", "arrival_seq")
    )
    shuffled_df = read_table(spark, awkward.path, "raw_sessions").repartition(7)

    def draw_sample(seed):
        sampled_df = draw_by_city(
            shuffled_df, "arrival_seq", count_strata(shuffled_df), seed=seed
        )
        return index_by_key(rows(sampled_df.select("draw_no", "arrival_seq")))

    assert draw_sample(0) == index_by_key(baseline) != draw_sample(1)


def test_sampling_is_uniform_within_each_stratum(spark):
    city = when(col("id") < 4, "Lyon")
    sessions_df = spark.range(9).select("id", struct(city.alias("city")).alias("geo"))
    sampled_df = draw_by_city(
        sessions_df, "id", count_strata(sessions_df), draws=50_000
    )
    counts = index_by_key(rows(sampled_df.groupBy("id").count()))
    for session_id in range(9):
        expected = 50_000 * (0.8 / 4 if session_id < 4 else 0.2 / 5)
        assert counts[session_id] == pytest.approx(
            expected, abs=5 * math.sqrt(expected)
        )
