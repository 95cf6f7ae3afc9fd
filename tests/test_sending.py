"""Test exactly-once message delivery. All messages are synthetic and all failures simulated."""

import json
import logging
from collections import Counter
from pathlib import Path

import pytest
from pyspark import AccumulatorParam
from pyspark.errors import StreamingQueryException

from sessionveil.sinks.receivers import FolderReceiver
from sessionveil.sinks.versioned import VersionedTable
from sessionveil.sources.tables import stream_table
from sessionveil.storage import Location
from sessionveil.streaming.delivery import delivery_total_stream
from sessionveil.streaming.sending import Sender, SendPolicy, broker_send_stream
from tests.samples import as_message, event
from tests.support import failing, index_by_key, rows
from tests.test_streams import delete_last_commit

FAST_RETRY_POLICY = SendPolicy(request_messages=4, tries=2, first_pause_seconds=0)


def to_compact_json(record):
    return json.dumps(
        as_message(record), separators=(",", ":"), ensure_ascii=False
    ).encode()


def assert_sent(actual, source):
    expected = {
        record["message_id"]: (
            "sent" if size <= 4_096 else "refused",
            size,
            as_message(record),
        )
        for record in source.records("session_events")
        for size in [len(to_compact_json(record))]
    }
    assert (
        index_by_key([(*row[:3], json.loads(row[3])) for row in rows(actual)])
        == expected
    )


def test_every_message_is_sent_or_rejected_exactly_once(spark, any_tables, caplog):
    with caplog.at_level(logging.INFO, "sessionveil"):
        actual = broker_send_stream(spark, any_tables.path)
    assert_sent(actual, any_tables)
    assert (
        f"{actual.filter(actual.status == 'sent').count()} messages were sent"
        in caplog.text
    )


def test_size_limit_is_exact_and_restarts_send_no_duplicates(spark, tables, output):
    def send():
        return broker_send_stream(spark, tables.path, str(output))

    special_chars = 'é\x00\x1f\x7f/"\\\b\f\n\r\t \U0001f600'
    (stored,) = tables.add(session_events=[event(1, visit_id=special_chars)]).records(
        "session_events"
    )
    remaining_bytes = 4_096 - len(to_compact_json(stored))
    large_events = [
        event(n, visit_id=special_chars + "x" * (remaining_bytes + n - 2))
        for n in (2, 3)
    ]
    tables.add(session_events=large_events)
    with failing(FolderReceiver, "commit"):
        send()
    assert FolderReceiver(Location(spark, output / "receiver")).read(spark).isEmpty()
    with failing(Location, "move_to", lambda _, target: "send_log" in target.uri):
        send()
    with failing(VersionedTable, "commit"):
        send()
    tables.add(session_events=[*large_events, event(4)])
    send()
    delete_last_commit(output)
    actual = send()

    assert_sent(actual, tables)
    assert rows(actual.filter("status = 'refused'").select("payload_bytes")) == [
        (4_097,)
    ]
    sender = Sender(None, Location(spark, output / "sender"))
    assert index_by_key(rows(sender.send_log()["message_id", "ok"])) == {
        n: n != 3 for n in (1, 2, 3, 4)
    }
    assert rows(sender.refused().select("reason")) == [("larger than 4096 bytes",)]
    assert rows(delivery_total_stream(spark, str(output / "sender"))) == [(3,)]


def test_custom_receiver_gets_each_message_exactly_once_despite_failures(
    spark, tables, output, tmp_path
):
    class DictAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return {}

        def addInPlace(self, acc, update):
            return acc | update

    class FlakyReceiver:
        """Records every request, but fails to acknowledge the first three containing message 5."""

        def __init__(self, accumulator):
            self.taken = accumulator
            self.visible = []
            self.aborted = []
            self.tally = str(tmp_path / "failures")

        def send(self, batch, transaction, messages):
            ids = messages["message_id"].to_pylist()
            self.taken.add({transaction: ids})
            if 5 in ids:
                with open(self.tally, "a") as attempts_file:
                    attempts_file.write("x")
                if len(Path(self.tally).read_text()) <= 3:
                    raise ConnectionError("made-up timeout")
            return [None] * len(ids)

        def commit(self, batch, transactions):
            self.visible += [
                msg_id for txn in transactions for msg_id in self.taken.value[txn]
            ]

        def abort(self, batch):
            self.aborted.append(batch)

    def send():
        sender.start(
            stream_table(spark, tables.path, "session_events")
        ).awaitTermination()

    receiver = FlakyReceiver(spark.sparkContext.accumulator({}, DictAccumulatorParam()))
    sender = Sender(receiver, Location(spark, output), "edge", FAST_RETRY_POLICY)
    tables.add(session_events=[event(n % 20) for n in range(30)])
    with pytest.raises(StreamingQueryException, match="made-up timeout"):
        send()
    assert (receiver.visible, receiver.aborted, sender.total_sent()) == (
        [],
        ["edge-0000000000"],
        0,
    )
    send()
    assert sorted(receiver.visible) == list(range(20)) and sender.total_sent() == 20
    attempts = Counter(
        rows(sender.send_log().filter("message_id = 5").select("producer", "ok"))
    )
    assert attempts == {("edge", False): 3, ("edge", True): 1}
