"""Send messages to a receiver exactly once, logging every attempt and quarantining rejections."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, octet_length, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from sessionveil.schemas import TABLE_SCHEMAS
from sessionveil.sinks.messages import to_messages
from sessionveil.sinks.receivers import (
    RECEIVER_MESSAGE_SCHEMA,
    FolderReceiver,
    Receiver,
)
from sessionveil.sources.tables import stream_table
from sessionveil.storage import Location, resolve_output_folder
from sessionveil.streaming.seen import SeenIds
from sessionveil.workers import ship_package

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = f"{RECEIVER_MESSAGE_SCHEMA}, reason string"
_OUTCOME_SCHEMA = """
    message_id bigint, payload string, reason string, transaction string, sent_micros bigint,
    latency_ms double, error string, gave_up boolean
"""


class SendError(RuntimeError):
    """Retries were exhausted. No part of the batch is visible, and a restart resends it."""


@dataclass(frozen=True)
class SendPolicy:
    """Request size, attempt limit and exponential backoff settings."""

    request_messages: int = 5_000
    tries: int = 4
    first_pause_seconds: float = 0.2

    def __post_init__(self) -> None:
        if min(self.request_messages, self.tries) < 1:
            raise ValueError("a request needs a message and a try")


class Sender:
    """Send each ``message_id`` in a stream exactly once using a two-phase commit.

    First, tasks send each request in its own transaction and write the results to an outcomes
    table. The batch is then committed with only the successful transactions in that table. Output
    from failed requests and lost or duplicate tasks is therefore never visible. On restart, the
    table determines whether to retry the commit or resend the batch.

    Under ``location``, ``send_log.parquet`` has one row per message and attempt, and ``quarantine``
    holds rejected messages. Attempts made by lost tasks are not logged.
    """

    def __init__(
        self,
        receiver: Receiver,
        location: Location,
        producer: str = "feed",
        policy: SendPolicy = SendPolicy(),
    ):
        self._receiver = receiver
        self._location = location
        self._producer = producer
        self._policy = policy

    def start(self, sessions: DataFrame, every: str | None = None) -> StreamingQuery:
        """Send summarised sessions that have a ``message_id`` as JSON messages."""
        return SeenIds(self._location).start(sessions, self._send, every)

    def send_log(self) -> DataFrame:
        return (self._location / "send_log.parquet").read(TABLE_SCHEMAS["send_log"])

    def refused(self) -> DataFrame:
        return (self._location / "quarantine").read(QUARANTINE_SCHEMA)

    def total_sent(self) -> int:
        return self.send_log().filter("ok").count()

    def _send(self, sessions: DataFrame, batch_id: int) -> None:
        batch_key = f"{self._producer}-{batch_id:010d}"
        attempts_dir = self._location / "attempts" / batch_key
        prior_attempts = attempts_dir.names("0")
        if (
            prior_attempts
            and self._settle(batch_key, attempts_dir / prior_attempts[-1]) is None
        ):
            return
        receiver, policy = self._receiver, self._policy

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for messages in batches:
                for offset in range(0, len(messages), policy.request_messages):
                    request = messages.slice(offset, policy.request_messages)
                    yield from _send_with_retries(receiver, batch_key, request, policy)

        ship_package(self._location.spark)
        messages = to_messages(sessions, ["message_id"]).toDF("message_id", "payload")
        outcomes = messages.mapInArrow(send_partition, _OUTCOME_SCHEMA)
        attempt_id = f"{len(prior_attempts):06d}"
        attempts_dir.publish_once(
            attempt_id, lambda folder: (folder / "outcomes").save(outcomes)
        )
        if error := self._settle(batch_key, attempts_dir / attempt_id):
            raise SendError(f"batch {batch_key} was aborted: {error}")

    def _settle(self, batch_key: str, attempt_dir: Location) -> str | None:
        """Idempotently commit or abort an attempt and log it. Return the error if it failed."""
        outcomes = (attempt_dir / "outcomes").read(_OUTCOME_SCHEMA)
        # Collects one row per request, so the result is bounded by the batch size.
        requests = (
            outcomes.select("transaction", "error", "gave_up").distinct().collect()
        )
        error = next((request.error for request in requests if request.gave_up), None)
        if error:
            self._receiver.abort(batch_key)
        else:
            successful_txns = sorted(
                request.transaction for request in requests if not request.error
            )
            self._receiver.commit(batch_key, successful_txns)
            rejected_df = outcomes.filter("reason IS NOT NULL").select(
                "message_id", "payload", "reason"
            )
            _append_idempotently(
                rejected_df, attempt_dir / "refused", self._location / "quarantine"
            )
        send_log_df = outcomes.select(
            "message_id",
            lit(self._producer).alias("producer"),
            timestamp_micros("sent_micros").alias("sent_at"),
            "latency_ms",
            (expr("error IS NULL AND reason IS NULL") & lit(not error)).alias("ok"),
        )
        _append_idempotently(
            send_log_df, attempt_dir / "tries", self._location / "send_log.parquet"
        )
        return error


def _send_with_retries(
    receiver: Receiver, batch_key: str, request: pa.RecordBatch, policy: SendPolicy
) -> Iterator[pa.RecordBatch]:
    """Send a request and yield per-message outcomes per attempt, keeping only rejected payloads."""
    for attempt in range(policy.tries):
        txn_id = uuid.uuid4().hex
        sent_at_ns = time.time_ns()
        timer_start = time.perf_counter()
        try:
            reasons, error = receiver.send(batch_key, txn_id, request), None
        except OSError as exc:
            reasons, error = [None] * len(request), repr(exc)
        latency_ms = None if error else (time.perf_counter() - timer_start) * 1_000
        retries_exhausted = bool(error) and attempt == policy.tries - 1
        request_fields = {
            "transaction": pa.scalar(txn_id),
            "sent_micros": pa.scalar(sent_at_ns // 1_000),
            "latency_ms": pa.scalar(latency_ms, pa.float64()),
            "error": pa.scalar(error, pa.string()),
            "gave_up": pa.scalar(retries_exhausted),
        }
        rejected_indices = [
            None if reason is None else i for i, reason in enumerate(reasons)
        ]
        yield pa.record_batch(
            {
                "message_id": request["message_id"],
                "payload": request["payload"].take(
                    pa.array(rejected_indices, pa.int32())
                ),
                "reason": pa.array(reasons, pa.string()),
                **{
                    name: pa.repeat(value, len(request))
                    for name, value in request_fields.items()
                },
            }
        )
        if retries_exhausted or not error:
            return
        time.sleep(policy.first_pause_seconds * 2**attempt)


def _append_idempotently(df: DataFrame, staging: Location, table: Location) -> None:
    """Append rows to an unpartitioned table. A retry moves only the files left in ``staging``."""
    if not staging.is_complete():
        staging.save(df)
    for name in staging.names("part-"):
        (staging / name).move_to(table / name)


def broker_send_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Send each message once to a receiver with a 4,096-byte limit and return its delivery status.

    The status is ``sent`` (read back from the receiver) or ``refused`` (read from quarantine).
    ``sender/`` is a data folder whose ``send_log`` the delivery streams can read. For a custom
    receiver, use ``Sender`` directly.
    """
    output = resolve_output_folder(spark, output_dir, "sending")
    receiver = FolderReceiver(output / "receiver", max_bytes=4_096)
    sender = Sender(receiver, output / "sender")
    sender.start(
        stream_table(spark, data_dir, "session_events", any_order=True)
    ).awaitTermination()
    log.info("%d messages were sent in all", sender.total_sent())
    sent_df = receiver.read(spark).withColumn("status", lit("sent"))
    rejected_df = sender.refused().drop("reason").withColumn("status", lit("refused"))
    payload_bytes = octet_length("payload").cast("bigint").alias("payload_bytes")
    return sent_df.union(rejected_df).select(
        "message_id", "status", payload_bytes, "payload"
    )
