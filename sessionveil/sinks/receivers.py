"""The transactional message receiver protocol and a file-based implementation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sessionveil.storage import Location
from sessionveil.workers import resolve_file_system

RECEIVER_MESSAGE_SCHEMA = "message_id bigint, payload string"


class Receiver(Protocol):
    """A destination such as a broker, table or service. It is pickled, so it should connect lazily.

    ``send`` runs on the executors; ``commit`` and ``abort`` run where the stream was started. Sent
    messages must be retained and hidden from readers until their batch is committed or aborted.
    """

    def send(
        self, batch_id: str, transaction_id: str, messages: pa.RecordBatch
    ) -> Sequence[str | None]:
        """Stage ``RECEIVER_MESSAGE_SCHEMA`` records in a transaction whose ID is never reused.

        Returns a permanent rejection reason for each message, or None if it was accepted. Raises
        ``OSError`` for retryable failures.
        """

    def commit(self, batch_id: str, transaction_ids: Sequence[str]) -> None:
        """Atomically make exactly these transactions of a batch visible. Must be idempotent."""

    def abort(self, batch_id: str) -> None:
        """Abort a batch's pending transactions. The batch will be resent in new transactions."""


class FolderReceiver:
    """A file-based receiver that, like a broker, rejects messages larger than ``max_bytes``.

    No server is required. Each transaction is a Parquet file in a hidden folder, and each commit
    is a manifest listing a batch's files.
    """

    def __init__(self, folder: Location, max_bytes: int = 4_096):
        self._uri = folder.qualified()
        self._max_bytes = max_bytes

    def send(
        self, batch_id: str, transaction_id: str, messages: pa.RecordBatch
    ) -> Sequence[str | None]:
        fs, root = resolve_file_system(self._uri)
        within_limit = pc.less_equal(
            pc.binary_length(messages["payload"]), self._max_bytes
        )
        fs.create_dir(f"{root}/_sent/{batch_id}")
        accepted = pa.table(messages.filter(within_limit))
        pq.write_table(
            accepted, f"{root}/_sent/{batch_id}/{transaction_id}.parquet", filesystem=fs
        )
        rejection_reason = f"larger than {self._max_bytes} bytes"
        return [
            None if is_accepted else rejection_reason
            for is_accepted in within_limit.to_pylist()
        ]

    def commit(self, batch_id: str, transaction_ids: Sequence[str]) -> None:
        fs, root = resolve_file_system(self._uri)
        fs.create_dir(root)
        manifest = [
            f"_sent/{batch_id}/{transaction_id}.parquet"
            for transaction_id in transaction_ids
        ]
        with fs.open_output_stream(
            f"{root}/.pending-{batch_id}", compression=None
        ) as file:
            file.write(json.dumps(manifest).encode())
        fs.move(f"{root}/.pending-{batch_id}", f"{root}/commit-{batch_id}.json")

    def abort(self, batch_id: str) -> None:
        """No-op: readers ignore files that are not listed in a commit manifest."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages from all committed batches."""
        folder = Location(spark, self._uri)
        manifests = (
            json.loads((folder / name).read_text()) for name in folder.names("commit-")
        )
        paths = (f"{folder}/{file}" for manifest in manifests for file in manifest)
        return spark.read.schema(RECEIVER_MESSAGE_SCHEMA).parquet(*paths)
