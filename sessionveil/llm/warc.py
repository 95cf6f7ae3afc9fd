"""Read and write WARC 1.1 archives in chunks, so that no record has to fit in memory.

Executors stream the archives directly, through the file systems that Arrow supports (local and
mounted folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    sequence,
    sha1,
    sha2,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from sessionveil.llm.batches import map_batches
from sessionveil.llm.frames import attach, encode_utf8
from sessionveil.storage import Location, checkpoint, create_empty_df
from sessionveil.workers import resolve_file_system

CHUNK_BYTES = 64 * 2**10
# Maximum number of duplicated payloads to broadcast. Each entry is a hash and an id (40 bytes).
MAX_BROADCAST_PAYLOADS = 500_000
_BATCH_BYTES = 4 * 2**20
# Approximate shuffle size of a page, excluding its payload.
_ROW_BYTES = 256
_VERSION_LINE_BYTES = 256

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"
_RECORD_ID_PATTERN = r"^<urn:page:(-?\d+):"

_CHUNKS_SCHEMA = """
    path string, record_id string, record_type string, target_uri string, refers_to string,
    declared_digest string, declared_bytes bigint, chunk_number bigint, chunk_offset bigint,
    data binary, running_digest string, is_last boolean
"""
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
}
_CHUNKS_ARROW_SCHEMA = pa.schema(
    (name, _ARROW_TYPES[dtype])
    for name, dtype in map(str.split, _CHUNKS_SCHEMA.split(","))
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    a response record, and its duplicates become revisit records with only the HTTP headers. Payloads
    are sent to the writers in chunks. Each record is a separate gzip member. Each task's file is
    renamed to its final name only once complete, so task retries are idempotent.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Null ids sort
    lowest, and rows tied for the largest id are all responses. Other columns are ignored. Empty input
    produces a folder that is marked complete but has no archives.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    payload = encode_utf8("html")
    records = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        unhex(sha2(payload, 256)).alias("content"),
        unhex(sha1(payload)).alias("digest"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    size = col("size")
    is_revisit = col("original").isNotNull()

    def slice_payload(offset: Column) -> Column:
        return substr("payload", offset + 1, lit(chunk_bytes))

    offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(chunk_bytes))
    parts = when(is_revisit, array(lit(b""))).otherwise(
        transform(offsets, slice_payload)
    )
    header_cols = ["page_id", "url", "original", "size", "digest"]
    deduplicated = _with_originals(records, min_revisit_bytes)
    chunks = deduplicated.select(*header_cols, parts.alias("parts")).select(
        *header_cols, posexplode("parts")
    )

    timestamp = (date or datetime.now(timezone.utc)).astimezone(timezone.utc)
    write_partition = partial(
        _write_file, folder=target.qualified(), date=f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    )
    map_batches(chunks, write_partition, "records bigint").write.format("noop").mode(
        "append"
    ).save()
    target.mark_complete()


def _with_originals(records: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the page id a revisit refers to (else null), and clear revisit payloads.

    Duplicates are detected by hash alone. If there are few enough to broadcast, no payload is
    shuffled. Otherwise only the heavy hitters are broadcast, and their duplicate payloads are cleared
    map-side. A shuffle join then handles the remaining duplicates, none of which is a hot key.
    """
    saved_bytes = (count("*") - 1) * (F.max("size").cast("bigint") + _ROW_BYTES)
    duplicates = checkpoint(
        records.filter(col("size") >= min_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("last"), saved_bytes.alias("spared"))
        .filter("spared > 0 AND last IS NOT NULL")
    )
    n_duplicates, total_saved_bytes = duplicates.agg(
        count("*"), F.sum("spared")
    ).first()
    can_broadcast_all = n_duplicates <= MAX_BROADCAST_PAYLOADS
    is_heavy = col("spared") > (
        0 if can_broadcast_all else total_saved_bytes // MAX_BROADCAST_PAYLOADS
    )

    def mark_revisits(df: DataFrame) -> DataFrame:
        original_id = nullif("last", "page_id")
        payload = when(original_id.isNull(), col("payload"))
        return df.withColumns({"original": original_id, "payload": payload})

    heavy_hitters = broadcast(duplicates.filter(is_heavy).drop("spared"))
    marked = mark_revisits(records.join(heavy_hitters, "content", "left"))
    if can_broadcast_all:
        return marked
    # Give already matched records synthetic join keys to avoid skew. These keys are too short to
    # collide with a content hash.
    synthetic_key = xxhash64("page_id", "url").cast("string").cast("binary")
    join_key = when(col("last").isNull(), col("content")).otherwise(synthetic_key)
    remaining_duplicates = duplicates.filter(~is_heavy).selectExpr(
        "content", "last AS light_last"
    )
    joined = attach(
        marked.withColumn("content", join_key),
        remaining_duplicates,
        ["content"],
        "left",
    )
    return mark_revisits(joined.withColumn("last", coalesce("last", "light_last")))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> list[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return []
    fs, path = resolve_file_system(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.pending-{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        compressor = None
        for batch in chain([first_batch], batches):
            for page_id, url, original_id, size, digest, chunk_number, data in _rows(
                batch
            ):
                if chunk_number == 0:
                    _end_record(file, compressor)
                    compressor, n_records = zlib.compressobj(1, wbits=31), n_records + 1
                    file.write(
                        compressor.compress(
                            _build_headers(
                                page_id, url, original_id, size, digest, date
                            )
                        )
                    )
                file.write(compressor.compress(data))
        _end_record(file, compressor)
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz")
    return [pa.record_batch({"records": [n_records]})]


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, len(batch), 256):
        yield from zip(
            *(column.to_pylist() for column in batch[start : start + 256].columns)
        )


def _end_record(file: pa.NativeFile, compressor) -> None:
    if compressor:
        file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _build_headers(
    page_id: int | None,
    url: str,
    original_id: int | None,
    size: int,
    digest: bytes,
    date: str,
) -> bytes:
    """Build the WARC and HTTP headers that precede the payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    http_header += "\r\n\r\n"
    digest_b32 = base64.b32encode(digest).decode()
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest_b32}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{digest_b32}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (size if original_id is None else 0),
    }
    if original_id is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<urn:page:{original_id}:{digest_b32}>"
    warc_header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{warc_header}\r\n{http_header}".encode()


def read_chunks(
    spark: SparkSession, folder: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the payloads of all ``.warc`` and ``.warc.gz`` files under a folder, one row per chunk.

    Rows are keyed by ``record_id`` and a zero-based ``chunk_number``. Each has the chunk's ``data``,
    ``chunk_offset``, ``running_digest`` (the base32 SHA-1 of the payload through this chunk) and
    ``is_last``, plus the record's ``path``, ``record_type``, ``target_uri``, ``refers_to``,
    ``declared_digest`` and ``declared_bytes`` (the HTTP content length). The payload is the raw body
    for HTTP records and the content block otherwise. An empty payload yields a single empty chunk.

    Files are distributed across tasks. Each task buffers one record's headers, of any length, and a
    few megabytes of payload. A truncated or non-WARC file fails the job with an error naming the
    file. Returns an empty DataFrame if there are no files.
    """
    if not Location(spark, folder).names():
        return create_empty_df(spark, _CHUNKS_SCHEMA)
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    read_partition = partial(_read_files, chunk_bytes=chunk_bytes)
    return map_batches(
        files.select("_metadata.file_path"), read_partition, _CHUNKS_SCHEMA
    )


def _read_files(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (unquote(path) for batch in batches for path in batch[0].to_pylist()):
        fs, path = resolve_file_system(uri)
        with fs.open_input_stream(path, compression=None) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if uri.endswith(".gz")
                else io.BufferedReader(file)
            )
            try:
                for size, row in _iter_chunks(stream, chunk_bytes):
                    rows.append((uri, *row))
                    buffered_bytes += size
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(
                            list(map(list, zip(*rows))), schema=_CHUNKS_ARROW_SCHEMA
                        )
                        rows, buffered_bytes = [], 0
            except (EOFError, ValueError, zlib.error, gzip.BadGzipFile) as error:
                raise ValueError(f"{uri} is not a whole WARC file: {error}") from error
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_CHUNKS_ARROW_SCHEMA)


def _iter_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple[int, tuple]]:
    while line := stream.readline(_VERSION_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("expected the start of a record")
        warc_header, warc_header_bytes = _read_header_fields(stream, sys.maxsize)
        payload_bytes = int(warc_header.get("content-length", ""))
        http_header = {}
        if warc_header.get("content-type", "").startswith("application/http"):
            http_header, http_header_bytes = _read_header_fields(stream, payload_bytes)
            payload_bytes -= http_header_bytes
        declared_bytes = http_header.get("content-length", "")
        metadata = (
            warc_header.get("warc-record-id"),
            warc_header.get("warc-type"),
            warc_header.get("warc-target-uri"),
            warc_header.get("warc-refers-to"),
            warc_header.get("warc-payload-digest"),
            (
                int(declared_bytes)
                if declared_bytes.isdecimal() and len(declared_bytes) < 19
                else None
            ),
        )
        digest = hashlib.sha1()
        for chunk_number, offset in enumerate(
            range(0, max(payload_bytes, 1), chunk_bytes)
        ):
            read_size = min(chunk_bytes, payload_bytes - offset)
            data = stream.read(read_size)
            if len(data) != read_size:
                raise EOFError("a record is cut off")
            digest.update(data)
            digest_b32 = base64.b32encode(digest.digest()).decode()
            is_last = offset + read_size == payload_bytes
            yield warc_header_bytes + read_size, (
                *metadata,
                chunk_number,
                offset,
                data,
                digest_b32,
                is_last,
            )


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read headers up to a blank line. Return the fields by lowercase name and the byte count."""
    fields, bytes_read = {}, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read


def page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record written by ``write_archives``, using each record's last chunk.

    For responses, ``payload_bytes`` and ``payload_digest`` are computed from the bytes read, and
    ``intact`` indicates whether they match the headers. Revisits use the declared values.
    """

    def parse_page_id(col_name: str) -> Column:
        return regexp_extract(col_name, _RECORD_ID_PATTERN, 1).try_cast("bigint")

    is_revisit = col("record_type") == "revisit"
    declared_digest = substring_index("declared_digest", ":", -1)
    bytes_read = col("chunk_offset") + length("data")
    matches_header = (col("running_digest") == declared_digest) & (
        bytes_read == col("declared_bytes")
    )
    return chunks.filter("is_last").select(
        parse_page_id("record_id").alias("page_id"),
        when(is_revisit, col("declared_bytes"))
        .otherwise(bytes_read)
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("running_digest"))
        .alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
        col("target_uri").alias("url"),
        (col("chunk_number") + 1).alias("n_chunks"),
        (is_revisit | matches_header).alias("intact"),
    )
