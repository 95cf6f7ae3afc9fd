"""Distributed reads and writes of a DataFrame as a single JSON array file.

The file has one record per line, with ``[`` and ``]`` on their own lines. It is valid JSON, and
Spark can split it at line boundaries.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    inline,
    lit,
    rtrim,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from sessionveil.functions import INTERNAL_JSON_OPTIONS
from sessionveil.sources.tables import create_small_table
from sessionveil.storage import Location, scratch_folder
from sessionveil.workers import resolve_file_system, ship_package

# Arrays up to this size are assembled on the driver to avoid an extra Spark job.
DRIVER_BYTES = 2**20

_HEAD, _SEPARATOR, _TAIL = "[\n", ",\n", "\n]\n"
_CHUNK_SCHEMA = "offset bigint, head string, part string, length bigint, tail string"
_COPY_BYTES = 8 * 2**20


def to_json_line(*fields: Column | str) -> Column:
    """Serialise a record as one line of a JSON array. Missing values are written as null."""
    record = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return concat(lit("  "), record, lit(","))


def write_json_array(records: DataFrame, key: str, target: Location) -> None:
    """Create or overwrite a single JSON array file with the records sorted by ``key``."""
    lines_df = records.orderBy(key).select(to_json_line("*"))
    with scratch_folder(records.sparkSession) as parts:
        lines_df.write.text(parts.uri, compression="none")
        assemble_array(parts, target)


def assemble_array(parts: Location, target: Location) -> None:
    """Concatenate part files of ``to_json_line`` output into a JSON array, in file name order.

    Byte offsets are derived from the part sizes. On a local or mounted file system, tasks copy the
    parts in parallel. Other stores only support sequential writes, so a single task streams them.
    """
    sizes = {name: size for name, size in parts.sizes("part-").items() if size}
    if sum(sizes.values()) <= DRIVER_BYTES:
        target.join_files(
            [parts / name for name in sizes], _HEAD, _TAIL, trim=len(_SEPARATOR)
        )
    else:
        target.parent().republish(target.name, partial(_copy_chunks, parts, sizes))


def _is_mounted(location: Location) -> bool:
    return location.qualified().startswith("file:")


def _copy_chunks(parts: Location, sizes: Mapping[str, int], target: Location) -> None:
    """Copy the part files into ``target``. Offsets are fixed, so task retries are idempotent."""
    source_uri = parts.qualified()
    target_uri = target.qualified()
    padding = [""] * (len(sizes) - 1)
    parallel = _is_mounted(target)
    *lengths, last_length = sizes.values()
    chunks_df = create_small_table(
        target.spark,
        _CHUNK_SCHEMA,
        offset=[
            0,
            *(len(_HEAD) + preceding_bytes for preceding_bytes in accumulate(lengths)),
        ],
        head=[_HEAD, *padding],
        part=[f"{source_uri}/{name}" for name in sizes],
        length=[*lengths, last_length - len(_SEPARATOR)],
        tail=[*padding, _TAIL],
    )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _opened(target_uri, parallel) as output_file:
            for batch in batches:
                for chunk in batch.to_pylist():
                    if parallel:
                        output_file.seek(chunk["offset"])
                    output_file.writelines(_iter_chunk_bytes(chunk))
                yield batch

    ship_package(target.spark)
    partitioned_df = chunks_df.repartition(
        len(sizes) if parallel else 1
    ).sortWithinPartitions("offset")
    partitioned_df.mapInArrow(copy_partition, _CHUNK_SCHEMA).write.format("noop").mode(
        "append"
    ).save()


def _opened(uri: str, parallel: bool) -> BinaryIO:
    fs, path = resolve_file_system(uri)
    fs.create_dir(path.rpartition("/")[0])
    if parallel:
        return os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    return fs.open_output_stream(path, compression=None)


def _iter_chunk_bytes(piece: dict) -> Iterator[bytes]:
    yield piece["head"].encode()
    fs, path = resolve_file_system(piece["part"])
    with fs.open_input_file(path) as part_file:
        for start in range(0, piece["length"], _COPY_BYTES):
            yield part_file.read_at(min(_COPY_BYTES, piece["length"] - start), start)
    yield piece["tail"].encode()


def read_json_array(source: Location, schema: StructType | str) -> DataFrame:
    """Read a JSON array file in this module's layout. A malformed record fails the job."""
    lines_df = source.spark.read.text(source.uri, lineSep="\n").filter(
        "value NOT IN ('[', ']', '')"
    )
    record = from_json(rtrim("value", lit(",")), schema, INTERNAL_JSON_OPTIONS)
    return lines_df.select(inline(array(record)))
