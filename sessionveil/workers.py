"""Utilities for Python workers: package distribution, file system access and Arrow batches."""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Sequence
from functools import cache
from pathlib import Path
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from sessionveil.storage import Location, get_shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parent
_ARROW_SCHEMES = ("file", "hdfs", "s3", "gs", "abfs", "abfss")
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
}


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so it does not need to be installed there."""
    if not _PACKAGE_DIR.is_dir():
        return
    archive_name, content = _build_package_archive()
    sc = spark.sparkContext
    if any(file.endswith(archive_name) for file in sc.listFiles):
        return
    target = (
        Location(spark, get_shared_folder(spark))
        / f"code-{sc.applicationId}"
        / archive_name
    )
    target.write_bytes(content)
    sc.addPyFile(target.qualified())


@cache
def _build_package_archive() -> tuple[str, bytes]:
    """Zip the package sources and return a content-hashed file name and the archive bytes."""
    buffer, digest = io.BytesIO(), hashlib.sha256()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(_PACKAGE_DIR.rglob("*.py")):
            source = file.read_bytes()
            digest.update(source)
            archive.writestr(str(file.relative_to(_PACKAGE_DIR.parent)), source)
    return f"{_PACKAGE_DIR.name}-{digest.hexdigest()[:16]}.zip", buffer.getvalue()


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI.

    Arrow supports local and mounted folders, HDFS, S3, GCS and Azure storage.
    """
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def has_arrow_file_system(location: Location) -> bool:
    """Return whether Arrow supports the location's URI scheme. Availability is not checked."""
    return urlsplit(location.qualified()).scheme in _ARROW_SCHEMES


def to_record_batch(rows: Sequence[tuple], schema: str) -> pa.RecordBatch:
    """Convert tuples to an Arrow batch with a flat schema, e.g. ``"name string, size bigint"``."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.RecordBatch.from_struct_array(
        pa.array(map(tuple, rows), pa.struct(fields))
    )
