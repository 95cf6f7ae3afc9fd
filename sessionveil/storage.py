"""Locations on the cluster's file systems, and the shared folder for intermediate results.

Intermediate results are always written to storage that every executor can access, so they survive
executor loss.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sessionveil.session import defaults

SUCCESS_MARKER = "_SUCCESS"
# Spark's default Parquet timestamp type has no statistics, so time filters could not skip files.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class Location:
    """A file or folder at any URI that Spark can read and write."""

    def __init__(self, spark: SparkSession, uri: str, parent: Location | None = None):
        if not uri:
            raise ValueError("a location is required")
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        if parent:
            self._files = parent._files
        else:
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            self._files = self._path.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}", self)

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def parent(self) -> Location:
        return Location(self.spark, self.qualified().rpartition("/")[0], self)

    def __str__(self) -> str:
        return self.uri

    def qualified(self) -> str:
        """Return the fully qualified URI, in the format Spark uses for file paths."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this folder has the success marker of a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        (self / SUCCESS_MARKER).write_text("")

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries in this folder that start with ``prefix``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def sizes(self, prefix: str = "") -> dict[str, int]:
        """Return the size in bytes of each file that starts with ``prefix``, sorted by name."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        entries = sorted((status.getPath().getName(), status) for status in statuses)
        return {
            name: status.getLen() for name, status in entries if name.startswith(prefix)
        }

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read a small control file as text."""
        with closing(self._files.open(self._path)) as source:
            return bytes(source.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small control file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes, *, replace: bool = True) -> None:
        with closing(self._files.create(self._path, replace)) as target:
            target.write(content)

    def join_files(
        self, parts: Sequence[Location], head: str, tail: str, trim: int
    ) -> None:
        """Concatenate ``parts`` into this file, streaming them between ``head`` and ``tail``.

        The last ``trim`` bytes of the concatenated parts are dropped.
        """
        sizes = [part._files.getFileStatus(part._path).getLen() for part in parts]
        remaining = max(0, sum(sizes) - trim)
        io_utils = getattr(self.spark._jvm, "org.apache.commons.io.IOUtils")
        with closing(self._files.create(self._path, True)) as target:
            target.write(head.encode())
            for part, size in zip(parts, sizes):
                with closing(part._files.open(part._path)) as source:
                    remaining -= io_utils.copyLarge(
                        source, target, 0, min(size, remaining)
                    )
            target.write(tail.encode())

    def read(self, schema: StructType | str, *, recursive: bool = False) -> DataFrame:
        """Read this folder as Parquet, or return an empty DataFrame if it doesn't exist."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self.uri, recursiveFileLookup=recursive
        )

    def save(self, rows: DataFrame, **options: str) -> None:
        """Overwrite this folder with ``rows`` and mark it complete. Accepts writer ``options``."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with defaults(rows.sparkSession, PARQUET_SETTINGS):
            writer.save(
                self.uri, **{"mode": "overwrite", "format": "parquet", **options}
            )

    def write(self, rows: DataFrame) -> DataFrame:
        """Overwrite this folder with ``rows`` as Parquet, and return the written table."""
        self.save(rows)
        return self.spark.read.schema(rows.schema).parquet(self.uri)

    def replace_partitions(self, rows: DataFrame, partition_column: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Small partitions are written as one file each, and large ones are split across tasks.
        """
        rebalanced_df = rows.hint("rebalance", partition_column)
        self.save(
            rebalanced_df,
            partitionBy=partition_column,
            partitionOverwriteMode="dynamic",
        )

    def write_partitions(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Like ``replace_partitions``, but return the whole table."""
        self.replace_partitions(rows, partition_column)
        return self.read(rows.schema).select(*rows.columns)

    def publish_once(self, name: str, write_fn: Callable[[Location], object]) -> bool:
        """Atomically create the child folder ``name`` unless it exists. Return True if created.

        ``write_fn`` writes to a hidden staging folder that is then renamed, so a failed job
        publishes nothing and retries are idempotent.
        """
        target = self / name
        if target.exists():
            return False
        staging = self / f".pending-{name}"
        write_fn(staging)
        staging.move_to(target)
        return True

    def republish(self, name: str, write_fn: Callable[[Location], object]) -> None:
        """Create or replace the child file or folder ``name`` after ``write_fn`` has staged it.

        Any previous version is kept as a hidden sibling named ``.replaced-<name>-...``.
        """
        target = self / name
        with scratch_folder(self.spark, inside=self) as staging:
            write_fn(staging)
            if target.exists():
                target.move_to(self / f".replaced-{name}-{uuid.uuid4().hex}")
            staging.move_to(target)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to the session's working folder.
    Spark deletes that folder when the session ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"file://{SparkFiles.getRootDirectory()}/shared"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputing a reused result."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def resolve_output_folder(
    spark: SparkSession, uri: str | None, prefix: str
) -> Location:
    """Return the location at ``uri``, defaulting to a unique path under the shared folder."""
    return Location(
        spark, uri or f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(
    spark: SparkSession,
    inside: Location | None = None,
    in_use: Callable[[], bool] = lambda: False,
) -> Iterator[Location]:
    """Yield a temporary folder that is deleted on exit, unless ``in_use`` returns True.

    It is placed in the shared folder or, as a hidden folder, ``inside`` the destination of its
    contents. Parent folders created for it are also deleted if they end up empty.
    """
    name = f"scratch-{uuid.uuid4().hex}"
    folder = (
        inside / f".{name}"
        if inside
        else Location(spark, get_shared_folder(spark)) / name
    )
    fs = folder._files
    new_parents = []
    parent = folder._path.getParent()
    while inside and not fs.exists(parent):
        new_parents.append(parent)
        parent = parent.getParent()
    try:
        yield folder
    finally:
        if not in_use():
            fs.delete(folder._path, True)
        for parent in new_parents:
            if fs.exists(parent) and not fs.listStatus(parent):
                fs.delete(parent, False)
