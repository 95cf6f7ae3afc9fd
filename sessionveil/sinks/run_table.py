"""A Parquet table partitioned by run, with atomic overwrites of each run.

The source of truth for a run is its latest manifest, a small file that points to its data folder.
Creating that file is the commit, so nothing relies on folder renames, which are not atomic on
object stores. A folder is only written while no manifest references it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sessionveil.runs import run_folder_name, list_run_ids
from sessionveil.storage import Location, scratch_folder

LIVE = "live"
# The data is also stored elsewhere, so storage retention policies may delete the run's folder.
EXPIRED = "expired"
# The run contains rows that must be deleted. It is unreadable and its folder is pending deletion.
WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class Manifest:
    folder: str
    state: str = LIVE
    details: Mapping = field(default_factory=dict)


class RunTable:
    """Stores runs in ``<name>/run_id=<id>/`` and their manifests in ``_manifests/<name>/``.

    Between writes, each run is in its own partition folder, so plain Parquet readers can also read
    the table. If ``adopts`` is set, a complete folder without a manifest, such as the output of a
    plain Parquet writer, is also treated as a run. Concurrent writers are not supported.
    """

    def __init__(self, root: Location, name: str, *, adopts: bool = False):
        self._runs = root / name
        self._manifests = root / "_manifests" / name
        self._adopts = adopts

    def manifest(self, run_id: str) -> Manifest | None:
        """Return the latest valid manifest for a run, ignoring any truncated by a crash."""
        run_folder = run_folder_name(run_id)
        for name in reversed((self._manifests / run_folder).names("v")):
            try:
                return Manifest(
                    **json.loads((self._manifests / run_folder / name).read_text())
                )
            except json.JSONDecodeError:
                continue
        return (
            Manifest(run_folder)
            if self._adopts and (self._runs / run_folder).is_complete()
            else None
        )

    def manifests(self, state: str = LIVE) -> dict[str, Manifest]:
        """Return the manifests of the runs in ``state``, keyed by run ID, oldest first."""
        run_manifests = (
            (run_id, self.manifest(run_id)) for run_id in self.all_run_ids()
        )
        return {run_id: m for run_id, m in run_manifests if m and m.state == state}

    def all_run_ids(self) -> list[str]:
        """Return the IDs of all runs ever started, oldest first."""
        return sorted({*list_run_ids(self._runs), *list_run_ids(self._manifests)})

    def newest(self) -> str | None:
        """Return the ID of the latest live run, if any."""
        run_manifests = (
            (run_id, self.manifest(run_id)) for run_id in reversed(self.all_run_ids())
        )
        return next(
            (run_id for run_id, m in run_manifests if m and m.state == LIVE), None
        )

    def folder(self, manifest: Manifest) -> Location:
        return self._runs / manifest.folder

    def read(self, run_id: str, schema: str) -> DataFrame:
        """Read a live run. Raises ``LookupError`` if the run is missing or not live."""
        manifest = self.manifest(run_id)
        if not manifest or manifest.state != LIVE:
            state = manifest.state if manifest else "missing"
            raise LookupError(f"run {run_id} of {self._runs} is {state}")
        return self._runs.spark.read.schema(schema).parquet(self.folder(manifest).uri)

    def read_all(
        self, schema: str, runs: Mapping[str, Manifest] | None = None
    ) -> DataFrame:
        """Read ``runs`` (default: all live runs) with a ``run_id`` column for partition pruning."""
        spark = self._runs.spark
        partition_paths = []
        staged_dfs = []
        for run_id, manifest in (self.manifests() if runs is None else runs).items():
            folder = self.folder(manifest)
            if manifest.folder == run_folder_name(run_id):
                partition_paths.append(folder.uri)
            else:
                staged_dfs.append(folder.read(schema).withColumn("run_id", lit(run_id)))
        base_reader = spark.read.schema(f"{schema}, run_id string")
        reader = (
            base_reader.option("basePath", self._runs.uri)
            if partition_paths
            else base_reader
        )
        return reduce(DataFrame.union, staged_dfs, reader.parquet(*partition_paths))

    def write(
        self,
        run_id: str,
        write_fn: Callable[[Location], object],
        details: Mapping | None = None,
    ) -> None:
        """Create or overwrite a run with the data ``write_fn`` writes to the folder passed to it.

        When overwriting a live run, the new rows are served from a hidden staging folder while the
        run's folder is rewritten. If any step fails, readers see the complete old or new run.
        """
        final_manifest = Manifest(run_folder_name(run_id), LIVE, details or {})
        run_folder = self.folder(final_manifest)
        current = self.manifest(run_id)
        if not current or (current.folder, current.state) != (
            final_manifest.folder,
            LIVE,
        ):
            write_fn(run_folder)
            self._commit(run_id, final_manifest)
            return

        def is_staging_in_use() -> bool:
            return self.manifest(run_id).folder != final_manifest.folder

        with scratch_folder(
            run_folder.spark, self._runs, in_use=is_staging_in_use
        ) as staging:
            write_fn(staging)
            self._commit(run_id, replace(final_manifest, folder=staging.name))
            run_folder.save(run_folder.spark.read.parquet(f"{staging}/*"))
            self._commit(run_id, final_manifest)

    def expire(self, run_id: str) -> None:
        """Mark a run as expired. Its files remain until a retention policy deletes them."""
        self._commit(run_id, replace(self.manifest(run_id), state=EXPIRED))

    def withdraw_others(self, run_id: str) -> None:
        """Withdraw all other runs, including expired and incomplete ones. No files are deleted."""
        for other_run_id in self.all_run_ids():
            withdrawn = Manifest(run_folder_name(other_run_id), WITHDRAWN)
            if other_run_id != run_id and self.manifest(other_run_id) != withdrawn:
                self._commit(other_run_id, withdrawn)

    def removable(self) -> list[Location]:
        """List the folders no live run needs, which the table owner can delete between writes.

        These belong to expired, withdrawn or incomplete runs, or to interrupted overwrites.
        """
        live_runs = self.manifests()
        in_use = {
            *map(run_folder_name, live_runs),
            *(m.folder for m in live_runs.values()),
        }
        existing = [
            *map(run_folder_name, list_run_ids(self._runs)),
            *self._runs.names(".scratch-"),
        ]
        return [self._runs / name for name in existing if name not in in_use]

    def _commit(self, run_id: str, manifest: Manifest) -> None:
        folder = self._manifests / run_folder_name(run_id)
        target = folder / f"v{len(folder.names('v')):06d}.json"
        target.write_bytes(json.dumps(asdict(manifest)).encode(), replace=False)
