"""Keep Silver and Gold consistent with a Bronze store whose files can be overwritten."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    current_timestamp,
    inline,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from sessionveil.functions.clock import utc_day
from sessionveil.functions.strict_json import UNREADABLE
from sessionveil.functions.values import clip, sum_or_zero
from sessionveil.operators.ordered import latest_per_key
from sessionveil.operators.silver import flatten_documents, is_complete
from sessionveil.privacy.analyses import ANALYSES, Analysis
from sessionveil.reporting import log_names
from sessionveil.runs import get_or_create_batch_run_id, run_folder_name, list_run_ids
from sessionveil.schemas import SILVER_SCHEMA, SILVER_COLUMNS
from sessionveil.sinks.silver import SKIPPED
from sessionveil.sinks.versioned import VersionedTable
from sessionveil.sources.tables import stream_table
from sessionveil.storage import (
    Location,
    create_empty_df,
    resolve_output_folder,
    scratch_folder,
)
from sessionveil.streaming.refresh import Refresh
from sessionveil.streaming.runner import skip_batch

log = logging.getLogger(__name__)

CURRENT = "current"
_FILE_STATE_SCHEMA = (
    "file_path string, batch_id bigint, write_id bigint, writes bigint, status string,"
    f" {SILVER_SCHEMA}, shard string"
)
# Sums use decimals so that retracting a very large value leaves no rounding error.
_EXACT_SUM_TYPE = "decimal(38, 0)"
_MEASURE_TYPES = {
    "members": "bigint",
    "rows": "bigint",
    "total": _EXACT_SUM_TYPE,
    "unclipped_total": _EXACT_SUM_TYPE,
}


def get_latest_file_states(writes_df: DataFrame) -> DataFrame:
    """Return each file's write count and ``shard``, with its latest ``status`` and Silver row.

    The latest write is chosen by arrival time, with ties going to the higher id, regardless of read
    order. Partial aggregation keeps a frequently overwritten path from becoming a hot key.

    A shard holds the files first seen in the same batch with the same arrival day, so a new file
    never affects existing shards, regardless of its name.
    """
    status = (
        when(col("reason") == UNREADABLE, "unreadable")
        .when(col("reason").isNotNull(), "corrupt")
        .when(is_complete(), "loaded")
        .otherwise("dropped")
    )
    silver_fields = (
        when(status == "loaded", col(name)).alias(name) for name in SILVER_COLUMNS
    )
    file_state = struct("write_id", status.alias("status"), *silver_fields)
    # In a streaming query, current_timestamp() is the batch's start time, even on replay.
    shard = concat_ws("_", unix_millis(current_timestamp()), utc_day("arrived_at"))
    files_df = (
        flatten_documents(writes_df)
        .withColumn("shard", shard)
        .groupBy("file_path")
        .agg(
            count("*").alias("writes"),
            max_by(file_state, struct("arrived_at", "write_id")).alias("last"),
            F.min("shard").alias("shard"),
        )
    )
    return files_df.select("file_path", "writes", "last.*", "shard")


def _compute_signed_totals(files_df: DataFrame, sign: int) -> DataFrame:
    """Return each loaded file's contribution to the Gold totals. A ``sign`` of -1 retracts it."""

    def build_contribution(analysis: Analysis) -> Column:
        value = col(analysis.value) if analysis.value else lit(0)
        clipped = clip(value, *analysis.bounds) if analysis.value else value
        measures = zip(
            (lit(1), value.isNotNull(), clipped, value), _MEASURE_TYPES.items()
        )
        signed = (
            (measure.cast(dtype) * sign).alias(name)
            for measure, (name, dtype) in measures
        )
        keys = lit(analysis.name).alias("analysis"), col(analysis.key).alias(
            "group_key"
        )
        return struct(*keys, *signed)

    return files_df.filter("status = 'loaded'").select(
        inline(array(*map(build_contribution, ANALYSES)))
    )


def _sum_totals(totals: DataFrame) -> DataFrame:
    sums = (
        sum_or_zero(name).cast(dtype).alias(name)
        for name, dtype in _MEASURE_TYPES.items()
    )
    return totals.groupBy("analysis", "group_key").agg(*sums)


class OverwriteRefresh(Refresh):
    """Refresh Silver and Gold from a table of writes, retracting the rows of overwritten files.

    Silver has no file path column, so each path's row is tracked under ``state``. A batch reads and
    rewrites only the affected shards of ``current/``, and applies the delta to the Gold totals.
    Its unreadable and corrupt files are listed in ``skipped/run_id=<id>/``.
    """

    def files(self) -> DataFrame:
        """Return the latest state of every file, as described in ``get_latest_file_states``."""
        return _get_latest_per_file(
            (self._state / "files").read(_FILE_STATE_SCHEMA)
        ).drop("batch_id")

    def _prepared(self, writes_df: DataFrame) -> DataFrame:
        return get_latest_file_states(writes_df)

    def _totals_table(self, location: Location) -> VersionedTable:
        measures_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in _MEASURE_TYPES.items()
        )
        return VersionedTable(
            location, f"analysis string, group_key string, {measures_ddl}", _sum_totals
        )

    def _gold_totals(self) -> DataFrame:
        sums = {name: col(name).cast("double") for name in ("total", "unclipped_total")}
        return (
            self._totals.read().filter("members > 0").drop("members").withColumns(sums)
        )

    def _newest_run(self) -> str | None:
        return max(list_run_ids(self._silver / SKIPPED), default=None)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        run_id = get_or_create_batch_run_id(self._state, batch_id)
        if self._totals.next_version() > batch_id:
            skip_batch(batch_df)
            return
        with scratch_folder(self._state.spark) as staging:
            changed_df = staging.write(
                batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )
            shards = [
                row.shard for row in changed_df.select("shard").distinct().collect()
            ]
            existing_df = _get_latest_per_file(
                self._ledger(shards).filter(col("batch_id") < batch_id)
            )
            if shards:
                # A replay appends duplicate rows, which leaves each file's latest state unchanged.
                rebalanced_df = changed_df.hint("rebalance", "shard")
                (self._state / "files").save(
                    rebalanced_df, mode="append", partitionBy="shard"
                )
                self._rewrite(
                    _get_latest_per_file(existing_df.unionByName(changed_df)), shards
                )
                self._report(changed_df, run_id)
            replaced_df = existing_df.join(changed_df, "file_path", "left_semi")
            delta_df = _compute_signed_totals(changed_df, 1).union(
                _compute_signed_totals(replaced_df, -1)
            )
            self._totals.commit(batch_id, _sum_totals(delta_df))

    def _ledger(self, shards: Sequence[str]) -> DataFrame:
        """Read the full file state history of the given shards."""
        history = self._state / "files"
        folders = (history / f"shard={shard}" for shard in shards)
        paths = [folder.uri for folder in folders if folder.exists()]
        if not paths:
            return create_empty_df(history.spark, _FILE_STATE_SCHEMA)
        return (
            history.spark.read.schema(_FILE_STATE_SCHEMA)
            .option("basePath", history.uri)
            .parquet(*paths)
        )

    def _rewrite(self, files_df: DataFrame, shards: Sequence[str]) -> None:
        """Overwrite the given Silver shards, including those that become empty."""
        table = self._silver / CURRENT
        loaded_df = files_df.filter("status = 'loaded'").select(
            *SILVER_COLUMNS, "shard"
        )
        non_empty_shards = {
            row.shard for row in loaded_df.select("shard").distinct().collect()
        }
        for shard in set(shards) - non_empty_shards:
            if (folder := table / f"shard={shard}").exists():
                folder.save(create_empty_df(table.spark, SILVER_SCHEMA))
        table.replace_partitions(loaded_df, "shard")

    def _report(self, changed_df: DataFrame, run_id: str) -> None:
        report = self._silver / SKIPPED / run_folder_name(run_id)
        invalid_df = changed_df.filter("status IN ('unreadable', 'corrupt')")
        skipped_df = report.write(
            invalid_df.select("file_path", col("status").alias("reason"))
        )
        log_names(
            log,
            f"skipped files, all listed in {report}",
            skipped_df.select("file_path"),
        )


def _get_latest_per_file(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["file_path"], "batch_id")


def bronze_overwrite_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process Bronze writes into ``silver/`` and one Gold run, and return each file's status.

    The status is ``unreadable``, ``corrupt``, ``dropped`` (null date or continent) or ``loaded``.
    It depends only on the latest write, so an invalid overwrite retracts a previously loaded file.
    """
    output = resolve_output_folder(spark, output_dir, "layers") / "overwrites"
    refresh = OverwriteRefresh(output / "silver", output / "gold", output / "state")
    refresh.drain(stream_table(spark, data_dir, "bronze_writes", any_order=True))
    return refresh.files().select(
        "file_path",
        "write_id",
        "writes",
        "status",
        "continent",
        "device",
        "total_time_on_page",
    )
