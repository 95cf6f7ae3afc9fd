"""The Gold store.

Each run is a folder ``dp_results/run_id=<id>/`` containing one JSON array per analysis and
``budget.json``, which records the privacy budget spent by the run.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from sessionveil.privacy.analyses import ANALYSES, Analysis
from sessionveil.privacy.budget import Budget
from sessionveil.runs import run_folder_name, list_run_ids
from sessionveil.sinks.json_array import assemble_array, to_json_line, read_json_array
from sessionveil.storage import Location, create_empty_df, scratch_folder

BUDGET_FILE = "budget.json"
SPENDING_SCHEMA = "run_id string, analysis string, epsilon double, delta double"
_MARKER_FILES = {True: "_HOLDS_EXACT_VALUES", False: "_PRIVATE_VALUES_ONLY"}


def _get_output_fields(
    analysis: Analysis, include_exact: bool
) -> dict[str, tuple[str, str]]:
    """Map each result column to its Gold field name and type, in output order."""
    key_field = {"group_key": (analysis.key, "string")}
    private_field = {"dp_value": (analysis.private_field, "double")}
    if not include_exact:
        return key_field | private_field
    exact_field = {
        "raw_value": (analysis.exact_field, "double" if analysis.value else "bigint")
    }
    error_fields = {
        name: (name, "double") for name in ("diff_absolute", "diff_percent")
    }
    return key_field | exact_field | private_field | error_fields


class GoldStore:
    """Reads and writes the analysis results of each run.

    With ``include_exact``, runs contain exact values and all keys, and must not be shared. The
    first run fixes a store's mode, so exact values cannot leak into a shared store.
    """

    def __init__(self, spark: SparkSession, location: str, *, include_exact: bool):
        store = Location(spark, location)
        self._results = store / "dp_results"
        self._include_exact = include_exact
        self._marker = store / _MARKER_FILES[include_exact]
        if (conflicting_marker := store / _MARKER_FILES[not include_exact]).exists():
            raise ValueError(
                f"exact and shareable runs need separate stores, but {conflicting_marker} exists"
            )

    def run_ids(self) -> list[str]:
        return list_run_ids(self._results)

    def has_run(self, run_id: str) -> bool:
        return (self._results / run_folder_name(run_id)).exists()

    def publish(self, run_id: str, results_df: DataFrame, budget: Budget) -> bool:
        """Publish a run and its budget record unless the run exists. Return True if published."""
        return self._results.publish_once(
            run_folder_name(run_id),
            lambda folder: self._write(folder, run_id, results_df, budget),
        )

    def overwrite(self, run_id: str, results_df: DataFrame, budget: Budget) -> None:
        """Write or fully replace a run. Resampling the noise spends the privacy budget again."""
        self._results.republish(
            run_folder_name(run_id),
            lambda folder: self._write(folder, run_id, results_df, budget),
        )

    def read(self, run_id: str) -> DataFrame:
        """Read a run's stored results, with ``analysis`` and ``group_key`` columns."""
        folder = self._results / run_folder_name(run_id)

        def read_analysis(analysis: Analysis) -> DataFrame:
            fields = _get_output_fields(analysis, self._include_exact)
            schema = ", ".join(
                f"{name} {data_type}" for name, data_type in fields.values()
            )
            results_df = read_json_array(folder / f"{analysis.name}.json", schema).toDF(
                *fields
            )
            return results_df.select(lit(analysis.name).alias("analysis"), "*")

        return reduce(DataFrame.union, map(read_analysis, ANALYSES))

    def spending(self, run_id: str | None = None) -> DataFrame:
        """Read the budget records for one run, or for all runs if ``run_id`` is None."""
        spark = self._results.spark
        if run_id is None and not self.run_ids():
            return create_empty_df(spark, SPENDING_SCHEMA)
        budget_path = f"{self._results}/{run_folder_name(run_id or '*')}/{BUDGET_FILE}"
        return spark.read.schema(SPENDING_SCHEMA).json(budget_path)

    def _write(
        self, folder: Location, run_id: str, results_df: DataFrame, budget: Budget
    ) -> None:
        if not self._marker.exists():
            self._marker.write_text("")
        budget_spent = {"epsilon": budget.epsilon, "delta": budget.delta}
        (folder / BUDGET_FILE).write_text(
            "".join(
                json.dumps(
                    {"run_id": run_id, "analysis": analysis.name, **budget_spent}
                )
                + "\n"
                for analysis in ANALYSES
            )
        )
        if not self._include_exact:
            results_df = results_df.filter("dp_value IS NOT NULL")
        # Write all analyses in one job, so noise is sampled once per value without staging results.
        line = coalesce(*map(self._line, ANALYSES))
        lines_df = results_df.orderBy("analysis", "group_key").select("analysis", line)
        with scratch_folder(folder.spark) as parts:
            lines_df.write.partitionBy("analysis").text(parts.uri, compression="none")
            for name in (analysis.name for analysis in ANALYSES):
                assemble_array(parts / f"analysis={name}", folder / f"{name}.json")

    def _line(self, analysis: Analysis) -> Column:
        """Serialise a result of ``analysis`` as a JSON array line; null for other analyses."""
        fields = _get_output_fields(analysis, self._include_exact).items()
        record = (
            col(column).cast(data_type).alias(name)
            for column, (name, data_type) in fields
        )
        return when(col("analysis") == analysis.name, to_json_line(*record))
