"""Look up jobs and reports by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from sessionveil import plans, streaming

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in ``plans`` and ``streaming`` that accept ``data_dir``."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public and "data_dir" in inspect.signature(function).parameters:
                    queries[name] = function
    return dict(sorted(queries.items()))


def get_sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB SQL for each query that has it, keyed by query name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
