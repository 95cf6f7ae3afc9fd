"""Logging helpers that truncate long lists."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

MAX_LOGGED_NAMES = 20


def log_names(log: logging.Logger, message: str, names_df: DataFrame) -> None:
    """Warn with the first few values of a single-column DataFrame. Callers store the full list."""
    names = [
        row[0] for row in names_df.orderBy(*names_df.columns).take(MAX_LOGGED_NAMES + 1)
    ]
    if names:
        suffix = " and more" if len(names) > MAX_LOGGED_NAMES else ""
        log.warning("%s: %s%s", message, ", ".join(names[:MAX_LOGGED_NAMES]), suffix)
