"""Geographic and device dimensions for grouping sessions. All string comparisons are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from sessionveil.functions import as_column

UNKNOWN = "unknown"
OTHER = "other"

# Placeholder values that exports use for an unknown or redacted city.
CITY_PLACEHOLDERS = ("", "(not set)", "not available in demo dataset")

# These categories are public, so listing them in a release consumes no privacy budget.
PUBLIC_DEVICES = ("desktop", "mobile", "tablet", OTHER)
PUBLIC_CONTINENTS = ("Africa", "Americas", "Asia", "Europe", "Oceania", OTHER)


def coalesce_unknown(column: Column | str) -> Column:
    return coalesce(column, lit(UNKNOWN))


def is_valid_city(city: Column | str = "geo.city") -> Column:
    """Check that the city is neither null nor a placeholder. The result is never null."""
    city = as_column(city)
    return city.isNotNull() & ~city.isin(*CITY_PLACEHOLDERS)


def public_device(category: Column | str = "device.device_category") -> Column:
    return _allowed_or_other(category, PUBLIC_DEVICES)


def public_continent(continent: Column | str = "geo.continent") -> Column:
    return _allowed_or_other(continent, PUBLIC_CONTINENTS)


def _allowed_or_other(column: Column | str, allowed_values: Sequence[str]) -> Column:
    column = as_column(column)
    return when(column.isin(*allowed_values), column).otherwise(OTHER)
