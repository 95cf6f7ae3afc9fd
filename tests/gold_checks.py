"""Assertions that validate Gold results against their Silver input rows."""

from collections import defaultdict
from statistics import fmean

import pytest

COUNTS = "sessions_by_continent"
MEANS = "avg_time_by_device"


def group_gold_inputs(silver_rows):
    """Group the aggregation input values by analysis and key."""
    groups = defaultdict(list)
    for _, continent, _, device, *_, duration in silver_rows:
        groups[COUNTS, continent].append(1)
        groups[MEANS, device].extend([] if duration is None else [duration])
    return dict(groups)


def assert_private_values(released_values, silver_rows):
    """Assert that large groups are released accurately and tiny or absent ones are suppressed."""
    groups = group_gold_inputs(silver_rows)
    assert {key for key, value in released_values.items() if value is not None} <= set(
        groups
    )
    for (analysis, key), values in groups.items():
        private_value = released_values.get((analysis, key))
        group_size = len(values)
        if group_size <= 1:
            assert private_value is None
        elif group_size >= 30 and analysis == COUNTS:
            assert private_value == pytest.approx(group_size, abs=12)
        elif group_size >= 30:
            clipped_mean = fmean(min(max(value, 0), 600_000) for value in values)
            assert private_value == pytest.approx(
                clipped_mean, abs=10_000_000 / group_size
            )


def assert_gold(result_rows, silver_rows):
    """Validate Gold rows whose leading columns are analysis, key, exact value and private value."""
    groups = group_gold_inputs(silver_rows)
    assert sorted(row[:2] for row in result_rows) == sorted(groups)
    for analysis, key, exact_value, *_ in result_rows:
        values = groups[analysis, key]
        expected = (
            len(values) if analysis == COUNTS else fmean(values) if values else None
        )
        assert exact_value == pytest.approx(expected)
    assert_private_values({row[:2]: row[3] for row in result_rows}, silver_rows)
