"""Test that physical plans include the optimizations the jobs rely on at scale."""

import re

import pytest

from sessionveil.catalog import discover_queries
from sessionveil.operators.exports import parse_lines
from sessionveil.sources.tables import read_table

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(query):
        df = QUERIES[query](spark, awkward.path) if isinstance(query, str) else query
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def fields_read(plan):
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    return {
        name
        for schema in schemas
        for name in re.findall(r"(\w+):(?!struct|array)", schema)
    }


@pytest.mark.parametrize(
    "name, fields",
    [
        ("sessions_by_continent", "visit_date continent"),
        (
            "dp_avg_time_by_device",
            "visit_date continent device_category total_time_on_page",
        ),
        ("weekly_retention", "visitor_id visit_date"),
        ("number_visits", "arrival_seq visitor_id"),
        ("count_hits_by_type", "arrival_seq hit_type"),
        ("sum_hit_time", "arrival_seq hit_time"),
        ("dp_top_products", "visitor_id sku"),
        ("resample_by_city", "arrival_seq visitor_id city"),
        ("scan_modified_since", "file_path modified_at"),
    ],
)
def test_scans_prune_unused_nested_fields(plan_of, name, fields):
    assert fields_read(plan_of(name)) == set(fields.split())


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("avg_pages_by_browser", "IsNotNull(geo.continent)"),
        ("build_silver", "StringStartsWith(file_path,events/)"),
        ("scan_modified_since", "GreaterThan(modified_at"),
        ("approx_latency_percentiles", "EqualTo(ok,true)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in re.search(r"PushedFilters: (.*)", plan_of(name))[1]


@pytest.mark.parametrize(
    "name, limits",
    [
        ("dp_bound_contributions", 2),
        ("dp_visitor_sessions_by_continent", 1),
        ("top_products_by_country", 1),
        ("silver_uniqueness_risk", 1),
    ],
)
def test_group_limits_apply_before_the_shuffle(plan_of, name, limits):
    assert (
        len(re.findall(r"Arguments: .*, Partial$", plan_of(name), re.MULTILINE))
        == limits
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("extract_purchases", 0),
        ("dp_time_stats_by_country", 1),
        ("purchase_funnel_by_device", 1),
        ("delivery_reconciliation", 1),
        ("join_exact_with_dp", 1),
        ("dp_error_metrics", 1),
        ("dp_sessions_by_country_day", 1),
    ],
)
def test_plan_has_no_redundant_shuffles(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "join_exact_with_dp",
        "dp_error_metrics",
        "dp_sessions_by_country_day",
        "traffic_cube",
    ],
)
def test_table_is_scanned_once(plan_of, name):
    assert plan_of(name).count("ReadSchema") == 1


def test_filter_does_not_reparse_json(spark, awkward, plan_of):
    lines = parse_lines(read_table(spark, awkward.path, "export_lines")).filter(
        "kind = 'bad'"
    )
    assert plan_of(lines).count("from_json(") == 1
    assert plan_of("skip_corrupt_documents").count("parseJson(") == 1


def test_python_udf_only_receives_text_spark_cannot_parse(plan_of):
    plan = plan_of("build_silver")
    (udf_input,) = re.findall(r"Arguments: \[tokenize\((.*)", plan)
    assert re.match(
        r"(cast\()?CASE WHEN isnull\(parsed_json#\d+\) THEN (cast\()?file_text#",
        udf_input,
    )
    assert plan.count("ReadSchema") == 1
