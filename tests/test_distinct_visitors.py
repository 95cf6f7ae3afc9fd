"""Tests for exact distinct visitor counts and their shuffle volume. All sessions are synthetic."""

from itertools import combinations, product

from sessionveil.catalog import discover_queries, get_sql_definitions
from tests.samples import event
from tests.support import assert_same_table, plan_metrics, rows

QUERIES = discover_queries()
DEFINITIONS = get_sql_definitions()


def make_visit(
    visitor_id, continent="Europe", device="desktop", browser="Corvel", **fields
):
    device_info = {"device_category": device, "browser": browser}
    return {
        "visitor_id": visitor_id,
        "continent": continent,
        "device": device_info,
        **fields,
    }


def add_visits(tables, visits, first_id=0):
    return tables.add(
        session_events=[event(n, **visit) for n, visit in enumerate(visits, first_id)]
    )


def exact_report(spark, tables, query_name):
    report_df = QUERIES[query_name](spark, tables.path)
    assert_same_table(report_df, tables.query(DEFINITIONS[query_name]))
    return report_df


def shuffle_records_written(df):
    return plan_metrics(df, "Exchange", "shuffleRecordsWritten")


def test_cube_counts_each_visitor_once_per_cell(spark, tables):
    cells = list(product(["", "(all)"], ["mobile", None], ["(all)", "Corvel"]))
    subsets = [subset for size in range(1, 9) for subset in combinations(cells, size)]
    visits = [
        make_visit(str(n), *cell, time=n or None)
        for n, subset in enumerate(subsets)
        for cell in subset
    ]
    visits += [
        make_visit(visitor_id, *cell) for visitor_id in (None, "") for cell in cells
    ]
    visits += [
        make_visit(None, "Asia", summary=None),
        make_visit("1", None),
        make_visit("1", visit_date=None),
    ]
    add_visits(tables, visits)
    add_visits(tables, visits[:100])
    exact_report(spark, tables, "traffic_cube")


def test_cube_shuffle_is_bounded_for_multi_device_visitors(spark, tables):
    visits = [
        make_visit(str(n), device=device)
        for n in range(500)
        for device in ("desktop", "mobile")
    ]
    cube_df = exact_report(spark, add_visits(tables, visits), "traffic_cube")
    assert len(visits) <= sum(shuffle_records_written(cube_df)) < 2.5 * len(visits)


def test_counts_equivalence_classes_of_all_sizes_across_files(spark, tables):
    visits = [
        make_visit(str(n), country=str(size))
        for size in range(1, 40)
        for n in range(size)
    ]
    visits += [
        make_visit(None, country="1"),
        make_visit("", country="9"),
        make_visit("0", None),
    ]
    visits += [
        make_visit(None, country="nobody's"),
        make_visit("0", visit_date=None),
        make_visit("alone"),
    ]
    for n, batch in enumerate([visits[::2], visits[1::2], visits[::3] * 2]):
        add_visits(tables, batch, first_id=n * len(visits))
    exact_report(spark, tables, "silver_uniqueness_risk")


def test_equivalence_class_keys_do_not_collide(spark, tables):
    values = ["", "-", "1", ":", "1:", "0:", "1:-", "é", "null"]
    keys = list(product(values, [None, *values], values))
    visits = [
        make_visit("a", continent, device, country=country)
        for continent, country, device in keys
    ]
    risk_df = exact_report(spark, add_visits(tables, visits), "silver_uniqueness_risk")
    assert rows(risk_df) == [(1, len(keys), len(keys), 1, 1.0)]


def test_shuffle_by_class_is_capped_for_large_classes(spark, tables):
    add_visits(tables, [make_visit(str(n)) for n in range(1_000)])
    risk_df = exact_report(spark, tables, "silver_uniqueness_risk")
    *other_shuffle_rows, visitor_shuffle_rows = sorted(shuffle_records_written(risk_df))
    assert visitor_shuffle_rows >= 1_000 and sum(other_shuffle_rows) < 30


def test_skewed_visitor_is_preaggregated_before_shuffle_by_class(spark, tables):
    for _ in range(3):
        add_visits(tables, [make_visit("crawler")] * 1_000)
    risk_df = exact_report(spark, tables, "silver_uniqueness_risk")
    *_, class_shuffle_rows, _split_shuffle_rows = shuffle_records_written(risk_df)
    assert class_shuffle_rows <= 3
