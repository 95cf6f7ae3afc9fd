"""Test reports on small synthetic datasets against hand-calculated results."""

import hashlib
import math
from datetime import date, timedelta

import pytest

from sessionveil.catalog import discover_queries
from sessionveil.operators.resampling import EmptyStratumError
from tests.samples import COUNTRIES, MONDAY, bronze_file, event
from tests.support import assert_same_rows, index_by_key, rows

QUERIES = discover_queries()
FIRST_DAY, DAY = date(2024, 2, 5), 86_400
MIDNIGHT = int(MONDAY.timestamp())


@pytest.fixture
def run(spark, tables):
    return lambda name, **records: rows(
        QUERIES[name](spark, tables.add(**records).path)
    )


def make_visit(message_id, visitor_id, seconds=0, **fields):
    return event(message_id, seconds, visitor_id=visitor_id, **fields)


def session(arrival_seq, **fields):
    return {"arrival_seq": arrival_seq, **fields}


def test_traffic_cube(run):
    events = [
        make_visit(1, "a", time=10),
        make_visit(2, "a", time=30, device_category=None),
        make_visit(3, "b", time=None, continent="Asia"),
        make_visit(4, None, time=20),
        make_visit(5, "c", continent=None),
    ]
    cube = index_by_key(run("traffic_cube", session_events=events), 4)
    assert len(cube) == 2 * (1 + 2 + 2 + 3)
    assert cube["none", "(all)", "(all)", "(all)"] == (4, 2, 2.0, 20.0)
    assert cube["continent", "Europe", "(all)", "(all)"] == (3, 1, 2.0, 20.0)
    assert cube["device", "(all)", "desktop", "(all)"] == (3, 2, 2.0, 15.0)
    assert cube["continent+device+browser", "Asia", "desktop", "unknown"] == (
        1,
        1,
        2.0,
        None,
    )


def test_revenue_by_category_day(run):
    prices = ["12.99", "12.99", "-3.7", "12,99", None]
    purchase = make_visit(
        1, "a", purchases=[None, *({"category": "x", "price": p} for p in prices)]
    )
    events = [
        purchase,
        purchase,
        make_visit(2, None, purchases=[{}, {"category": "x", "price": "1"}]),
    ]
    events.append(
        make_visit(3, "b", visit_date=None, purchases=[{"category": "x", "price": "9"}])
    )
    assert sorted(run("revenue_by_category_day", session_events=events)) == [
        ("20240205", "unknown", 1, 1, 0, 0),
        ("20240205", "x", 6, 2, 22, 1),
    ]


def test_products_bought_together(run):
    baskets = [
        ("a", "Bxa"),
        ("b", "aBB"),
        ("c", "ax"),
        ("c", "B"),
        ("d", "a"),
        (None, "ax"),
    ]
    events = [
        make_visit(
            message_id, visitor, purchases=[{"sku": sku} for sku in (*skus, None)]
        )
        for message_id, (visitor, skus) in enumerate([*baskets, ("e", "")])
    ]
    assert run("products_bought_together", session_events=events) == [
        ("B", "a", 3, 3, 4, 1.0)
    ]


def test_visit_number_audit(run):
    visit_numbers = [2, 3, None, 3, 7, 1, 2]
    events = [
        make_visit(n, "a", visit_number=number)
        for n, number in enumerate(visit_numbers)
    ]
    events += [events[1], make_visit(9, None)]
    assert sorted(run("visit_number_audit", session_events=events)) == [
        (0, "a", 2, 0, "gap", 1),
        (3, "a", 3, 3, "reset", 0),
        (4, "a", 7, 3, "gap", 3),
        (5, "a", 1, 7, "reset", 0),
    ]


def test_late_arrival_profile(run):
    lags = [-1, 0, 3_600, 3_601, DAY, DAY + 1]
    events = [
        event(n, 0.9, visit_start_time=str(MIDNIGHT - lag))
        for n, lag in enumerate(lags)
    ]
    events += [events[0], event(9, visit_start_time="n/a")]
    actual = run("late_arrival_profile", session_events=events)
    assert actual == [(FIRST_DAY, 6, 1, 3, 1, 3_600, DAY + 1, DAY + 1)]


def test_session_duration_by_device(run):
    def make_hits(*pairs):
        return [
            {"hit_type": hit_type, "hit_time": hit_time} for hit_type, hit_time in pairs
        ]

    tablet = {"device_category": "tablet"}
    sessions = [
        session(
            1,
            device=tablet,
            hits=make_hits(("PAGE", "50.9"), ("page", "-10"), ("EVENT", "x")),
        ),
        session(2, device=tablet, hits=make_hits(("PAGE", "7"), ("PAGE", None))),
        session(3, device=tablet, hits=make_hits(("PAGE", None))),
        session(4),
    ]
    assert sorted(run("session_duration_by_device", raw_sessions=sessions)) == [
        ("tablet", 3, 2, 2, 30.0, 23.5, 0),
        ("unknown", 1, 0, 0, None, None, None),
    ]


def test_session_quality_report(run):
    events = [
        event(1, time=600_000),
        event(2, time=600_001, visit_date="20230229", country="arland"),
        event(3, time=-1, visit_date=None, geo=None),
        event(4, DAY - 1, time=None, visit_date="20240229"),
        event(5, DAY, time=0),
    ]
    events.append(events[2])
    actual = run(
        "session_quality_report", session_events=events, geo_countries=COUNTRIES
    )
    assert sorted(actual) == [
        (FIRST_DAY, 5, 4, 1, 1, 1, 1, 1, 1, 2),
        (date(2024, 2, 6), 1, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_resample_bias_report(run):
    locations = [
        ("A", "Lyon"),
        ("A", "(Not Set)"),
        ("A", "(not set)"),
        (None, ""),
        (None, None),
    ]
    sessions = [
        session(n, geo={"country": c, "city": city})
        for n, (c, city) in enumerate(locations)
    ]
    expected = [
        ("A", 2, 1, 0.6, 13 / 15, 13 / 9),
        ("unknown", 0, 2, 0.4, 2 / 15, 1 / 3),
    ]
    assert_same_rows(run("resample_bias_report", raw_sessions=sessions), expected)


def test_split_by_city_requires_both_strata(run):
    with pytest.raises(EmptyStratumError):
        run("split_by_city", raw_sessions=[session(1, geo={"city": "Lyon"})])
    actual = run(
        "split_by_city", raw_sessions=[session(2), session(3, geo={"city": ""})]
    )
    assert index_by_key(actual) == {True: 1, False: 2}


def test_visitor_profiles(run):
    events = [
        make_visit(1, "a", 0, device_category="tablet", purchases=[{}, None]),
        make_visit(
            2, "a", 9.9, device_category="Watch", visit_id=None, country=None, time=None
        ),
        make_visit(3, "a", 12, device_category=None, visit_id="2", time=-1),
        make_visit(4, "", device_category=None, time=None),
        make_visit(5, None),
    ]
    assert index_by_key(
        run("visitor_profiles", session_events=[*events, events[0]])
    ) == {
        "a": (3, 2, 1, MONDAY, MONDAY + timedelta(seconds=12), "Watch", 999, 1, 9),
        "": (1, 1, 1, MONDAY, MONDAY, None, 0, 0, None),
    }


def test_epsilon_sweep(run):
    events = [
        *map(event, range(13)),
        *[event(20, country="Dorn")] * 2,
        event(30, country=None),
    ]
    sweep = index_by_key(run("dp_epsilon_sweep", session_events=events))
    pair_keep_prob = 1e-6 * (1 + math.exp(2.5))
    assert sorted(sweep) == [0.1, 0.5, 1, 2, 5]
    assert sweep[5] == pytest.approx(
        (2, 1 + pair_keep_prob, 2 * (1 - pair_keep_prob), 13), rel=1e-9
    )


def test_preparing_and_clipping_times(run):
    times = [-1, 0, 600_000, 600_005, None]
    events = [event(n, time=time) for n, time in enumerate(times)]
    events += [event(8, time=None, device_category=None), event(9, visit_date=None)]
    prepared = run("dp_prepare_contributions", session_events=events)
    assert sorted(prepared) == [("desktop", time) for time in (0, 0, 600_000, 600_000)]
    assert sorted(run("dp_clip_values")) == [
        ("desktop", 1, 4, 1, 1, 300_001.0, 1_200_000, 300_000.0),
        ("unknown", 1, 0, 0, 0, None, 0, None),
    ]


# Visitor a has three rows on day x and one on day y, and b has one on x.
VISITOR_DAYS = [
    ("a", "x"),
    ("a", "x"),
    ("a", "x"),
    ("a", "y"),
    ("b", "x"),
    (None, "x"),
    ("c", None),
]
CONTRIBUTIONS = [
    make_visit(n, visitor, visit_date=day)
    for n, (visitor, day) in enumerate(VISITOR_DAYS)
]


def test_contribution_histograms(run):
    assert index_by_key(
        run("dp_contribution_histograms", session_events=CONTRIBUTIONS), 2
    ) == {
        ("rows_per_visitor", 1): (1, 0.5),
        ("rows_per_visitor", 4): (1, 1.0),
        ("groups_per_visitor", 1): (1, 0.5),
        ("groups_per_visitor", 2): (1, 1.0),
        ("rows_per_visitor_group", 1): (2, 2 / 3),
        ("rows_per_visitor_group", 3): (1, 1.0),
        ("visitors_per_group", 1): (1, 0.5),
        ("visitors_per_group", 2): (1, 1.0),
    }


def test_bounds_sweep(run):
    sweep = index_by_key(run("dp_bounds_sweep", session_events=CONTRIBUTIONS), 2)
    assert len(sweep) == 16
    assert sweep[1, 2] == pytest.approx(
        (2.5, 0.5, math.sqrt(1.28), math.sqrt(2.125 + 1.28))
    )
    assert sweep[2, 5] == pytest.approx((5, 1, math.sqrt(32), math.sqrt(32)))


def test_visitor_privacy_loss(run):
    events = [make_visit(n, visitor) for n, visitor in enumerate([*"abbcccdddd", None])]
    expected = [(1, 1, 1, 10.0, 0.1), (2, 1, 2, 20.0, 0.2), (4, 2, 7, 40.0, 0.7)]
    assert_same_rows(run("visitor_privacy_loss", session_events=events), expected)


def test_differencing_exposure(run):
    events = [event(1, 0), event(2, 29.999), event(3, 30), event(4, 31, time=None)]
    events += [*[event(5, 60)] * 2, event(6, 0, device_category=None)]
    assert sorted(run("gold_differencing_exposure", session_events=events)) == [
        ("desktop", FIRST_DAY, 5, 3, 1, 0.2),
        ("unknown", FIRST_DAY, 1, 1, 1, 1.0),
    ]


def test_detects_duplicate_files(run):
    files = [
        bronze_file("c", "{}", 1),
        bronze_file("b", "{}", 1),
        bronze_file("a", "{}", 5),
    ]
    files += [bronze_file("d", "{} "), bronze_file("events_old/e", "{}")]
    files += [bronze_file("f", None), bronze_file("g", None)]
    first_modified, last_modified = (
        MONDAY + timedelta(seconds=second) for second in (1, 5)
    )
    digest = hashlib.sha256(b"{}").hexdigest()
    actual = run("bronze_repeated_files", bronze_files=files)
    assert actual == [(digest, 3, "events/b", first_modified, last_modified)]


def test_projected_fields(run):
    ids = {
        "visitor_id": "007",
        "visit_id": "",
        "visit_start_time": "n/a",
        "visit_date": "x",
    }
    geo = {"country": "A", "continent": "B", "city": "C", "region": "D"}
    device = {"browser": "E", "operating_system": "F", "device_category": "G"}
    sessions = [session(1, **ids, geo=geo, device=device, hits=[{}]), session(2)]
    assert index_by_key(run("project_session_fields", raw_sessions=sessions)) == {
        1: ("007", "", "n/a", "x", *"ABCDEFG"),
        2: (None,) * 11,
    }
