"""Boundary-value tests for reports, using small synthetic datasets and hand-computed expected results."""

import datetime as dt
import math

import pytest

from tarmac.operators.search import SearchLog, slice_count
from tarmac.plans import airports, history, model_quality, requests, rotations, search
from tarmac.sources.warehouse import read_table
from tests.comparison import assert_rows_equal
from tests.made_up import NOON, message, make_stump

ONE_MICROSECOND = dt.timedelta(microseconds=1)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def flights(columns: str, *rows: tuple, **common_values: object) -> list[dict]:
    defaults = {
        "carrier": "X1",
        "origin": "HUB",
        "dest": "AAA",
        "flight_date": NOON.date(),
        **common_values,
    }
    return [
        defaults | {"flight_id": i} | dict(zip(columns.split(), row))
        for i, row in enumerate(rows)
    ]


def test_congestion_windows_include_30_and_120_minute_bounds(spark, warehouse):
    times = [
        at(0),
        at(0),
        at(30),
        at(30) + ONE_MICROSECOND,
        at(-30),
        at(-30) - ONE_MICROSECOND,
        at(-120),
        at(-120) - ONE_MICROSECOND,
    ]
    rows = flights(
        "crs_dep_time dep_delay",
        *zip(times, [500.0, 500.0, 500.0, 500.0, 1.0, 2.0, 6.0, 500.0]),
    )
    assert_rows_equal(
        airports.departure_congestion(spark, warehouse(flights=rows)).filter(
            "flight_id = 0"
        ),
        [(0, 3, 3.0)],
    )


def test_route_history_lookback_is_exactly_720_hours(spark, warehouse):
    times = [
        at(-720 * 60) - ONE_MICROSECOND,
        at(-720 * 60),
        at(0) - ONE_MICROSECOND,
        at(0) - ONE_MICROSECOND,
        at(0),
    ]
    data_dir = warehouse(
        flights=flights(
            "crs_arr_time arr_delay", *zip(times, [500.0, 1.0, 2.0, 6.0, 500.0])
        ),
        request_forms=[
            {"form_id": 1, "received_at": NOON, "origin": "HUB", "dest": "AAA"}
        ],
    )
    assert_rows_equal(
        requests.request_route_track_record(spark, data_dir), [(1, 3, 3.0, 3, 6.0)]
    )


def test_weather_disruption_threshold_includes_exactly_20_percent(spark, warehouse):
    flight_counts = {
        dt.date(2024, 5, day): count
        for day, count in {1: 5, 2: 5, 3: 6, 4: 1, 6: 1}.items()
    }
    rows = (
        (day, 0.0 if i else 7.0)
        for day, count in flight_counts.items()
        for i in range(count)
    )
    disruptions = airports.weather_disruption_spells(
        spark, warehouse(flights=flights("flight_date weather_delay", *rows))
    )
    assert_rows_equal(
        disruptions.selectExpr(
            "day(first_day)",
            "day(last_day)",
            "flight_count",
            "hit_count",
            "weather_minutes",
        ),
        [(1, 2, 10, 2, 14.0), (4, 4, 1, 1, 7.0), (6, 6, 1, 1, 7.0)],
    )


def test_delay_chain_threshold_includes_exactly_30_minutes(spark, warehouse):
    legs = zip(
        map(at, range(0, 500, 100)),
        map(at, range(60, 560, 100)),
        "ABCDX",
        "BCDEY",
        [29.9, 30, 30, 45, 99],
    )
    data_dir = warehouse(
        flights=flights(
            "crs_dep_time crs_arr_time origin dest arr_delay", *legs, tail_num="N1"
        )
    )
    assert_rows_equal(
        rotations.knock_on_delay_chains(spark, data_dir),
        [(1, 3, "N1", NOON.date(), "B", "E", 3, 105.0)],
    )
    assert_rows_equal(
        rotations.inbound_delay_features(spark, data_dir).filter(
            "flight_id IN (0, 1, 4)"
        ),
        [
            (0, "N1", None, None, None, False),
            (1, "N1", 0, 29.9, 40.0, True),
            (4, "N1", 3, 45.0, 40.0, False),
        ],
    )


def test_audit_tolerates_exactly_10_miles_and_flags_zero_duration(spark, warehouse):
    rows = [
        (510.0, at(0) + ONE_MICROSECOND, 3),
        (510.01, at(1), 3),
        (490.0, at(0), 3),
        (math.nan, None, 2),
    ]
    data_dir = warehouse(
        flights=flights("distance crs_arr_time day_of_week", *rows, crs_dep_time=NOON),
        route_distances=[{"origin": "HUB", "dest": "AAA", "distance": 500.0}],
        airlines=[{"carrier": "X1"}],
        airplanes=[],
    )
    assert_rows_equal(
        history.flight_consistency_audit(spark, data_dir),
        [(1, "distance"), (2, "schedule"), (3, "calendar")],
    )


def test_connection_window_includes_45_and_180_minute_bounds(spark, warehouse):
    departures = [
        (at(45) - ONE_MICROSECOND, 0.0),
        (at(45), 10.0),
        (at(45), 9.5),
        (at(55), 0.0),
        (at(100), math.inf),
        (at(180), -126.0),
        (at(180) + ONE_MICROSECOND, -500.0),
    ]
    rows = flights("crs_dep_time dep_delay", *departures, crs_arr_time=at(999))
    rows += flights(
        "flight_id origin dest crs_dep_time crs_arr_time arr_delay",
        (9, "BBB", "HUB", at(-60), NOON, 10.0),
    )
    expected = [("X1", "HUB", dt.date(2024, 12, 1), 5, 1, 2, 0.5)]
    assert_rows_equal(
        airports.missed_connections(spark, warehouse(flights=rows)), expected
    )


def test_stump_prediction_is_attributed_to_split_feature(spark, warehouse):
    data_dir = warehouse(
        forest_nodes=make_stump(), request_messages=[message(1, "r", DepDelay=None)]
    )
    assert_rows_equal(
        model_quality.explain_request_predictions(spark, data_dir),
        [(1, "r", 3, 1.0, 0.5, 0.5, *[0.0] * 8)],
    )


@pytest.mark.parametrize(
    ("start", "end", "hits"),
    [
        (5, 5, []),
        (900, 20, []),
        (2_000_000_000, None, []),
        (-3, 2, [0, 1]),
        (1998, None, [1998, 1999]),
    ],
)
def test_search_ranks_only_slices_overlapping_requested_page(
    strained, warehouse, start, end, hits
):
    data_dir = warehouse(
        flights=flights("crs_dep_time", *((at(minutes),) for minutes in range(2000))),
        search_requests=[
            {
                "search_id": 1,
                "page_kind": "flights",
                "start_offset": start,
                "end_offset": end,
            }
        ],
    )
    search_log = SearchLog(
        read_table(strained, data_dir, "search_requests"), search.FLIGHT_SEARCH
    )
    ranked_df = search_log.ranked_hits(
        read_table(strained, data_dir, "flights"), search.FLIGHT_ORDER
    )
    assert ranked_df.count() <= (100 if hits else 0)
    assert_rows_equal(
        search_log.pages(ranked_df).select("hit_index", "flight_id", "total_hits"),
        [(hit, hit, 2000) for hit in hits],
    )


def test_slice_count_grows_with_record_count():
    assert slice_count(10**4) < slice_count(10**8) < slice_count(10**12) < 10**5
