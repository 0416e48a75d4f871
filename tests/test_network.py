"""Tests comparing iterative graph queries with brute-force reference implementations."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.plans import network
from tests.comparison import assert_rows_equal
from tests.made_up import NOON, read_rows

DAY = NOON.date()


@pytest.fixture(params=["sample", "awkward", "chain", "star", "empty"])
def case(request, warehouse):
    """Return a Spark session and data directory. The chain case is a directed path, so it needs many iterations."""
    if request.param == "sample":
        return request.getfixturevalue("spark"), request.getfixturevalue("tiny_dir")
    if request.param == "awkward":
        return request.getfixturevalue("strained"), request.getfixturevalue(
            "awkward_dir"
        )
    airports = [f"P{i:02d}" for i in range(14)]
    topologies = {
        "chain": itertools.pairwise(airports),
        "star": ((airports[0], airport) for airport in airports),
        "empty": (),
    }
    routes = [
        {"origin": origin, "dest": dest} for origin, dest in topologies[request.param]
    ]

    def make_flight(index):
        departure_time = NOON + index * dt.timedelta(minutes=55)
        schedule = {
            "flight_date": DAY,
            "crs_dep_time": departure_time,
            "crs_arr_time": departure_time + dt.timedelta(minutes=10),
        }
        return {"flight_id": index, "carrier": "X1", **schedule, **routes[index]}

    return request.getfixturevalue("spark"), warehouse(
        flights=[make_flight(i) for i in range(len(routes))],
        route_distances=[route | {"distance": 10.0} for route in routes],
        request_forms=[
            {"origin": airports[0], "dest": airports[-1]},
            {"origin": airports[-1], "dest": airports[0]},
        ],
    )


def test_pagerank_matches_linear_system_solution(case):
    route_counts = Counter(
        (row["origin"], row["dest"]) for row in read_rows(case[1], "flights")
    )
    route_counts = {
        (origin, dest): count
        for (origin, dest), count in route_counts.items()
        if origin and dest and origin != dest
    }
    airports = sorted({airport for route in route_counts for airport in route})
    num_airports, expected = len(airports), []
    if airports:
        adjacency = np.array(
            [
                [route_counts.get((origin, dest), 0) for dest in airports]
                for origin in airports
            ]
        )
        transition_matrix = np.array(
            [
                (
                    row / row.sum()
                    if row.any()
                    else np.full(num_airports, 1 / num_airports)
                )
                for row in adjacency
            ]
        )
        scores = np.linalg.solve(
            np.eye(num_airports) - 0.85 * transition_matrix.T,
            np.full(num_airports, 0.15 / num_airports),
        )
        expected = list(zip(airports, adjacency.sum(axis=1).tolist(), scores.tolist()))
    assert_rows_equal(network.airport_pagerank(*case), expected)


def compute_expected_components(data_dir):
    components = {}
    for row in read_rows(data_dir, "flights"):
        if row["flight_date"] and row["carrier"] and row["origin"] and row["dest"]:
            endpoints = [
                (row["carrier"], row["flight_date"].replace(day=1), row[column])
                for column in ("origin", "dest")
            ]
            merged = set().union(
                *(components.get(vertex, {vertex}) for vertex in endpoints)
            )
            components |= dict.fromkeys(merged, merged)
    return [
        (*vertex, min(component)[2], len(component))
        for vertex, component in components.items()
    ]


def test_connected_components_match_reference(case):
    assert_rows_equal(
        network.carrier_network_components(*case), compute_expected_components(case[1])
    )


def test_connected_components_on_long_chains(spark, warehouse):
    airports = [f"P{i:04d}" for i in range(1500)]
    chains = {
        "in order": airports,
        "shuffled": random.Random(5).sample(airports, len(airports)),
    }
    data_dir = warehouse(
        flights=[
            {"carrier": carrier, "flight_date": DAY, "origin": origin, "dest": dest}
            for carrier, chain in chains.items()
            for origin, dest in itertools.pairwise(chain)
        ]
    )
    assert_rows_equal(
        network.carrier_network_components(spark, data_dir),
        compute_expected_components(data_dir),
    )


def test_shortest_distances_match_floyd_warshall(case):
    edges = [
        row
        for row in read_rows(case[1], "route_distances")
        if 0 < (row["distance"] or 0) < math.inf
    ]
    requested_routes = {
        (row["origin"], row["dest"]) for row in read_rows(case[1], "request_forms")
    }
    requested_routes = [
        (origin, dest)
        for origin, dest in requested_routes
        if origin and dest and origin != dest
    ]
    airports = {
        *itertools.chain(*requested_routes),
        *(edge[column] for edge in edges for column in ("origin", "dest")),
    }
    airport_index = {airport: i for i, airport in enumerate(airports)}
    min_costs = np.full((len(airport_index), len(airport_index), 2), math.inf)
    for edge in edges:
        min_costs[airport_index[edge["origin"]], airport_index[edge["dest"]]] = (
            edge["distance"],
            1,
        )
    for via in airport_index.values():
        min_costs = np.minimum(min_costs, min_costs[:, [via]] + min_costs[[via], :])

    def get_expected_row(origin, dest):
        miles, legs = min_costs[airport_index[origin], airport_index[dest]].tolist()
        return (
            (origin, dest, miles, int(legs))
            if legs < math.inf
            else (origin, dest, None, None)
        )

    assert_rows_equal(
        network.shortest_route_distances(*case),
        [get_expected_row(*route) for route in requested_routes],
    )


def test_earliest_arrivals_match_connection_scan(case):
    required_columns = ("origin", "dest", "flight_date", "crs_dep_time", "crs_arr_time")
    flights = [
        row
        for row in read_rows(case[1], "flights")
        if all(row[column] is not None for column in required_columns)
    ]
    flights = [row for row in flights if row["crs_arr_time"] > row["crs_dep_time"]]
    departure_counts = Counter(row["origin"] for row in flights)
    hub = min(
        departure_counts,
        key=lambda origin: (-departure_counts[origin], origin),
        default=None,
    )

    journeys = defaultdict(list)
    for row in sorted(flights, key=lambda row: row["crs_dep_time"]):
        arrival_cutoff = row["crs_dep_time"] - dt.timedelta(minutes=45)
        inbound_leg_counts = [
            legs
            for arrival, legs in journeys[row["flight_date"], row["origin"]]
            if arrival <= arrival_cutoff
        ]
        if row["origin"] == hub or inbound_leg_counts:
            legs = 1 if row["origin"] == hub else min(inbound_leg_counts) + 1
            journeys[row["flight_date"], row["dest"]].append(
                (row["crs_arr_time"], legs)
            )
    expected = [
        (*key, *map(min, zip(*arrivals)))
        for key, arrivals in journeys.items()
        if arrivals and key[1] != hub
    ]
    assert_rows_equal(network.earliest_arrivals_from_hub(*case), expected)
