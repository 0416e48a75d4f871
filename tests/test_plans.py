"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tarmac.operators.search import search_once
from tarmac.plans import fleet, history, model_quality, requests, rotations
from tarmac.sources.warehouse import read_table
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (requests.validate_request_forms, 0),
        (model_quality.score_flights_batch, 0),
        (history.deduplicate_flights, 1),
        (fleet.flights_per_airplane, 1),
        (rotations.knock_on_delay_chains, 1),
        (rotations.airplane_carrier_periods, 1),
    ],
)
def test_number_of_shuffles(spark, tiny_dir, query, shuffles):
    assert get_physical_plan(query(spark, tiny_dir)).count("Exchange") == shuffles


def test_scan_prunes_unused_columns(spark, tiny_dir):
    assert "ReadSchema: struct<flight_date:date>" in get_physical_plan(
        fleet.flights_by_month(spark, tiny_dir)
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(history.earliest_departures(spark, tiny_dir)),
    )


def test_forest_is_evaluated_once_for_prediction_and_probabilities(spark, tiny_dir):
    assert (
        get_physical_plan(model_quality.score_flights_batch(spark, tiny_dir)).count(
            "class_probabilities("
        )
        == 1
    )


def test_filters_do_not_reparse_json(spark, tiny_dir):
    assert not re.search(
        r"Filter .*from_json",
        get_physical_plan(requests.approx_popular_request_routes(spark, tiny_dir)),
    )


def test_single_search_pushes_predicates_down_to_scan(spark, tiny_dir):
    page_df, _ = search_once(
        read_table(spark, tiny_dir, "flights"),
        {"flight_date": "2024-03-20"},
        ["flight_id"],
        0,
        15,
    )
    assert "EqualTo(flight_date,2024-03-20)" in get_physical_plan(page_df)
    assert "TakeOrderedAndProject" in get_physical_plan(page_df)
