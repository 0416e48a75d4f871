"""Tests for model features, training, predictions and persistence."""

import datetime as dt
import math
import random
from collections import Counter
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions.delay_classes import THREE_CLASSES
from tarmac.ml.categories import Vocabularies
from tarmac.ml.classifier import DelayClassifier
from tarmac.ml.features import FEATURES, flight_features, request_features
from tarmac.ml.forest import Forest, Node
from tarmac.ml.regression import (
    fit_delay_regression,
    fit_very_late_risk,
    fit_least_squares_by_group,
    schedule_features,
)
from tarmac.plans import requests, serving_steps, training_steps
from tarmac.plans.inputs import read_complete_flights, read_enriched_forms
from tarmac.plans.shared_sql import ACCEPTED_MESSAGES, IS_COMPLETE, ENRICHED_FORMS
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.made_up import make_stump

TEST_SET_FILTER = f"{IS_COMPLETE} AND flight_date >= '2024-10-01'"


def make_stump_model(threshold=30.0):
    return DelayClassifier(Forest([Node(**node) for node in make_stump(threshold)]))


def compute_gain_over_majority_baseline(label_pairs):
    majority_count = Counter(actual for actual, _ in label_pairs).most_common(1)[0][1]
    return (
        sum(actual == predicted for actual, predicted in label_pairs) - majority_count
    ) / len(label_pairs)


def make_flight(number, **overrides):
    date_fields = {
        "flight_date": dt.date(2024, 12, 15),
        "day_of_month": 15,
        "day_of_week": 7,
        "day_of_year": 350,
    }
    route_fields = {"carrier": "X1", "origin": "HUB", "dest": "AAA", "distance": 500.0}
    return {
        "flight_id": number,
        "dep_delay": 5.0,
        "arr_delay": -5.0,
        **date_fields,
        **route_fields,
        **overrides,
    }


def test_serving_features_match_training_features(spark, warehouse):
    form = make_flight(1, dep_delay="5", flight_date="2024-12-15")
    data_dir = warehouse(
        flights=[make_flight(1)], request_forms=[form], route_distances=[make_flight(1)]
    )
    flights_df = read_complete_flights(spark, data_dir)
    vocabularies = Vocabularies.fit(flights_df)
    training_features = vocabularies.assemble(flights_df, flight_features()).first()[
        "features"
    ]
    assert (
        training_features
        == vocabularies.assemble(
            read_enriched_forms(spark, data_dir), request_features()
        ).first()["features"]
    )
    assert training_features == [5, 500, 15, 7, 350, 0, 0, 0, 0]


def test_failed_save_preserves_previous_model(spark, tmp_path):
    make_stump_model(30.0).save(spark, tmp_path)
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("string").alias("feature")
    )
    with pytest.raises(Exception, match="stopped"):
        DelayClassifier(make_stump_model(99.0).forest, vocabularies=failing_df).save(
            spark, tmp_path
        )
    assert (
        DelayClassifier.load(spark, tmp_path)
        .forest.to_table(spark)
        .first()["threshold"]
        == 30.0
    )


def test_feature_importance_is_assigned_to_split_features():
    assert make_stump_model().forest.importances() == dict.fromkeys(FEATURES, 0) | {
        "dep_delay": 1
    }
    assert sum(
        Forest([Node(**make_stump()[-1])]).importances().values()
    ) == pytest.approx(1)


def test_forms_get_three_class_labels(spark, tiny_dir):
    result_df = serving_steps.label_three_class_predictions(spark, tiny_dir)
    assert_matches_sql(
        result_df.select("form_id"), f"SELECT form_id FROM {ENRICHED_FORMS}", tiny_dir
    )
    assert all(
        label == THREE_CLASSES.labels[prediction]
        for _, prediction, label in collect_sorted_rows(result_df)
    )


def test_saved_forest_has_twenty_full_binary_trees(spark, tiny_dir):
    nodes_by_tree = training_steps.save_model(spark, tiny_dir).groupBy("tree_id")
    tree_sizes = collect_sorted_rows(
        nodes_by_tree.agg(F.count("*"), F.count_if(F.col("node_kind") == "leaf"))
    )
    assert len(tree_sizes) == 20
    assert all(
        node_count == 2 * leaf_count - 1 and leaf_count <= 32
        for _, node_count, leaf_count in tree_sizes
    )


def test_predicted_delay_increases_with_departure_delay(spark, sample_dir):
    for result_df in (
        requests.regress_request_delay(spark, sample_dir),
        serving_steps.regress_delay(spark, sample_dir),
    ):
        rows = collect_sorted_rows(
            result_df.select("dep_delay", "predicted_delay").dropna(subset="dep_delay")
        )
        on_time_median = median(
            predicted for dep_delay, predicted in rows if dep_delay <= 0
        )
        assert -30 < on_time_median < 10
        assert (
            median(predicted for dep_delay, predicted in rows if dep_delay >= 60)
            > on_time_median + 30
        )


def test_predicted_delay_is_finite_for_all_valid_forms(strained, awkward_dir):
    result_df = requests.regress_request_delay(strained, awkward_dir)
    expected_sql = f"SELECT form_id, dep_delay, distance FROM {ENRICHED_FORMS}"
    assert_matches_sql(result_df.drop("predicted_delay"), expected_sql, awkward_dir)
    assert all(math.isfinite(row[-1]) for row in collect_sorted_rows(result_df))


def test_predicted_delay_is_finite_for_all_accepted_messages(spark, awkward_dir):
    result_df = serving_steps.regress_delay(spark, awkward_dir)
    expected_sql = f"SELECT message_id, request_id, dep_delay FROM {ACCEPTED_MESSAGES}"
    assert_matches_sql(result_df.drop("predicted_delay"), expected_sql, awkward_dir)
    assert all(math.isfinite(row[-1]) for row in collect_sorted_rows(result_df))


def test_regression_is_robust_to_outliers_in_training_data(spark, warehouse):
    rows = [
        make_flight(i, dep_delay=float(i), arr_delay=2 * i - 5.0) for i in range(100)
    ]
    outliers = [
        {"dep_delay": 1e5},
        {"arr_delay": 1e9},
        {"dep_delay": -1e308, "arr_delay": 1e308},
        {"distance": 1e200},
    ]
    flights_df = read_complete_flights(
        spark,
        warehouse(flights=rows + [make_flight(100, **outlier) for outlier in outliers]),
    )
    model = fit_delay_regression(flights_df)
    assert model.training_rows == 104

    input_df = flights_df.filter("flight_id = 0").withColumn(
        "dep_delay", F.explode(F.lit([50.0, 45_000.0, 1e308, -1e308]))
    )
    predictions = dict(
        collect_sorted_rows(
            model.predict(input_df, flight_features(), "minutes").select(
                "dep_delay", "minutes"
            )
        )
    )
    assert (predictions[50], predictions[45_000]) == pytest.approx(
        (95, 89_995), rel=1e-3
    )
    assert 1e308 < predictions[1e308] == -predictions[-1e308] < math.inf


def test_risk_model_fits_and_scores_extreme_distances(spark, warehouse):
    rows = [
        make_flight(i, distance=10.0**i, arr_delay=i * (i % 3.0)) for i in range(300)
    ]
    flights_df = read_complete_flights(spark, warehouse(flights=rows))
    model = fit_very_late_risk(flights_df.filter("flight_id < 200"))
    risks = dict(
        collect_sorted_rows(
            model.predict(flights_df, schedule_features(), "risk").select(
                "flight_id", "risk"
            )
        )
    )
    assert model.training_rows == 200
    assert 0 < risks[199] < risks[250] < risks[299] < 1


def test_risk_is_zero_without_very_late_training_flights(spark, warehouse):
    flights_df = read_complete_flights(
        spark, warehouse(flights=[make_flight(i) for i in range(5)])
    )
    assert (
        fit_very_late_risk(flights_df)
        .predict(flights_df, schedule_features(), "risk")
        .first()["risk"]
        == 0
    )


def test_risk_prediction_requires_only_schedule_features(spark, awkward_dir):
    flights_df = read_complete_flights(spark, awkward_dir)
    schedule_df = flights_df.drop(
        "dep_delay", "arr_delay", "weather_delay", "dep_time", "air_time"
    )
    risks_df = fit_very_late_risk(flights_df).predict(
        schedule_df, schedule_features(), "risk"
    )
    assert risks_df.filter(F.col("risk").between(0, 1)).count() == flights_df.count()


def test_least_squares_fit_is_null_when_rank_deficient(spark):
    regressors = {
        "exact": lambda x: x * x,
        "constant": lambda x: 0.1,
        "collinear": lambda x: 0.3 * x + 700,
    }
    rows = [
        (name, 1 + 2 * x + 3 * z(x), x, z(x))
        for name, z in regressors.items()
        for x in map(float, range(40))
    ]
    fits_df = fit_least_squares_by_group(
        spark.createDataFrame(rows, ["key", "y", "x", "z"]), "key", "y", "x", "z"
    )
    null_fit = (40, None, None, None, None)
    assert_rows_equal(
        fits_df,
        [
            ("exact", 40, 1.0, 2.0, 3.0, 0.0),
            ("constant", *null_fit),
            ("collinear", *null_fit),
        ],
    )
