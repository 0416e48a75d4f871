"""Tests for serving models saved by native MLlib jobs and exporting models in MLlib format."""

import math

import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array

from tarmac.ml.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, flight_features
from tarmac.ml.mllib_folder import ARTIFACTS, MllibModel, save_for_mllib
from tarmac.operators.responses import DOCUMENT_NAMES
from tarmac.plans.inputs import read_complete_flights, load_serving_model
from tarmac.sources.tables import FolderTable
from tarmac.sources.warehouse import stream_table
from tarmac.streaming.runner import StreamConfig
from tarmac.streaming.scorer import serve_mllib_model
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.made_up import message, make_stump

SPLITS, *VOCABULARIES, FEATURE_ORDER, FOREST = ARTIFACTS


@pytest.mark.parametrize("knows_categories", [True, False])
def test_imported_model_matches_mllib_scores(
    spark, tiny_dir, tmp_path, knows_categories
):
    flights_df = read_complete_flights(spark, tiny_dir)
    feature_columns = (
        column.alias(DOCUMENT_NAMES[name]) for name, column in flight_features().items()
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, 0, 20, math.inf], inputCol="arr_delay", outputCol="label"
    )
    bucketizer.save(f"{tmp_path}/{SPLITS}")
    training_df = bucketizer.transform(
        flights_df.select("flight_id", "arr_delay", *feature_columns)
    )
    for name, artifact in zip(CATEGORICAL_FEATURES, VOCABULARIES):
        indexer = StringIndexer(
            inputCol=DOCUMENT_NAMES[name], outputCol=f"{name}_number"
        ).fit(training_df)
        indexer.save(f"{tmp_path}/{artifact}")
        training_df = indexer.transform(training_df)
    input_columns = [
        *(f"{name}_number" for name in CATEGORICAL_FEATURES),
        *(DOCUMENT_NAMES[name] for name in reversed(NUMERIC_FEATURES)),
    ]
    assembler = VectorAssembler(inputCols=input_columns, outputCol="features")
    assembler.save(f"{tmp_path}/{FEATURE_ORDER}")
    training_df = assembler.transform(training_df)
    training_df = (
        training_df if knows_categories else training_df.withMetadata("features", {})
    )
    forest = RandomForestClassifier(maxBins=5000, seed=1).fit(training_df)
    forest.save(f"{tmp_path}/{FOREST}")

    model = MllibModel.load(spark, tmp_path)
    assert model.splits == (0, 20)
    scored_df = model.score_requests(
        flights_df.withColumn("day_of_week", flights_df.day_of_week - 1)
    )
    mllib_scored_df = forest.transform(training_df).select(
        "flight_id", "route_number", vector_to_array("rawPrediction")
    )
    assert_rows_equal(
        scored_df.select("flight_id", "indexes.route", "raw_scores"),
        collect_sorted_rows(mllib_scored_df),
    )


def test_exported_forest_loads_in_mllib_with_matching_scores(spark, tiny_dir, tmp_path):
    model = load_serving_model(spark, tiny_dir)
    flights_df = read_complete_flights(spark, tiny_dir)
    save_for_mllib(spark, model.forest, model.classes.splits, tmp_path)
    scored_df = MllibModel.load(spark, tmp_path).score_requests(
        flights_df.withColumn("day_of_week", flights_df.day_of_week - 1)
    )
    features_sql = ", ".join(
        [*NUMERIC_FEATURES, *(f"indexes.{name}" for name in CATEGORICAL_FEATURES)]
    ).replace("week", "week + 1")
    features_df = scored_df.selectExpr("flight_id", f"array({features_sql}) AS values")
    mllib_scored_df = RandomForestClassificationModel.load(
        f"{tmp_path}/{FOREST}"
    ).transform(features_df.withColumn("Features_vec", array_to_vector("values")))
    expected = collect_sorted_rows(
        mllib_scored_df.select("flight_id", vector_to_array("rawPrediction"))
    )
    assert_rows_equal(scored_df.select("flight_id", "raw_scores"), expected)


def test_from_newest_skips_backlog_on_first_start_only(spark, warehouse, tmp_path):
    data_dir = warehouse(
        forest_nodes=make_stump(), request_messages=[message(1, "old")]
    )
    model = load_serving_model(spark, data_dir)
    save_for_mllib(spark, model.forest, model.classes.splits, tmp_path / "model")

    def run_scorer():
        paths = (tmp_path / name for name in ("model", "responses", "quarantine"))
        messages_df = stream_table(spark, data_dir, "request_messages")
        return serve_mllib_model(
            messages_df, *paths, StreamConfig(tmp_path / "progress"), from_newest=True
        ).result()

    assert run_scorer().isEmpty()
    warehouse(request_messages=[message(2, "new", DepDelay=90.0), message(3, None)])
    assert_rows_equal(
        run_scorer().select("request_id", "prediction", "raw_scores"),
        [("new", 3, [0.0, 0.0, 0.0, 1.0])],
    )
    assert_rows_equal(
        FolderTable(spark, tmp_path / "quarantine").read().select("message_id"), [(3,)]
    )


def test_scorer_fails_fast_on_missing_artifact(spark, tiny_dir, tmp_path):
    Bucketizer(splits=[-math.inf, 0, math.inf]).save(f"{tmp_path}/{SPLITS}")
    messages_df = stream_table(spark, tiny_dir, "request_messages")
    stream_config = StreamConfig(tmp_path / "progress")
    with pytest.raises(FileNotFoundError, match=FEATURE_ORDER):
        serve_mllib_model(
            messages_df,
            tmp_path,
            tmp_path / "responses",
            tmp_path / "quarantine",
            stream_config,
        )
    assert not (tmp_path / "progress").exists()
