"""Queries for labels, vocabularies, feature vectors and feature drift in live requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.delay_classes import FOUR_CLASSES
from tarmac.functions.values import bin_index, null_if_not_finite, route
from tarmac.ml.categories import Vocabularies, unpivot_categories
from tarmac.ml.evaluation import stability_indexes
from tarmac.ml.features import (
    TRAINING_COLUMNS,
    Features,
    categorical_features,
    flight_features,
    request_features,
)
from tarmac.plans.inputs import (
    read_accepted_messages,
    read_complete_flights,
    read_enriched_forms,
)
from tarmac.sources.tables import FolderTable
from tarmac.sources.warehouse import read_table
from tarmac.workspace import new_run_dir

_DRIFT_EDGES = {
    "dep_delay": (-15, 0, 15, 30, 60),
    "distance": (1, 250, 500, 1000, 2000),
}


def bucketize_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's route and arrival delay class (the classifier's training label)."""
    return (
        read_table(spark, data_dir, "flights")
        .select(
            "flight_id",
            route().alias("route"),
            FOUR_CLASSES.classify().alias("delay_class"),
        )
        .withColumn("delay_label", FOUR_CLASSES.label("delay_class"))
    )


def category_vocabularies(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Fit and save the carrier, origin, destination and route vocabularies, overwriting any at ``path``."""
    vocabularies = Vocabularies.fit(read_table(spark, data_dir, "flights")).table
    return FolderTable(
        spark, path or new_run_dir(spark, "vocabularies"), vocabularies.schema
    ).replace(vocabularies)


def training_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay class and nine-element feature vector for each flight with complete training data."""
    flights = read_complete_flights(spark, data_dir).select(
        "flight_id", *TRAINING_COLUMNS
    )
    vectors = Vocabularies.fit(flights).assemble(flights, flight_features())
    return vectors.select(
        "flight_id", FOUR_CLASSES.classify().alias("delay_class"), "features"
    )


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode request forms with the training vocabularies and count each form's out-of-vocabulary values."""
    vocabularies = Vocabularies.fit(read_complete_flights(spark, data_dir))
    vectors = vocabularies.assemble(
        read_enriched_forms(spark, data_dir), request_features()
    )
    return vectors.select("form_id", "features", "unseen_features")


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carriers, airports and routes that appear in request forms but not in the flight history."""
    requested = (
        unpivot_categories(
            read_table(spark, data_dir, "request_forms"),
            categorical_features(),
            ["received_at"],
        )
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("form_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    carrier_routes = (
        read_table(spark, data_dir, "flights")
        .select("carrier", "origin", "dest")
        .distinct()
    )
    return requested.join(
        unpivot_categories(carrier_routes, categorical_features()).distinct(),
        ["feature", "category"],
        "left_anti",
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the flight history and the request topic."""
    flights = read_table(spark, data_dir, "flights")
    requests = read_accepted_messages(spark, data_dir)
    return stability_indexes(
        flights,
        _drift_bins(flight_features()),
        requests,
        _drift_bins(request_features()),
    )


def _drift_bins(features: Features) -> dict[str, Column]:
    return {
        **{
            name: bin_index(null_if_not_finite(features[name]), edges)
            for name, edges in _DRIFT_EDGES.items()
        },
        "day_of_week": features["day_of_week"].cast("bigint"),
        **{name: features[name] for name in ("carrier", "origin", "dest")},
    }
