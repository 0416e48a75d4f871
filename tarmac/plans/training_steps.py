"""Training pipeline steps, each runnable independently on the raw history to inspect its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.delay_classes import FOUR_CLASSES
from tarmac.functions.values import route
from tarmac.jobs.training import train_from_lines
from tarmac.ml.categories import Vocabularies
from tarmac.ml.classifier import DelayClassifier
from tarmac.ml.features import CATEGORICAL_FEATURES, flight_features, is_complete
from tarmac.operators.history import HISTORY_COLUMNS, parse_history_records
from tarmac.operators.inspection import (
    paginate,
    count_nulls,
    sample_by_hash,
    find_rows_with_nulls,
)
from tarmac.plans.inputs import load_serving_model
from tarmac.sources.warehouse import read_table
from tarmac.workspace import materialize_table, new_run_dir


def preview_rows(
    spark: SparkSession, data_dir: str, count: int = 20, skip: int = 0
) -> DataFrame:
    """Return the first ``count`` history records after skipping ``skip``.

    Only the leading lines are parsed; the limit grows if too many of them are malformed.
    """
    lines = read_table(spark, data_dir, "history_lines")
    line_limit = 2 * (skip + count) + 1
    while True:
        first_ids = paginate(lines.select("line_id"), ["line_id"], line_limit)
        line_count, last_id = first_ids.agg(F.count("*"), F.max("line_id")).first()
        records = parse_history_records(
            lines.filter(F.col("line_id") <= F.lit(last_id))
        )
        if line_count < line_limit or records.count() >= skip + count:
            return paginate(records, ["line_id"], count, skip)
        line_limit *= 8


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 0.1% sample of the records."""
    return parse_history_records(
        sample_by_hash(read_table(spark, data_dir, "history_lines"), ["line_id"])
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or unparseable values per column."""
    return count_nulls(_read_history_records(spark, data_dir))


def filter_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with missing or unparseable values, along with the affected column names."""
    return find_rows_with_nulls(_read_history_records(spark, data_dir), HISTORY_COLUMNS)


def add_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's route from its origin and destination."""
    return _read_history_records(spark, data_dir).select(
        "line_id", "origin", "dest", route().alias("route")
    )


def bucketize_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize each record's arrival delay into a delay class."""
    return _read_history_records(spark, data_dir).select(
        "line_id", "arr_delay", FOUR_CLASSES.classify().alias("delay_class")
    )


def fit_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the category vocabularies on the complete records."""
    return Vocabularies.fit(
        _read_history_records(spark, data_dir).filter(is_complete())
    ).table


def apply_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each record's four categorical features using vocabularies fitted on the complete records."""
    index_columns = (f"{name}_index" for name in CATEGORICAL_FEATURES)
    return _build_feature_vectors(spark, data_dir).select(
        "line_id", *index_columns, "unseen_features"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each record's feature vector, using NaN for missing numeric values."""
    return _build_feature_vectors(spark, data_dir).select("line_id", "features")


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's prediction, class probabilities and raw class scores for each record."""
    model = load_serving_model(spark, data_dir)
    raw_scores = model.forest.raw_scores("probabilities").alias("raw_scores")
    scored = model.score_flights(_read_history_records(spark, data_dir))
    return scored.select(
        "line_id", "actual_class", "prediction", "probabilities", raw_scores
    )


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the raw history, save and reload it, and return its tree nodes."""
    model_path = new_run_dir(spark, "model")
    train_from_lines(read_table(spark, data_dir, "history_lines"), model_path)
    model = DelayClassifier.load(spark, model_path)
    return model.forest.to_table(spark).withColumn(
        "model_version", F.lit(model.version)
    )


def _read_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_history_records(read_table(spark, data_dir, "history_lines"))


def _build_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    records = materialize_table(_read_history_records(spark, data_dir))
    return Vocabularies.fit(records.filter(is_complete())).assemble(
        records, flight_features()
    )
