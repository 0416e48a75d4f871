"""Evaluation of the serving model on the flight history and live requests. No models are trained here."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.delay_classes import FOUR_CLASSES
from tarmac.functions.values import is_finite
from tarmac.ml import evaluation
from tarmac.ml.features import CATEGORICAL_FEATURES, request_features
from tarmac.plans.inputs import read_accepted_messages, load_serving_model
from tarmac.sources.warehouse import read_table


def score_flights_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and four class probabilities for each flight."""
    scored = load_serving_model(spark, data_dir).score_flights(
        read_table(spark, data_dir, "flights")
    )
    probabilities = (
        F.col("probabilities")[i].alias(f"probability_{i}")
        for i in range(len(FOUR_CLASSES))
    )
    return scored.select("flight_id", "prediction", *probabilities)


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the majority-class baseline overall, by carrier and by month."""
    slices = {
        "all": F.lit("all"),
        "carrier": F.col("carrier"),
        "month": F.date_format("flight_date", "yyyy-MM"),
    }
    return evaluation.accuracy_by_slice(_score_arrivals(spark, data_dir), slices)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix. On the diagonal, the two share columns are recall and precision."""
    return evaluation.confusion(_score_arrivals(spark, data_dir), len(FOUR_CLASSES))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed frequencies, using ten bins per class."""
    return evaluation.calibration(_score_arrivals(spark, data_dir))


def class_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each class."""
    return evaluation.roc_areas(_score_arrivals(spark, data_dir), len(FOUR_CLASSES))


def serving_skew_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how predictions change with null categorical features, unconverted request weekdays, or both."""
    forest = load_serving_model(spark, data_dir).forest
    baseline_features = request_features()
    no_categories = dict.fromkeys(CATEGORICAL_FEATURES, F.lit(None))
    weekday_shift = {"day_of_week": F.col("day_of_week")}
    scenarios = {
        "no_categories": no_categories,
        "weekday_shift": weekday_shift,
        "both": no_categories | weekday_shift,
    }
    return (
        read_accepted_messages(spark, data_dir)
        .select(
            forest.predict(baseline_features).alias("proper_class"),
            *(
                forest.predict(baseline_features | overrides).alias(name)
                for name, overrides in scenarios.items()
            ),
        )
        .unpivot("proper_class", list(scenarios), "defect", "skewed_class")
        .groupBy("defect", "proper_class", "skewed_class")
        .agg(F.count("*").alias("message_count"))
    )


def explain_request_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each accepted message's predicted class probability into a baseline and feature contributions."""
    explanation = load_serving_model(spark, data_dir).forest.explanation(
        request_features()
    )
    return (
        read_accepted_messages(spark, data_dir)
        .withColumn("why", explanation)
        .select("message_id", "request_id", "why.*")
    )


def _score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    arrivals = read_table(spark, data_dir, "flights").filter(is_finite("arr_delay"))
    return load_serving_model(spark, data_dir).score_flights(arrivals)
