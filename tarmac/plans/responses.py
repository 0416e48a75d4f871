"""Response store queries: lookups, prediction evaluation, rescoring and archiving."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import to_utc_date
from tarmac.functions.delay_classes import FOUR_CLASSES
from tarmac.functions.values import is_finite, is_not_null
from tarmac.jobs.archiving import archive_responses
from tarmac.jobs.batch_scoring import rescore_store
from tarmac.operators.ordered import with_next_event
from tarmac.operators.responses import find_responses, with_envelope, with_status
from tarmac.plans.inputs import load_serving_model
from tarmac.sources.stores import ParquetResponseStore
from tarmac.sources.warehouse import read_table
from tarmac.workspace import new_run_dir


def lookup_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored responses for all polled request IDs."""
    return find_responses(
        read_table(spark, data_dir, "stored_responses"),
        read_table(spark, data_dir, "status_polls"),
    )


def request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply to each status poll: OK with the stored prediction, or WAIT."""
    polls = with_status(
        read_table(spark, data_dir, "status_polls"),
        read_table(spark, data_dir, "stored_responses"),
    )
    prediction = F.col("response.prediction").cast("int").alias("prediction")
    return with_envelope(polls).select(
        "request_id", "polled_at", "status", prediction, "envelope"
    )


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of stored responses for each predicted class."""
    counts = (
        read_table(spark, data_dir, "stored_responses")
        .groupBy(F.col("prediction").cast("int"))
        .count()
    )
    # The class is stored as one byte, so collect_list holds at most 257 entries, including null.
    class_counts = F.collect_list(F.struct("prediction", "count")).alias("classes")
    with_total = counts.agg(class_counts, F.sum("count").alias("all")).select(
        "all", F.inline("classes")
    )
    return with_total.select(
        "prediction",
        FOUR_CLASSES.label("prediction").alias("delay_label"),
        F.col("count").alias("response_count"),
        (F.col("count") / F.col("all")).alias("share"),
    )


def stored_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored prediction with the first flight after its request for the same carrier, route and date."""
    join_keys = ["carrier", "origin", "dest", "flight_date"]
    responses = (
        read_table(spark, data_dir, "stored_responses")
        .withColumn("flight_date", to_utc_date("flight_date"))
        .select(
            *join_keys,
            F.col("search_timestamp").alias("time"),
            "request_id",
            F.col("prediction").cast("int"),
        )
    )
    last_loaded_first = F.struct(F.bitwise_not("flight_id"), "flight_id", "arr_delay")
    flights = (
        read_table(spark, data_dir, "flights")
        .filter(is_not_null(*join_keys, "crs_dep_time") & is_finite("arr_delay"))
        .select(
            *join_keys,
            F.col("crs_dep_time").alias("time"),
            last_loaded_first.alias("flight"),
        )
    )
    matched = with_next_event(responses, flights, join_keys, "time", "flight")
    matched = matched.select(
        "request_id", "prediction", "flight.flight_id", "flight.arr_delay"
    )
    return matched.withColumn("actual_class", FOUR_CLASSES.classify()).withColumn(
        "is_correct", F.col("prediction") == F.col("actual_class")
    )


def rescore_stored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a working copy of the store with the serving model and return the old and new predictions."""
    store = ParquetResponseStore(spark, new_run_dir(spark, "responses"))
    store.start_from(read_table(spark, data_dir, "stored_responses"))
    rescored = rescore_store(store, load_serving_model(spark, data_dir))
    return rescored.select(
        "request_id",
        "old_prediction",
        F.col("prediction").alias("new_prediction"),
        "changed",
    )


def archive_past_responses(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.datetime = datetime.datetime(2024, 10, 1),
) -> DataFrame:
    """Archive responses for flights before ``cutoff`` from a copy of the store and return every response's location."""
    run_dir = new_run_dir(spark, "archiving")
    responses = read_table(spark, data_dir, "stored_responses")
    ParquetResponseStore(spark, f"{run_dir}/responses").start_from(responses)
    store, archive = archive_responses(
        spark, f"{run_dir}/responses", f"{run_dir}/archive", cutoff
    )
    archived = archive.read().withColumn("kept_in", F.lit("archive"))
    combined = archived.unionByName(
        store.read().withColumn("kept_in", F.lit("store")), allowMissingColumns=True
    )
    return combined.select(
        "request_id", "kept_in", "archive_month", *responses.drop("request_id").columns
    )
