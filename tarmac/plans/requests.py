"""Queries that validate, publish and score prediction requests and inspect the request topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import MICROS_PER_HOUR, to_model_weekday
from tarmac.functions.values import is_finite, is_not_null
from tarmac.jobs.batch_scoring import score_daily_requests, predict_delay_minutes
from tarmac.jobs.publishing import RequestPublisher, replay_unanswered
from tarmac.ml.regression import fit_delay_regression
from tarmac.operators.distances import ROUTE_KEY
from tarmac.operators.ordered import greatest, aggregate_over_periods, total
from tarmac.operators.ranking import find_frequent_items
from tarmac.operators.requests import (
    decode_messages,
    validate_forms,
    get_rejected_messages,
)
from tarmac.plans.inputs import (
    read_accepted_messages,
    read_complete_flights,
    load_serving_model,
)
from tarmac.sources.tables import FolderTable
from tarmac.sources.topics import FolderTopic
from tarmac.sources.warehouse import read_table
from tarmac.workspace import materialize, materialize_table, new_run_dir


def validate_request_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's parsed values, calendar features and validation result."""
    return validate_forms(read_table(spark, data_dir, "request_forms")).select(
        "form_id",
        "dep_delay",
        "flight_date",
        "day_of_year",
        "day_of_month",
        "day_of_week",
        to_model_weekday().cast("int").alias("model_day_of_week"),
        "verdict",
    )


def publish_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish submitted forms to the topic and return the issued requests with their IDs and JSON messages."""
    run_dir = new_run_dir(spark, "publish")
    distances = read_table(spark, data_dir, "route_distances")
    publisher = RequestPublisher(
        spark, distances, FolderTopic(f"{run_dir}/topic"), run_dir
    )
    publisher.publish(read_table(spark, data_dir, "request_forms"))
    return publisher.issued.read()


def daily_batch_predictions(
    spark: SparkSession, data_dir: str, iso_date: str | None = None
) -> DataFrame:
    """Return labelled predictions for forms received on ``iso_date``, or on all dates if it is omitted."""
    forms = read_table(spark, data_dir, "request_forms")
    distances = read_table(spark, data_dir, "route_distances")
    return score_daily_requests(
        forms,
        distances,
        load_serving_model(spark, data_dir),
        new_run_dir(spark, "daily"),
        iso_date,
    )


def regress_request_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each form's arrival delay in minutes using a regression fitted on historical flights."""
    run_dir = new_run_dir(spark, "regression")
    fit_delay_regression(read_complete_flights(spark, data_dir)).save(
        spark, f"{run_dir}/model"
    )
    forms = read_table(spark, data_dir, "request_forms")
    distances = read_table(spark, data_dir, "route_distances")
    predictions = predict_delay_minutes(
        forms, distances, f"{run_dir}/model", f"{run_dir}/quarantine"
    )
    return predictions.select("form_id", "dep_delay", "distance", "predicted_delay")


def request_route_track_record(
    spark: SparkSession, data_dir: str, lookback_hours: int = 720
) -> DataFrame:
    """Compute point-in-time route delay statistics per form, excluding later flights to prevent data leakage."""
    forms = read_table(spark, data_dir, "request_forms").select(
        "form_id", *ROUTE_KEY, "received_at"
    )
    received_micros = F.unix_micros("received_at")
    time_bounds = forms.agg(
        F.min(received_micros) - lookback_hours * MICROS_PER_HOUR,
        F.max(received_micros),
    ).first()
    min_time, max_time = (F.timestamp_micros(F.lit(micros)) for micros in time_bounds)
    arrivals = materialize(
        read_table(spark, data_dir, "flights")
        .filter(
            is_not_null(*ROUTE_KEY)
            & is_finite("arr_delay")
            & F.col("crs_arr_time").between(min_time, max_time)
        )
        .groupBy(*ROUTE_KEY, "crs_arr_time")
        .agg(
            F.count("*").alias("flights"),
            F.sum("arr_delay").alias("minutes"),
            F.max("flight_id").alias("flight_id"),
            F.max_by("arr_delay", "flight_id").alias("arr_delay"),
        )
    )
    lookback_stats = aggregate_over_periods(
        periods=forms,
        events=arrivals,
        keys=ROUTE_KEY,
        period_end=received_micros,
        event_time=F.unix_micros("crs_arr_time"),
        length=lookback_hours * MICROS_PER_HOUR,
        recent_flights=total("flights"),
        recent_minutes=total("minutes"),
        latest=greatest(F.struct("crs_arr_time", "flight_id", "arr_delay")),
    )
    return lookback_stats.select(
        "form_id",
        "recent_flights",
        F.try_divide("recent_minutes", "recent_flights").alias("mean_arr_delay"),
        F.col("latest.flight_id").alias("last_flight_id"),
        F.col("latest.arr_delay").alias("last_arr_delay"),
    )


def decode_request_messages(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Decode every topic message into typed columns with a validation result, and quarantine rejected messages."""
    decoded = materialize_table(
        decode_messages(read_table(spark, data_dir, "request_messages"))
    )
    rejected = get_rejected_messages(decoded)
    FolderTable(
        spark, quarantine_path or new_run_dir(spark, "quarantine"), rejected.schema
    ).replace(rejected)
    return decoded.drop("appended_at", "payload")


def pending_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with no stored response and publish the latest message for each to a replay topic."""
    return replay_unanswered(
        messages=read_table(spark, data_dir, "request_messages"),
        responses=read_table(spark, data_dir, "stored_responses"),
        polls=read_table(spark, data_dir, "status_polls"),
        replay_topic=FolderTopic(new_run_dir(spark, "replay")),
    )


def approx_popular_request_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return routes that account for at least ``min_share`` of the request topic, with approximate counts."""
    popular = find_frequent_items(
        read_accepted_messages(spark, data_dir).filter(is_not_null(*ROUTE_KEY)),
        ROUTE_KEY,
        min_share,
    )
    return popular.withColumnRenamed("estimate", "request_estimate")
