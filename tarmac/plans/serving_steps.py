"""Serving pipeline steps from submitted form to stored response, each runnable in isolation for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.delay_classes import FOUR_CLASSES, THREE_CLASSES
from tarmac.jobs.publishing import RequestPublisher
from tarmac.ml.classifier import DelayClassifier
from tarmac.ml.features import request_features
from tarmac.ml.forest_training import fit_classifier
from tarmac.ml.regression import fit_delay_regression
from tarmac.operators.distances import ROUTE_KEY, with_distance
from tarmac.operators.requests import (
    get_accepted_requests,
    decode_messages,
    encode_requests,
    with_request_metadata,
    parse_forms,
)
from tarmac.operators.responses import (
    KEYED_NAMES,
    to_documents,
    to_responses,
    from_documents,
)
from tarmac.plans.inputs import (
    read_accepted_messages,
    read_complete_flights,
    read_enriched_forms,
    score_topic,
    load_serving_model,
)
from tarmac.schemas import MESSAGE_FIELDS, TABLE_SCHEMAS
from tarmac.sources.stores import (
    PredictionAuditLog,
    ConsoleSink,
    DocumentFolder,
    ParquetResponseStore,
)
from tarmac.sources.tables import FolderTable
from tarmac.sources.topics import FolderTopic
from tarmac.sources.warehouse import read_table, stream_table
from tarmac.streaming.runner import StreamConfig, TableJob, start
from tarmac.workspace import materialize, new_run_dir


def coerce_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's six fields, with the delay and flight date parsed to numeric and date types."""
    parsed_forms = parse_forms(read_table(spark, data_dir, "request_forms"))
    return parsed_forms.select(
        "form_id", "dep_delay", "carrier", "flight_date", *ROUTE_KEY, "flight_num"
    )


def add_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each form's day of year, day of month and day of week (Monday is 0)."""
    parsed_forms = parse_forms(read_table(spark, data_dir, "request_forms"))
    return parsed_forms.select(
        "form_id", "flight_date", "day_of_year", "day_of_month", "day_of_week"
    )


def enrich_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each form's route distance, defaulting to 0 for unknown routes."""
    forms = read_table(spark, data_dir, "request_forms").select("form_id", *ROUTE_KEY)
    return with_distance(forms, read_table(spark, data_dir, "route_distances"))


def stamp_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's request ID (supplied or generated) and request timestamp."""
    requests = with_request_metadata(read_table(spark, data_dir, "request_forms"))
    return materialize(requests.select("form_id", "request_id", "request_time"))


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid form to a JSON message without publishing it."""
    return materialize(
        encode_requests(
            with_request_metadata(read_enriched_forms(spark, data_dir))
        ).select("form_id", "message")
    )


def publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forms as a stream and return the client acknowledgements."""
    run_dir = new_run_dir(spark, "publish-stream")
    distances = read_table(spark, data_dir, "route_distances")
    publisher = RequestPublisher(
        spark, distances, FolderTopic(f"{run_dir}/topic"), run_dir
    )
    publisher.publish(stream_table(spark, data_dir, "request_forms")).awaitTermination()
    return publisher.acknowledged.read()


def read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the request topic into an archive table and return all archived messages."""
    run_dir = new_run_dir(spark, "topic-archive")
    archive = FolderTable(
        spark, f"{run_dir}/messages", TABLE_SCHEMAS["request_messages"]
    )
    messages = stream_table(spark, data_dir, "request_messages")
    start(
        messages, archive.append, StreamConfig(f"{run_dir}/progress")
    ).awaitTermination()
    return archive.read()


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its 17 schema fields, all of which are null for malformed messages."""
    decoded = decode_messages(read_table(spark, data_dir, "request_messages"))
    return decoded.select("message_id", *(field.column for field in MESSAGE_FIELDS))


def flatten_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each accepted message to the eleven fields passed to the scorer."""
    return read_accepted_messages(spark, data_dir).drop("appended_at", "flight_num")


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the serving model, then use it to predict each valid form's class."""
    model_path = new_run_dir(spark, "model")
    load_serving_model(spark, data_dir).save(spark, model_path)
    model = DelayClassifier.load(spark, model_path)
    return model.score_requests(read_enriched_forms(spark, data_dir)).select(
        "form_id", "prediction"
    )


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the model directly to the stream and return a 13-column prediction for each accepted message."""
    run_dir = new_run_dir(spark, "predictions")
    messages = stream_table(spark, data_dir, "request_messages")
    scored = load_serving_model(spark, data_dir).score_requests(
        get_accepted_requests(decode_messages(messages))
    )
    predictions = from_documents(to_documents(scored)).drop("message_id")
    table = FolderTable(spark, f"{run_dir}/output", predictions.schema)
    return TableJob(
        start(predictions, table.append, StreamConfig(f"{run_dir}/progress")), table
    ).result()


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop intermediate columns from scored messages to produce records for the document store."""
    return to_documents(_score_messages(spark, data_dir))


def conform_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast scored messages to the keyed store's narrower column types."""
    return to_responses(_score_messages(spark, data_dir))


def rename_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the ``conform_response`` columns to match the keyed database schema."""
    return conform_response(spark, data_dir).withColumnsRenamed(KEYED_NAMES)


def sink_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scored stream into an empty keyed store and return its contents."""
    store = ParquetResponseStore(spark, new_run_dir(spark, "responses"))
    score_topic(spark, data_dir, [store])
    return store.read()


def sink_document_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scored stream to a document store and return the document count and message ID range per request."""
    store = DocumentFolder(spark, new_run_dir(spark, "documents"))
    score_topic(spark, data_dir, [store])
    return (
        store.read()
        .groupBy("request_id")
        .agg(
            F.count("*").alias("document_count"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
        )
    )


def sink_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the first predictions of each micro-batch and count all predictions by class."""
    audit_log = PredictionAuditLog(spark, new_run_dir(spark, "answers"))
    score_topic(spark, data_dir, [ConsoleSink(), audit_log])
    return (
        audit_log.read().groupBy("prediction").agg(F.count("*").alias("answer_count"))
    )


def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored responses."""
    return read_table(spark, data_dir, "stored_responses")


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored prediction to the label shown on the prediction page."""
    label = FOUR_CLASSES.label("prediction").alias("delay_label")
    return scan_responses(spark, data_dir).select(
        "request_id", F.col("prediction").cast("int"), label
    )


def label_three_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid forms with a three-class model trained on historical flights and add the batch page's labels."""
    model = fit_classifier(read_complete_flights(spark, data_dir), THREE_CLASSES)
    label = model.classes.label("prediction").alias("delay_label")
    return model.score_requests(read_enriched_forms(spark, data_dir)).select(
        "form_id", "prediction", label
    )


def regress_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each accepted message's arrival delay in minutes using a regression fitted on historical flights."""
    model = fit_delay_regression(read_complete_flights(spark, data_dir))
    predictions = model.predict(
        materialize(read_accepted_messages(spark, data_dir)),
        request_features(),
        "predicted_delay",
    )
    return predictions.select(
        "message_id", "request_id", "dep_delay", "predicted_delay"
    )


def _score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_serving_model(spark, data_dir).score_requests(
        read_accepted_messages(spark, data_dir)
    )
