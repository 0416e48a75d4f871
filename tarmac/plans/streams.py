"""Streaming jobs that each run over a warehouse table until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.jobs.service import simulate_retraining, train_and_serve
from tarmac.plans.inputs import score_topic, load_serving_model, get_serving_model_path
from tarmac.sources.locations import open_document_store, open_keyed_store, open_topic
from tarmac.sources.stores import ConsoleSink, DocumentFolder, ParquetResponseStore
from tarmac.sources.warehouse import read_table, stream_table
from tarmac.streaming import monitors
from tarmac.streaming.deduplication import start_deduplication
from tarmac.streaming.polls import start_poll_matching, start_poll_sessions
from tarmac.streaming.route_totals import start_route_totals
from tarmac.streaming.runner import StreamConfig, drain_and_stop
from tarmac.streaming.scorer import start_scorer
from tarmac.workspace import new_run_dir


def score_stream_to_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream into the keyed store and return the latest response per request ID."""
    store = ParquetResponseStore(spark, new_run_dir(spark, "responses"))
    store.start_from(read_table(spark, data_dir, "stored_responses"))
    score_topic(spark, data_dir, [store, ConsoleSink()])
    return store.read()


def score_stream_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream into the document store and return one document per scored message."""
    document_store = DocumentFolder(spark, new_run_dir(spark, "documents"))
    score_topic(spark, data_dir, [document_store, ConsoleSink()])
    return document_store.read()


def fan_out_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to both stores from one scorer and return each request's stored prediction and document count."""
    run_dir = new_run_dir(spark, "fan-out")
    keyed_store = ParquetResponseStore(spark, f"{run_dir}/responses")
    document_store = DocumentFolder(spark, f"{run_dir}/documents")
    score_topic(spark, data_dir, [keyed_store, document_store])
    document_counts = (
        document_store.read()
        .groupBy("request_id")
        .agg(F.count("*").alias("document_count"))
    )
    return (
        keyed_store.read()
        .select("request_id", F.col("prediction").cast("int"))
        .join(document_counts, "request_id", "full")
    )


def live_topic_scoring(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    store: str | None = None,
    documents: str | None = None,
    progress: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Drain the topic with a processing-time trigger, as used in production, and return the keyed store's rows.

    The locations may name a Kafka topic, a Cassandra table and a MongoDB collection; see ``sources.locations``.
    By default the topic is the warehouse's message table, the store is a new directory and no documents are written.
    Pass an earlier call's checkpoint directory as ``progress`` to resume from it and score only new messages.
    """
    run_dir = new_run_dir(spark, "live")
    messages = (
        open_topic(topic).stream(spark) if topic else _stream_messages(spark, data_dir)
    )
    keyed_store = open_keyed_store(spark, store or f"{run_dir}/responses")
    sinks = (
        [keyed_store, open_document_store(spark, documents)]
        if documents
        else [keyed_store]
    )
    stream_config = StreamConfig(
        progress or f"{run_dir}/progress", interval="200 milliseconds"
    )
    query = start_scorer(
        messages,
        get_serving_model_path(data_dir),
        sinks,
        quarantine or f"{run_dir}/quarantine",
        stream_config,
    )
    drain_and_stop(query)
    return keyed_store.read()


def train_and_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service end to end (train, publish, score, store, look up) and return each form's response."""
    responses = train_and_serve(
        history_lines=read_table(spark, data_dir, "history_lines"),
        forms=read_table(spark, data_dir, "request_forms"),
        distances=read_table(spark, data_dir, "route_distances"),
        path=new_run_dir(spark, "service"),
    )
    prediction = F.col("response.prediction").cast("int").alias("prediction")
    return responses.select(
        "form_id", "status", "response.route", "response.distance", prediction
    )


def retrain_while_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain while the scorer is running and return each accepted message's prediction and model version."""
    run_dir = new_run_dir(spark, "retrain")
    load_serving_model(spark, data_dir).save(spark, f"{run_dir}/model")
    messages = read_table(spark, data_dir, "request_messages")
    lines = read_table(spark, data_dir, "history_lines")
    return simulate_retraining(messages, lines, f"{run_dir}/model", run_dir)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected and late messages per ingestion hour."""
    return monitors.start_topic_health(
        _stream_messages(spark, data_dir),
        *_new_output_and_stream_config(spark, "topic-health"),
    ).result()


def stream_hourly_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per hour and predicted class."""
    messages = _stream_messages(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    return monitors.start_hourly_counts(
        messages, model, *_new_output_and_stream_config(spark, "hourly-counts")
    ).result()


def stream_route_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest request and prediction for each carrier and route."""
    messages = _stream_messages(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    return monitors.start_route_board(
        messages, model, *_new_output_and_stream_config(spark, "route-board")
    ).result()


def stream_very_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-hour sliding windows in which an origin airport has a high rate of very late predictions."""
    messages = _stream_messages(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    return monitors.start_very_late_alerts(
        messages, model, *_new_output_and_stream_config(spark, "alerts")
    ).result()


def stream_deduplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request stream by dropping resent messages."""
    return start_deduplication(
        _stream_messages(spark, data_dir),
        *_new_output_and_stream_config(spark, "distinct-requests"),
    ).result()


def stream_poll_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each request's status polls into session windows."""
    polls = stream_table(spark, data_dir, "status_polls")
    return start_poll_sessions(
        polls, *_new_output_and_stream_config(spark, "poll-sessions")
    ).result()


def stream_request_poll_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join requests to status polls and return poll counts and wait times. Unmatched requests have a count of 0."""
    output_path, stream_config = _new_output_and_stream_config(spark, "poll-matches")
    polls = stream_table(spark, data_dir, "status_polls")
    return start_poll_matching(
        _stream_messages(spark, data_dir),
        polls,
        output_path,
        f"{output_path}-events",
        stream_config,
    ).result()


def stream_history_route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of raw history lines into monthly delay totals per route."""
    output_path, stream_config = _new_output_and_stream_config(spark, "route-totals")
    lines = stream_table(spark, data_dir, "history_lines")
    return (
        start_route_totals(
            lines, output_path, f"{output_path}-quarantine", stream_config
        )
        .result()
        .drop("total_arr_delay")
    )


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "request_messages")


def _new_output_and_stream_config(
    spark: SparkSession, job_name: str
) -> tuple[str, StreamConfig]:
    run_dir = new_run_dir(spark, job_name)
    return f"{run_dir}/output", StreamConfig(f"{run_dir}/progress")
