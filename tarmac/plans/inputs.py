"""Warehouse inputs shared by the query modules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.ml.classifier import DelayClassifier
from tarmac.ml.features import is_complete
from tarmac.operators.requests import (
    get_accepted_requests,
    decode_messages,
    enrich_forms,
)
from tarmac.sources.stores import PredictionSink
from tarmac.sources.warehouse import read_table, stream_table, get_table_path
from tarmac.streaming.runner import StreamConfig
from tarmac.streaming.scorer import start_scorer
from tarmac.workspace import new_run_dir


def read_complete_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights").filter(is_complete())


def read_enriched_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_forms(
        read_table(spark, data_dir, "request_forms"),
        read_table(spark, data_dir, "route_distances"),
    )


def read_accepted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_accepted_requests(
        decode_messages(read_table(spark, data_dir, "request_messages"))
    )


def get_serving_model_path(data_dir: str) -> str:
    return get_table_path(data_dir, "forest_nodes")


def load_serving_model(spark: SparkSession, data_dir: str) -> DelayClassifier:
    return DelayClassifier.load(spark, get_serving_model_path(data_dir))


def score_topic(
    spark: SparkSession, data_dir: str, sinks: Sequence[PredictionSink]
) -> None:
    """Run the streaming scorer with the serving model until all available topic messages are processed."""
    run_dir = new_run_dir(spark, "scorer")
    messages = stream_table(spark, data_dir, "request_messages")
    model_path = get_serving_model_path(data_dir)
    stream_config = StreamConfig(f"{run_dir}/progress")
    start_scorer(
        messages, model_path, sinks, f"{run_dir}/quarantine", stream_config
    ).awaitTermination()
