"""Streaming inference: score request messages and write the predictions to sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.ml.classifier import DelayClassifier
from tarmac.ml.mllib_folder import ARTIFACTS, MllibModel, find_missing_artifacts
from tarmac.ml.model_folder import ModelFolder
from tarmac.operators.requests import (
    get_accepted_requests,
    decode_messages,
    get_rejected_messages,
)
from tarmac.sources.stores import PredictionSink, ResponseLog
from tarmac.sources.tables import MicroBatch, FolderTable
from tarmac.streaming.runner import StreamConfig, TableJob, skip_backlog, start
from tarmac.workspace import cached


def start_scorer(
    messages: DataFrame,
    model_path: str,
    sinks: Sequence[PredictionSink],
    quarantine_path: str,
    config: StreamConfig,
    follow_model: bool = False,
    from_newest: bool = False,
) -> StreamingQuery:
    """Score a stream of request messages and write the predictions to every sink.

    All sinks share one query, so each message is decoded and scored once, and a failing sink stops the
    job instead of silently falling behind. Messages that cannot be scored are quarantined.

    The model, which may be a directory of MLlib artifacts, is loaded once at startup. With ``follow_model``, the
    scorer also hot-reloads newly saved versions between batches; ``model_version`` tells the sinks which version
    produced each prediction. The first run starts at the earliest message, or after the latest if ``from_newest``
    is set. Later runs resume from the checkpoint.
    """
    spark = messages.sparkSession
    model_store, quarantine = ModelFolder(spark, model_path), FolderTable(
        spark, quarantine_path
    )
    is_mllib = len(find_missing_artifacts(spark, model_path)) < len(ARTIFACTS)
    model = (MllibModel if is_mllib else DelayClassifier).load(spark, model_path)
    if from_newest:
        skip_backlog(messages, config)

    def score_batch(decoded_df: DataFrame, batch: MicroBatch) -> None:
        nonlocal model
        if (
            follow_model
            and (saved_model := model_store.current())
            and saved_model.version != model.version
        ):
            model = DelayClassifier.load(spark, model_path)
        scored_df = model.score_requests(decoded_df).withColumn(
            "model_version", F.lit(model.version)
        )
        with cached(scored_df):
            rejected_df = get_rejected_messages(scored_df)
            if batch.number == 0 or not rejected_df.isEmpty():
                quarantine.append(rejected_df, batch)
            for sink in sinks:
                sink.write(get_accepted_requests(scored_df), batch)

    return start(decode_messages(messages), score_batch, config)


def serve_mllib_model(
    messages: DataFrame,
    model_path: str,
    path: str,
    quarantine_path: str,
    config: StreamConfig,
    from_newest: bool = False,
) -> TableJob:
    """Score messages with saved MLlib artifacts and log every response to ``path`` with its raw class scores."""
    if missing := find_missing_artifacts(messages.sparkSession, model_path):
        raise FileNotFoundError(
            f"{model_path} is no MLlib model: it lacks {', '.join(missing)}."
        )
    response_log = ResponseLog(messages.sparkSession, path)
    query = start_scorer(
        messages,
        model_path,
        [response_log],
        quarantine_path,
        config,
        from_newest=from_newest,
    )
    return TableJob(query, response_log.table)
