"""End-to-end prediction service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.jobs.publishing import RequestPublisher
from tarmac.jobs.training import train_from_lines
from tarmac.ml.model_folder import ModelFolder
from tarmac.operators.responses import with_status
from tarmac.sources.stores import PredictionAuditLog, ParquetResponseStore
from tarmac.sources.topics import FolderTopic
from tarmac.streaming.runner import StreamConfig, running
from tarmac.streaming.scorer import start_scorer

REJECTED = "REJECTED"


def train_and_serve(
    history_lines: DataFrame, forms: DataFrame, distances: DataFrame, path: str
) -> DataFrame:
    """Train and save a model, publish the forms, score the topic and look up each form's stored response.

    Returns ``form_id``, ``status`` and the stored ``response``. Each form gets a new request id, so it cannot
    overwrite another form's response. Rerunning with the same ``path`` resumes the previous run and reuses
    its saved model.
    """
    spark = forms.sparkSession
    model_path = f"{path}/model"
    topic = FolderTopic(f"{path}/topic")
    store = ParquetResponseStore(spark, f"{path}/responses")
    if ModelFolder(spark, model_path).current() is None:
        train_from_lines(history_lines, model_path)

    publisher = RequestPublisher(spark, distances, topic, f"{path}/publisher")
    publisher.publish(forms.withColumn("request_id", F.lit(None).cast("string")))
    scorer = start_scorer(
        topic.stream(spark),
        model_path,
        [store],
        f"{path}/quarantine",
        StreamConfig(f"{path}/progress"),
    )
    scorer.awaitTermination()

    published_df = publisher.acknowledged.read().select(
        "form_id", F.col("id").alias("request_id")
    )
    rejected_df = publisher.quarantine.read().select(
        "form_id", F.lit(REJECTED).alias("status")
    )
    return (
        with_status(published_df, store.read())
        .drop("request_id")
        .unionByName(rejected_df, allowMissingColumns=True)
    )


def simulate_retraining(
    messages: DataFrame, history_lines: DataFrame, model_path: str, path: str
) -> DataFrame:
    """Hot-swap the model of a running scorer while replaying logged messages.

    Messages from the first half of the log's time range are published and scored while the new model trains.
    The rest are published after it replaces the old model. The scorer is never restarted. Returns every
    prediction with the ``model_version`` that produced it.
    """
    spark = messages.sparkSession
    topic = FolderTopic(f"{path}/topic")
    audit_log = PredictionAuditLog(spark, f"{path}/answers")
    appended_micros = F.unix_micros("appended_at")
    is_first_half = appended_micros <= F.lit(
        messages.agg(F.min(appended_micros) / 2 + F.max(appended_micros) / 2).first()[0]
    )

    config = StreamConfig(f"{path}/progress", interval="200 milliseconds")
    scorer = start_scorer(
        topic.stream(spark),
        model_path,
        [audit_log],
        f"{path}/quarantine",
        config,
        follow_model=True,
    )
    with running(scorer):
        topic.publish(messages.filter(is_first_half))
        train_from_lines(history_lines, model_path)
        topic.publish(messages.filter(~is_first_half))
    return audit_log.read()
