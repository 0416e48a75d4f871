"""Publish submitted forms as request messages and replay unanswered requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.values import zero_if_null
from tarmac.operators.requests import (
    get_accepted_requests,
    decode_messages,
    encode_requests,
    enrich_forms,
    get_rejected_forms,
    with_request_metadata,
)
from tarmac.operators.responses import OK
from tarmac.schemas import TABLE_SCHEMAS
from tarmac.sources.tables import MicroBatch, FolderTable
from tarmac.sources.topics import Topic
from tarmac.streaming.runner import StreamConfig, start
from tarmac.workspace import materialize_table

_ISSUED_SCHEMA = """form_id bigint, request_id string, request_time timestamp, dep_delay double, carrier string,
    flight_date string, origin string, dest string, flight_num string, distance double, day_of_year int,
    day_of_month int, day_of_week int, message string"""


class RequestPublisher:
    """Parses and enriches forms, adds request metadata, and publishes the serialized requests to the topic.

    Maintains three tables under ``path``. A request is written to ``issued`` before it is sent and to
    ``acknowledged`` afterwards, so delivery is at-least-once: a retry after a failure may resend a message,
    but always with the same id. Forms with an unparseable date are written to ``quarantine``.
    """

    def __init__(
        self, spark: SparkSession, distances: DataFrame, topic: Topic, path: str
    ) -> None:
        self._distances = distances
        self._topic = topic
        self._path = path
        self.issued = FolderTable(spark, f"{path}/issued", _ISSUED_SCHEMA)
        self.acknowledged = FolderTable(
            spark, f"{path}/acknowledged", "form_id bigint, status string, id string"
        )
        self.quarantine = FolderTable(
            spark, f"{path}/quarantine", TABLE_SCHEMAS["request_forms"]
        )

    def publish(
        self, forms: DataFrame, interval: str | None = None
    ) -> StreamingQuery | None:
        """Publish a batch of forms, skipping those already processed, or start a query for streaming input."""
        if forms.isStreaming:
            return start(
                forms,
                self._publish_batch,
                StreamConfig(f"{self._path}/progress", interval),
            )
        processed_ids = (
            self.issued.read()
            .select("form_id")
            .union(self.quarantine.read().select("form_id"))
        )
        self._issue(forms.join(processed_ids, "form_id", "left_anti"))
        self._send(
            self.issued.read().join(self.acknowledged.read(), "form_id", "left_anti")
        )
        return None

    def _publish_batch(self, forms: DataFrame, batch: MicroBatch) -> None:
        if not self.acknowledged.holds(batch):
            self._send(self._issue(forms, batch), batch)

    def _issue(self, forms: DataFrame, batch: MicroBatch | None = None) -> DataFrame:
        self.quarantine.append(get_rejected_forms(forms), batch)
        return self.issued.append(
            encode_requests(
                with_request_metadata(enrich_forms(forms, self._distances))
            ),
            batch,
        )

    def _send(self, requests: DataFrame, batch: MicroBatch | None = None) -> None:
        self._topic.publish(
            requests.select(
                F.col("form_id").alias("message_id"), F.col("message").alias("payload")
            )
        )
        acks = requests.select(
            "form_id", F.lit(OK).alias("status"), F.col("request_id").alias("id")
        )
        self.acknowledged.append(acks, batch)


def replay_unanswered(
    messages: DataFrame, responses: DataFrame, polls: DataFrame, replay_topic: Topic
) -> DataFrame:
    """Republish the latest message for each request that has no stored response.

    Returns those requests with their message counts and client polling statistics.
    """
    message_stats = (
        get_accepted_requests(decode_messages(messages))
        .groupBy("request_id")
        .agg(
            F.count("*").alias("message_count"),
            F.max("message_id").alias("replay_message_id"),
            F.min("appended_at").alias("first_appended_at"),
        )
    )
    poll_stats = polls.groupBy("request_id").agg(
        F.count("*").alias("poll_count"), F.max("polled_at").alias("last_polled_at")
    )
    backlog = materialize_table(
        message_stats.join(responses, "request_id", "left_anti")
        .join(poll_stats, "request_id", "left")
        .withColumn("poll_count", zero_if_null("poll_count"))
    )
    replay_ids = backlog.select(F.col("replay_message_id").alias("message_id"))
    replay_topic.publish(messages.join(replay_ids, "message_id", "left_semi"))
    return backlog
