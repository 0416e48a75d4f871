"""The request topic, backed by Kafka in production or by a directory when no broker is available.

Both return ``message_id``, ``appended_at`` and ``payload`` columns and provide at-least-once delivery.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schemas import TABLE_SCHEMAS
from tarmac.sources.warehouse import MAX_BATCH_BYTES

_PARTITION_BITS = 16
_MAX_BATCH_MESSAGES = 200_000_000


class Topic(Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``payload`` as UTF-8, without a key. ``message_id`` gives the producer's order."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files."""

    path: str

    def publish(self, messages: DataFrame) -> None:
        timestamped_df = messages.select(
            "message_id", F.current_timestamp().alias("appended_at"), "payload"
        )
        timestamped_df.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TABLE_SCHEMAS["request_messages"]).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        # A glob lets the consumer start before the first publish has created the directory.
        reader = spark.readStream.schema(TABLE_SCHEMAS["request_messages"]).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        return reader.parquet(f"{self.path}/*.parquet")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    FORMAT = "kafka"

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(F.col("payload").cast("binary").alias("value"))
        records.write.format(self.FORMAT).options(**self._with(topic=self.name)).mode(
            "append"
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return _kafka_records_to_messages(
            spark.read.format(self.FORMAT)
            .options(**self._with(subscribe=self.name))
            .load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self._with(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=str(_MAX_BATCH_MESSAGES),
            minPartitions=str(spark.sparkContext.defaultParallelism),
        )
        return _kafka_records_to_messages(
            spark.readStream.format(self.FORMAT).options(**options).load()
        )

    def _with(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def _kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with IDs that are unique in the topic and increase within each partition."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
    )
