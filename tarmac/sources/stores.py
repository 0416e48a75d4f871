"""Sinks for the scorer's predictions.

A keyed store keeps the latest response per request ID; a document store keeps every response.
Each has a file-based and a database-backed implementation.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.operators.json_records import WRITE_OPTIONS
from tarmac.operators.responses import (
    DOCUMENT_SCHEMA,
    KEYED_NAMES,
    to_documents,
    to_responses,
    from_documents,
    get_latest_per_request,
)
from tarmac.schemas import TABLE_SCHEMAS
from tarmac.sources.tables import MicroBatch, FolderTable, KeyedTable


class PredictionSink(Protocol):
    def write(self, scored: DataFrame, batch: MicroBatch) -> None:
        """Write one micro-batch of scored requests. Must be idempotent, as batches can be replayed."""


class ParquetResponseStore:
    """Keyed store backed by Parquet files.

    ``table`` also stores each row's ``message_id`` as a sequence column, so a request's latest message takes
    precedence even when backlog files are scored out of order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{TABLE_SCHEMAS['stored_responses']}, message_id bigint"
        self.table = KeyedTable(
            spark, path, schema, ["request_id"], sequence="message_id"
        )

    def start_from(self, responses: DataFrame) -> None:
        """Overwrite the store with seed responses. Any message with the same request ID supersedes a seed row."""
        self.table.replace(responses.withColumn("message_id", F.lit(None)))

    def write(self, scored: DataFrame, batch: MicroBatch) -> None:
        self.table.upsert(
            to_responses(get_latest_per_request(scored), "message_id"), batch
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("message_id")

    def find(self, request_id: str) -> DataFrame:
        return self.table.find(request_id).drop("message_id")


class DocumentFolder:
    """Document store backed by JSON Lines files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = FolderTable(spark, path, DOCUMENT_SCHEMA, "json", WRITE_OPTIONS)

    def write(self, scored: DataFrame, batch: MicroBatch) -> None:
        self._table.append(to_documents(scored), batch)

    def read(self) -> DataFrame:
        return from_documents(self._table.read())


class CassandraTable:
    """An existing Cassandra table. Requires the Spark Cassandra connector.

    ``column_mapping`` maps ``schema`` column names to their Cassandra names where they differ.
    """

    FORMAT = "org.apache.spark.sql.cassandra"

    def __init__(
        self,
        spark: SparkSession,
        keyspace: str,
        table: str,
        schema: str,
        column_mapping: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._options = {"keyspace": keyspace, "table": table}
        self._names = {
            column: (column_mapping or {}).get(column, column)
            for column in StructType.fromDDL(schema).names
        }

    def upsert(self, df: DataFrame) -> None:
        """Write the rows in append mode, which Cassandra treats as an upsert on the primary key."""
        df.withColumnsRenamed(self._names).write.format(self.FORMAT).options(
            **self._options
        ).mode("append").save()

    def read(self) -> DataFrame:
        df = self._spark.read.format(self.FORMAT).options(**self._options).load()
        return df.select(*self._names.values()).toDF(*self._names)


class CassandraResponses(CassandraTable):
    """Keyed store backed by a Cassandra table with primary key ``Identifier``."""

    def __init__(self, spark: SparkSession, keyspace: str, table: str) -> None:
        super().__init__(
            spark, keyspace, table, TABLE_SCHEMAS["stored_responses"], KEYED_NAMES
        )

    def write(self, scored: DataFrame, batch: MicroBatch) -> None:
        self.upsert(to_responses(get_latest_per_request(scored)))

    def find(self, request_id: str) -> DataFrame:
        return self.read().filter(F.col("request_id") == request_id)


class MongoDocuments:
    """Document store backed by MongoDB. Requires the MongoDB connector for Spark, version 10 or later."""

    FORMAT = "mongodb"

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        collection: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._options = {
            "database": database,
            "collection": collection,
            **(options or {}),
        }

    def write(self, scored: DataFrame, batch: MicroBatch) -> None:
        # The connector upserts on "_id", so a replayed message overwrites its own document.
        documents = to_documents(scored).withColumn(
            "_id", F.concat_ws("/", "UUID", "message_id")
        )
        documents.write.format(self.FORMAT).options(**self._options).mode(
            "append"
        ).save()

    def read(self) -> DataFrame:
        reader = self._spark.read.format(self.FORMAT).schema(DOCUMENT_SCHEMA)
        return from_documents(reader.options(**self._options).load())


class PredictionAuditLog:
    """Audit log of the prediction and model version for each message."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "message_id bigint, request_id string, model_version int, prediction int"
        )
        self._table = FolderTable(spark, path, schema)

    def write(self, scored: DataFrame, batch: MicroBatch) -> None:
        self._table.append(
            scored.select("message_id", "request_id", "model_version", "prediction"),
            batch,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class ResponseLog:
    """Log of every message's response, including the MLlib model's category indexes and raw class scores."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        indexes_ddl = "indexes struct<carrier: int, origin: int, dest: int, route: int>"
        schema = f"{TABLE_SCHEMAS['stored_responses']}, message_id bigint, {indexes_ddl}, raw_scores array<double>"
        self.table = FolderTable(spark, path, schema)

    def write(self, scored: DataFrame, batch: MicroBatch) -> None:
        self.table.append(
            to_responses(scored, "message_id", "indexes", "raw_scores"), batch
        )


class ConsoleSink:
    """Sink that prints the first predictions of each micro-batch."""

    def write(self, scored: DataFrame, batch: MicroBatch) -> None:
        print(f"Predictions of batch {batch.number}")
        to_documents(scored).show()
