"""Open a topic, store or distance table from a connector URI or directory path."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tarmac.operators.distances import ROUTE_KEY
from tarmac.schemas import TABLE_SCHEMAS
from tarmac.sources.stores import (
    CassandraResponses,
    CassandraTable,
    DocumentFolder,
    MongoDocuments,
    ParquetResponseStore,
)
from tarmac.sources.tables import KeyedTable
from tarmac.sources.topics import FolderTopic, KafkaTopic, Topic


def open_topic(location: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open the topic at ``kafka://SERVERS/TOPIC`` or in a directory. ``options`` configures the Kafka connector."""
    address = _parse_location("kafka", location)
    return KafkaTopic(*address, options or {}) if address else FolderTopic(location)


def open_keyed_store(
    spark: SparkSession, location: str
) -> CassandraResponses | ParquetResponseStore:
    """Open the keyed store at ``cassandra://KEYSPACE/TABLE`` or in a directory."""
    address = _parse_location("cassandra", location)
    return (
        CassandraResponses(spark, *address)
        if address
        else ParquetResponseStore(spark, location)
    )


def open_document_store(
    spark: SparkSession, location: str
) -> MongoDocuments | DocumentFolder:
    """Open the document store at ``mongo://DATABASE/COLLECTION`` or in a directory."""
    address = _parse_location("mongo", location)
    return (
        MongoDocuments(spark, *address) if address else DocumentFolder(spark, location)
    )


def open_distance_table(
    spark: SparkSession, location: str
) -> CassandraTable | KeyedTable:
    """Open the distance table at ``cassandra://KEYSPACE/TABLE`` or in a directory created on first load.

    The table is keyed by origin and destination.
    """
    address = _parse_location("cassandra", location)
    schema = TABLE_SCHEMAS["route_distances"]
    return (
        CassandraTable(spark, *address, schema)
        if address
        else KeyedTable(spark, location, schema, ROUTE_KEY)
    )


def _parse_location(scheme: str, location: str) -> tuple[str, str] | None:
    if not str(location).startswith(f"{scheme}://"):
        return None
    namespace, _, name = location.removeprefix(f"{scheme}://").rpartition("/")
    if not (namespace and name):
        raise ValueError(f"{location} does not have the form {scheme}://FIRST/SECOND.")
    return namespace, name
