"""Deduplication of the request stream."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.operators.requests import get_accepted_requests, decode_messages
from tarmac.sources.tables import FolderTable
from tarmac.streaming.runner import StreamConfig, TableJob, start_stateful

REQUEST_DEDUP_KEYS = (
    "request_id",
    "request_time",
    "carrier",
    "origin",
    "dest",
    "flight_date",
    "dep_delay",
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_deduplication(
    messages: DataFrame, path: str, config: StreamConfig
) -> TableJob:
    """Append each distinct request once, however far apart its duplicates arrive. Amended requests are distinct.

    A single ``dropDuplicates`` would send all duplicates of a hot key to one task. To avoid this skew, the first
    stage deduplicates by salted key, with one salt per shuffle task, so the second stage receives at most that
    many rows per key.
    """
    salt = F.pmod(
        F.xxhash64("message_id"), F.lit(settings.shuffle_tasks(messages.sparkSession))
    ).alias("salt")
    salted_df = get_accepted_requests(decode_messages(messages)).select(
        *REQUEST_DEDUP_KEYS, salt
    )
    # Normalize -0.0 to 0.0 because the state store compares keys as bytes.
    deduplicated_df = (
        salted_df.withColumn("dep_delay", F.col("dep_delay") + 0.0)
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )
    table = FolderTable(messages.sparkSession, path, deduplicated_df.schema)
    with _use_rocksdb_state_store(messages.sparkSession):
        return start_stateful(deduplicated_df, table, table.append, config, "append")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
