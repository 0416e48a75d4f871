"""Helpers for running checkpointed ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources.tables import MicroBatch, VersionedTable
from tarmac.sources.versions import HadoopFileSystem


class StreamConfig(NamedTuple):
    """The checkpoint location and trigger interval of a streaming job.

    With an ``interval`` such as ``"3 seconds"``, the job runs until it is stopped. Without one, it processes
    all available data and terminates.
    """

    path: str
    interval: str | None = None


class Readable(Protocol):
    def read(self) -> DataFrame:
        """Return all current rows."""


class TableJob(NamedTuple):
    """A running query and its output table."""

    query: StreamingQuery
    table: Readable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, raising if it failed, and read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], object],
    config: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the query. If ``process_batch`` raises, the query fails and a restart replays that batch."""
    # The query ID is stored in the checkpoint: it is stable across restarts, and a new checkpoint gets a new ID.
    query_id: Future[str] = Future()
    trigger_options = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(config.path))
        .trigger(**trigger_options)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, MicroBatch(query_id.result(), batch_id)
            )
        )
        .start()
    )
    query_id.set_result(query.id)
    return query


def skip_backlog(stream: DataFrame, config: StreamConfig) -> None:
    """On the first run, checkpoint all available input as processed without reading it. The job must be stateless."""
    if not HadoopFileSystem(stream.sparkSession, config.path).exists(
        f"{config.path}/metadata"
    ):
        start(
            stream, lambda batch_df, batch: None, StreamConfig(config.path)
        ).awaitTermination()


def start_stateful(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, MicroBatch], object],
    config: StreamConfig,
    output_mode: str = "update",
) -> TableJob:
    """Start a stateful query, such as an aggregation, that writes updated rows to ``table`` via ``write_batch``."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if table.holds(batch):
            # A replayed batch's output is already committed, but it must still be computed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch)

    return TableJob(start(stream, process_batch, config, output_mode), table)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. The first failure stops the others and is raised."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def drain_and_stop(query: StreamingQuery) -> None:
    """Wait for a long-running query to process all available input, then stop it."""
    try:
        # Call twice: the first call may return after a source poll that began before the latest input arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()


@contextmanager
def running(query: StreamingQuery) -> Iterator[None]:
    """Keep a query running during the block, then drain and stop it, even if the block raises."""
    try:
        yield
    finally:
        drain_and_stop(query)
