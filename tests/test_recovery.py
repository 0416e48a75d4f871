"""Tests that job results are unchanged after repeated loss of executor shuffle and cache data."""

import threading
from contextlib import contextmanager

import pytest

from tarmac.plans import history, network, rotations, streams
from tests.comparison import assert_rows_equal, collect_sorted_rows


@contextmanager
def losing_executor_data(spark, every_seconds=0.25, times=40):
    """Simulate losing the only executor by repeatedly dropping all shuffle output and cached partitions."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    stop_event = threading.Event()

    def drop_executor_data():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=drop_executor_data)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        history.merge_history_feed,
        rotations.knock_on_delay_chains,
        network.carrier_network_components,
        streams.score_stream_to_keyed_store,
    ],
)
def test_lost_shuffles_and_caches_are_recomputed(strained, awkward_dir, query):
    expected = collect_sorted_rows(query(strained, awkward_dir))
    with losing_executor_data(strained):
        assert_rows_equal(query(strained, awkward_dir), expected)
