"""Streaming job output is independent of batch boundaries, arrival order, restarts and replays."""

import datetime as dt
import json
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamWriter

from tarmac.jobs.service import simulate_retraining
from tarmac.ml.classifier import DelayClassifier
from tarmac.ml.forest import Forest, Node
from tarmac.plans import streams, streams_sql
from tarmac.plans.inputs import (
    read_accepted_messages,
    load_serving_model,
    get_serving_model_path,
)
from tarmac.plans.shared_sql import ACCEPTED_MESSAGES, HISTORY, MESSAGES
from tarmac.sources.stores import (
    PredictionAuditLog,
    ConsoleSink,
    DocumentFolder,
    ParquetResponseStore,
)
from tarmac.sources.tables import FolderTable
from tarmac.sources.warehouse import read_table, stream_table
from tarmac.streaming import monitors
from tarmac.streaming.deduplication import start_deduplication
from tarmac.streaming.polls import start_poll_matching, start_poll_sessions
from tarmac.streaming.route_totals import start_route_totals
from tarmac.streaming.runner import StreamConfig, TableJob, running
from tarmac.streaming.scorer import start_scorer
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.made_up import NOON, make_edge_case_tables, message, make_stump


class StreamingJobRunner:
    """Run streaming jobs over all available input, reusing the same output and checkpoint directories."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.quarantine = folder / "quarantine"
        self.output = folder / "output"
        self.progress = StreamConfig(folder / "progress")

    def stream(self, table="request_messages"):
        return stream_table(self.spark, self.data_dir, table)

    def score(self, *sinks):
        model_path = get_serving_model_path(self.data_dir)
        start_scorer(
            self.stream(), model_path, sinks, self.quarantine, self.progress
        ).awaitTermination()
        return sinks[0].read()

    def monitor(self, start_fn):
        return start_fn(
            self.stream(),
            load_serving_model(self.spark, self.data_dir),
            self.output,
            self.progress,
        ).result()

    def live_topic_scoring(self):
        return self.score(ParquetResponseStore(self.spark, self.output))

    def score_stream_to_documents(self):
        return self.score(DocumentFolder(self.spark, self.output))

    def stream_topic_health(self):
        return monitors.start_topic_health(
            self.stream(), self.output, self.progress
        ).result()

    def stream_hourly_prediction_counts(self):
        return self.monitor(monitors.start_hourly_counts)

    def stream_route_latest_prediction(self):
        return self.monitor(monitors.start_route_board)

    def stream_very_late_alerts(self):
        return self.monitor(monitors.start_very_late_alerts)

    def stream_deduplicate_requests(self):
        return start_deduplication(self.stream(), self.output, self.progress).result()

    def stream_poll_sessions(self):
        return start_poll_sessions(
            self.stream("status_polls"), self.output, self.progress
        ).result()

    def stream_request_poll_join(self):
        polls = self.stream("status_polls")
        return start_poll_matching(
            self.stream(), polls, self.output, f"{self.output}-events", self.progress
        ).result()

    def stream_history_route_totals(self):
        job = start_route_totals(
            self.stream("history_lines"), self.output, self.quarantine, self.progress
        )
        return job.result().drop("total_arr_delay")


QUARANTINE_QUERIES = {
    "score_stream_to_documents": f"""
        SELECT message_id, appended_at, payload, verdict FROM {MESSAGES} WHERE verdict <> 'accepted'""",
    "stream_history_route_totals": f"SELECT raw_line FROM history_lines ANTI JOIN {HISTORY} USING (line_id)",
}


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a callable that makes the next micro-batch fail after all its writes but before its checkpoint commit."""
    pending_errors = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if pending_errors:
                raise RuntimeError(pending_errors.pop())

        return original_foreach_batch(writer, process_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    return lambda: pending_errors.append("power cut")


@pytest.mark.parametrize(
    "job",
    [name for name in vars(StreamingJobRunner) if hasattr(streams_sql, name.upper())],
)
def test_output_matches_sql_after_out_of_order_batches_and_crash(
    spark, warehouse, tmp_path, crash_after_writing, job
):
    tables = make_edge_case_tables(seed=8, size=450)
    runner = StreamingJobRunner(
        spark, warehouse(forest_nodes=tables["forest_nodes"]), tmp_path
    )
    for chunk in range(3):
        warehouse(
            **{
                name: tables[name][chunk::3]
                for name in ("request_messages", "status_polls", "history_lines")
            }
        )
        if chunk == 1:
            crash_after_writing()
            with pytest.raises(StreamingQueryException, match="power cut"):
                getattr(runner, job)()
        else:
            result_df = getattr(runner, job)()
    assert_matches_sql(result_df, getattr(streams_sql, job.upper()), runner.data_dir)
    if job in QUARANTINE_QUERIES:
        assert_matches_sql(
            FolderTable(spark, runner.quarantine).read(),
            QUARANTINE_QUERIES[job],
            runner.data_dir,
        )


def test_sink_failure_stops_scorer_without_losing_requests(
    spark, warehouse, tmp_path, capsys
):
    class FailingSink:
        def write(self, scored_df, batch):
            raise ConnectionError("store is down")

    runner = StreamingJobRunner(
        spark,
        warehouse(forest_nodes=make_stump(), request_messages=[message(1, "first")]),
        tmp_path,
    )
    json_store = DocumentFolder(spark, tmp_path / "documents")
    parquet_store = ParquetResponseStore(spark, tmp_path / "store")
    with pytest.raises(StreamingQueryException, match="store is down"):
        runner.score(json_store, FailingSink())
    warehouse(request_messages=[message(2, "meanwhile", DepDelay=30.5)])
    runner.score(json_store, parquet_store, ConsoleSink())

    assert_rows_equal(
        parquet_store.read().select("request_id", "dep_delay", "prediction"),
        [("first", 5, 1), ("meanwhile", 30, 3)],
    )
    documents_df = spark.read.json(f"{tmp_path}/documents/0*")
    noon = "2024-12-11T12:00:00.000000"
    assert_rows_equal(
        documents_df.select("UUID", "Timestamp"), [("first", noon), ("meanwhile", noon)]
    )
    assert "meanwhile" in capsys.readouterr().out


def test_alert_is_retracted_when_very_late_ratio_drops_below_threshold(
    spark, warehouse, tmp_path
):
    very_late_requests = [
        message(message_id, "late", DepDelay=90.0) for message_id in range(2)
    ]
    runner = StreamingJobRunner(
        spark,
        warehouse(forest_nodes=make_stump(), request_messages=very_late_requests),
        tmp_path,
    )
    assert runner.stream_very_late_alerts().count() == 6
    warehouse(
        request_messages=[message(message_id, "calm") for message_id in range(2, 8)]
    )
    assert runner.stream_very_late_alerts().count() == 6
    warehouse(request_messages=[message(8, "calm")])
    assert runner.stream_very_late_alerts().isEmpty()


def test_late_poll_merges_two_sessions(spark, warehouse, tmp_path):
    def append_polls(*seconds):
        times = (NOON + dt.timedelta(seconds=offset) for offset in seconds)
        return warehouse(
            status_polls=[{"request_id": "r", "polled_at": time} for time in times]
        )

    runner = StreamingJobRunner(spark, append_polls(0, 60, 90.000001), tmp_path)
    assert runner.stream_poll_sessions().count() == 3
    append_polls(30)
    assert_rows_equal(
        runner.stream_poll_sessions().select("poll_count", "wait_seconds"),
        [(3, 60.0), (1, 0.0)],
    )
    append_polls(90)
    assert_rows_equal(
        runner.stream_poll_sessions().select("poll_count", "wait_seconds"),
        [(5, 90.000001)],
    )
    append_polls(120, 500)
    assert_rows_equal(
        runner.stream_poll_sessions().select("poll_count", "wait_seconds"),
        [(6, 120.0), (1, 0.0)],
    )


def test_multi_day_session_can_be_extended_from_either_end(spark, warehouse, tmp_path):
    def process_polls(*hours):
        times = (NOON + dt.timedelta(hours=offset) for offset in hours)
        data_dir = warehouse(
            status_polls=[{"request_id": "r", "polled_at": time} for time in times]
        )
        stream = stream_table(spark, data_dir, "status_polls")
        job = start_poll_sessions(
            stream,
            tmp_path / "output",
            StreamConfig(tmp_path / "progress"),
            gap_seconds=36_000,
        )
        return job.result().selectExpr("poll_count", "wait_seconds / 3600")

    assert_rows_equal(process_polls(*range(0, 101, 10), 120), [(11, 100.0), (1, 0.0)])
    assert_rows_equal(process_polls(110), [(13, 120.0)])
    assert_rows_equal(process_polls(-5), [(14, 125.0)])


@pytest.mark.parametrize(
    "job",
    ["stream_poll_sessions", "stream_request_poll_join", "stream_history_route_totals"],
)
def test_batch_with_late_row_reads_only_affected_state_partitions(
    spark, warehouse, tmp_path, monkeypatch, job
):
    def append_events(*months):
        times = [NOON.replace(month=month) for month in months]
        lines = (
            json.dumps({"Origin": "A", "Dest": "B", "FlightDate": time.isoformat()})
            for time in times
        )
        return warehouse(
            status_polls=[{"request_id": "r", "polled_at": time} for time in times],
            request_messages=[
                message(100 * len(times) + time.month, "r", Timestamp=time.isoformat())
                for time in times
            ],
            history_lines=[{"line_id": 0, "raw_line": line} for line in lines],
        )

    runner = StreamingJobRunner(spark, append_events(*range(1, 13)), tmp_path)
    loaded_paths = []
    original_load = DataFrameReader.load
    getattr(runner, job)()
    append_events(1, 12)
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "load",
            lambda *args, **kwargs: loaded_paths.extend(args[1])
            or original_load(*args, **kwargs),
        )
        patch.setattr(
            TableJob,
            "result",
            lambda running_job: running_job.query.awaitTermination() or spark.range(0),
        )
        getattr(runner, job)()
    state_paths = [path for path in loaded_paths if "/0000000001." in path]
    assert len(state_paths) == 2 and all(
        re.search(r"/_part=\d+$", path) for path in state_paths
    )
    assert_matches_sql(
        getattr(runner, job)(), getattr(streams_sql, job.upper()), runner.data_dir
    )


def test_live_scoring_resumes_from_given_checkpoint(spark, warehouse, tmp_path):
    for message_id, request_id in enumerate(["first", "second"]):
        data_dir = warehouse(
            forest_nodes=make_stump() * (message_id == 0),
            request_messages=[message(message_id, request_id)],
        )
        responses_df = streams.live_topic_scoring(
            spark, data_dir, progress=tmp_path / "progress"
        )
        assert_rows_equal(responses_df.select("request_id"), [(request_id,)])


def test_polls_join_to_requests_regardless_of_arrival_order(spark, warehouse, tmp_path):
    def make_polls(*seconds):
        return [
            {"request_id": "r", "polled_at": NOON + dt.timedelta(seconds=offset)}
            for offset in seconds
        ]

    runner = StreamingJobRunner(
        spark,
        warehouse(status_polls=make_polls(-0.000001, 0, 3), request_messages=[]),
        tmp_path,
    )
    assert runner.stream_request_poll_join().isEmpty()
    warehouse(request_messages=[message(1, "r"), message(2, "unwatched")])
    assert_rows_equal(
        runner.stream_request_poll_join(), [(1, "r", 2, 3.0), (2, "unwatched", 0, None)]
    )
    warehouse(status_polls=make_polls(600, 600.000001))
    assert_rows_equal(
        runner.stream_request_poll_join(),
        [(1, "r", 3, 600.0), (2, "unwatched", 0, None)],
    )


@pytest.mark.parametrize(
    ("follow_model", "second_answer"), [(False, (1, 1)), (True, (2, 3))]
)
def test_running_scorer_reloads_model_only_with_follow_model(
    spark, warehouse, tmp_path, follow_model, second_answer
):
    def save_model(threshold):
        DelayClassifier(Forest([Node(**node) for node in make_stump(threshold)])).save(
            spark, tmp_path / "model"
        )

    save_model(30.0)
    messages = stream_table(
        spark, warehouse(request_messages=[message(1, "before")]), "request_messages"
    )
    audit_log = PredictionAuditLog(spark, tmp_path / "answers")
    config = StreamConfig(tmp_path / "progress", "100 milliseconds")
    scorer = start_scorer(
        messages,
        tmp_path / "model",
        [audit_log],
        tmp_path / "quarantine",
        config,
        follow_model,
    )
    with running(scorer):
        scorer.processAllAvailable()
        save_model(0.0)
        warehouse(request_messages=[message(2, "after")])
    assert_rows_equal(
        audit_log.read(), [(1, "before", 1, 1), (2, "after", *second_answer)]
    )


def test_retraining_while_serving_scores_each_request_exactly_once(spark, tiny_dir):
    predictions_df = streams.retrain_while_serving(spark, tiny_dir)
    accepted_sql = f"SELECT message_id, request_id FROM {ACCEPTED_MESSAGES}"
    assert_matches_sql(
        predictions_df.select("message_id", "request_id"), accepted_sql, tiny_dir
    )
    assert_rows_equal(predictions_df.select("model_version").distinct(), [(1,), (2,)])


def test_each_prediction_matches_its_recorded_model_version(spark, tiny_dir, tmp_path):
    initial_model = DelayClassifier(Forest([Node(**node) for node in make_stump()]))
    initial_model.save(spark, tmp_path / "model")
    tables = (
        read_table(spark, tiny_dir, name)
        for name in ("request_messages", "history_lines")
    )
    audit_rows = collect_sorted_rows(
        simulate_retraining(*tables, tmp_path / "model", tmp_path)
    )
    models = {1: initial_model, 2: DelayClassifier.load(spark, tmp_path / "model")}
    expected = {
        version: dict(
            collect_sorted_rows(
                model.score_requests(read_accepted_messages(spark, tiny_dir))[
                    "message_id", "prediction"
                ]
            )
        )
        for version, model in models.items()
    }
    assert expected[1] != expected[2]
    assert all(
        prediction == expected[version][message_id]
        for message_id, _, version, prediction in audit_rows
    )


def test_deduplication_uses_rocksdb_state_store_without_changing_session_config(
    spark, warehouse, tmp_path
):
    StreamingJobRunner(
        spark, warehouse(request_messages=[message(1, "only")]), tmp_path
    ).stream_deduplicate_requests()
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
