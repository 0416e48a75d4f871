"""Tests for batch job outputs, quarantined records and idempotency."""

import bz2
import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.jobs.archiving import archive_responses
from tarmac.jobs.batch_scoring import score_daily_requests, rescore_store
from tarmac.jobs.loading import ingest_history, load_distances, merge_history
from tarmac.jobs.publishing import RequestPublisher, replay_unanswered
from tarmac.jobs.service import train_and_serve
from tarmac.ml.classifier import DelayClassifier
from tarmac.operators.requests import get_accepted_requests, decode_messages
from tarmac.plans import (
    features,
    features_sql,
    requests,
    responses,
    serving_steps,
    training_steps,
)
from tarmac.plans.inputs import read_enriched_forms, load_serving_model
from tarmac.plans.shared_sql import ENRICHED_FORMS, HISTORY, MESSAGES, TYPED_FORMS
from tarmac.schemas import PUBLISHED_FIELDS
from tarmac.sources.locations import open_distance_table
from tarmac.sources.stores import ParquetResponseStore
from tarmac.sources.tables import DatePartitionedTable, FolderTable, KeyedTable
from tarmac.sources.topics import FolderTopic
from tarmac.sources.warehouse import read_table, stream_table
from tests.comparison import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.made_up import NOON, read_rows

INVALID_FORMS = f"SELECT * FROM request_forms SEMI JOIN (FROM {TYPED_FORMS} WHERE flight_date IS NULL) USING (form_id)"


def write_history_file(data_dir, output_dir):
    path = output_dir / "history.jsonl.bz2"
    text = "".join(
        f"{row['raw_line']}\n" for row in read_rows(data_dir, "history_lines")
    )
    path.write_bytes(bz2.compress(text.encode()))
    return str(path)


def test_ingest_parses_or_quarantines_each_line_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        ingest_history(
            spark,
            write_history_file(awkward_dir, tmp_path),
            tmp_path / "table",
            tmp_path / "quarantine",
        )
    records_sql = f"SELECT * EXCLUDE (line_id) FROM {HISTORY}"
    assert_matches_sql(
        FolderTable(spark, tmp_path / "table").read(), records_sql, awkward_dir
    )
    malformed_sql = f"SELECT raw_line, 'malformed' AS reason FROM history_lines ANTI JOIN {HISTORY} USING (line_id)"
    assert_matches_sql(
        FolderTable(spark, tmp_path / "quarantine").read(), malformed_sql, awkward_dir
    )


def test_distance_upsert_is_idempotent(spark, tmp_path):
    def load_csv(filename, *lines):
        (tmp_path / filename).write_text("\n".join(["Origin,Dest,Distance", *lines]))
        return load_distances(
            spark, str(tmp_path / filename), tmp_path / "table", tmp_path / "quarantine"
        )

    assert_rows_equal(
        load_csv("first.csv", "A,B,900", "B,A,910"),
        [("A", "B", 900.0), ("B", "A", 910.0)],
    )
    for filename in ("second.csv", "again.csv"):
        load_csv(filename, "A,B,100", "", "A,B,200", "A,C,5", "A,D,far")
        stored_df = open_distance_table(spark, tmp_path / "table").read()
        assert_rows_equal(
            stored_df, [("A", "B", 200.0), ("B", "A", 910.0), ("A", "C", 5.0)]
        )
        assert_rows_equal(
            FolderTable(spark, tmp_path / "quarantine").read(), [("A,D,far",)]
        )


def test_long_csv_lines_load_with_quoted_commas_and_are_quarantined_otherwise(
    spark, tmp_path
):
    commas = "," * 25_000
    (tmp_path / "long.csv").write_text(
        f'"A""{commas}",B,1\nA{commas}B,2\n"A,"x{commas}",B,3'
    )
    loaded_df = load_distances(
        spark, str(tmp_path / "long.csv"), tmp_path / "table", tmp_path / "quarantine"
    )
    assert_rows_equal(loaded_df, [(f'A"{commas}', "B", 1.0)])
    assert FolderTable(spark, tmp_path / "quarantine").read().count() == 2


def test_history_merge_is_idempotent(spark, awkward_dir, tmp_path):
    flights_df = read_table(spark, awkward_dir, "flights")
    lines_df = read_table(spark, awkward_dir, "history_lines")
    first_run_df = merge_history(
        flights_df, lines_df, tmp_path / "flights", tmp_path / "quarantine"
    )
    rerun_df = merge_history(
        first_run_df, lines_df, tmp_path / "flights", tmp_path / "quarantine"
    )
    assert_rows_equal(
        rerun_df.select(*flights_df.columns),
        collect_sorted_rows(first_run_df.select(*flights_df.columns)),
    )
    invalid_sql = f"""SELECT * FROM history_lines
        ANTI JOIN (FROM {HISTORY} WHERE carrier || flight_date || flight_num || origin IS NOT NULL) USING (line_id)"""
    assert_matches_sql(
        FolderTable(spark, tmp_path / "quarantine").read().drop("reason"),
        invalid_sql,
        awkward_dir,
    )


class LostAckTopic(FolderTopic):
    def publish(self, messages):
        super().publish(messages)
        raise ConnectionError("no receipt")


@pytest.mark.parametrize("source", [read_table, stream_table])
def test_publisher_reuses_request_ids_after_failure(
    strained, awkward_dir, tmp_path, source
):
    def publish(topic):
        publisher = RequestPublisher(
            strained,
            read_table(strained, awkward_dir, "route_distances"),
            topic,
            tmp_path,
        )
        if query := publisher.publish(source(strained, awkward_dir, "request_forms")):
            query.awaitTermination()
        return publisher

    topic = FolderTopic(str(tmp_path / "topic"))
    with pytest.raises(Exception, match="no receipt"):
        publish(LostAckTopic(topic.path))
    publish(topic)
    publisher = publish(topic)

    issued_df = publisher.issued.read()
    assert_rows_equal(
        topic.read(strained).select("payload"),
        2 * collect_sorted_rows(issued_df.select("message")),
    )
    assert_rows_equal(
        publisher.acknowledged.read(),
        collect_sorted_rows(issued_df.select("form_id", F.lit("OK"), "request_id")),
    )
    assert_matches_sql(publisher.quarantine.read(), INVALID_FORMS, awkward_dir)

    value_columns = [field.column for field in PUBLISHED_FIELDS[2:]]
    received_df = get_accepted_requests(decode_messages(topic.read(strained))).select(
        "message_id", "request_time", *value_columns
    )
    expected_sql = f"""SELECT form_id AS message_id, received_at AS request_time, {", ".join(value_columns)}
        FROM (SELECT * REPLACE (if(isfinite(distance), distance, NULL) AS distance) FROM {ENRICHED_FORMS})"""
    assert_matches_sql(received_df.distinct(), expected_sql, awkward_dir)


def test_messages_contain_exactly_the_published_fields(spark, tiny_dir):
    forms_by_id = {row["form_id"]: row for row in read_rows(tiny_dir, "request_forms")}
    generated_ids = []
    for row in (
        requests.publish_prediction_requests(spark, tiny_dir).toArrow().to_pylist()
    ):
        form = forms_by_id[row["form_id"]]
        timestamp_field = {"Timestamp": f"{form['received_at']:%Y-%m-%dT%H:%M:%S.%f}"}
        assert (
            json.loads(row["message"])
            == {field.name: row[field.column] for field in PUBLISHED_FIELDS}
            | timestamp_field
        )
        assert row["flight_date"] == form["flight_date"]
        if form["request_id"]:
            assert row["request_id"] == form["request_id"]
        else:
            generated_ids.append(uuid.UUID(row["request_id"]))
    assert {generated_id.version for generated_id in generated_ids} == {4}
    assert len(set(generated_ids)) == len(generated_ids)


def test_request_ids_and_timestamps_are_stable_across_actions(spark, tiny_dir):
    for step in (
        serving_steps.stamp_requests,
        serving_steps.encode_json,
        serving_steps.publish_requests,
    ):
        result_df = step(spark, tiny_dir)
        assert (
            collect_sorted_rows(result_df)
            == collect_sorted_rows(result_df.repartition(3))
            != []
        )


def test_forms_produce_expected_metadata_messages_and_acknowledgements(
    spark, warehouse
):
    form = {
        "received_at": NOON,
        "dep_delay": " 5.5",
        "carrier": "X1",
        "origin": "HUB",
        "dest": "AAA",
    }
    data_dir = warehouse(
        request_forms=[
            form | {"form_id": 1, "request_id": "mine", "flight_date": "20241225"},
            form | {"form_id": 2, "request_id": "", "flight_date": "2024-12-25"},
            form | {"form_id": 3, "request_id": "undated", "flight_date": "soon"},
        ],
        route_distances=[{"origin": "HUB", "dest": "AAA", "distance": 500.0}],
    )
    metadata = collect_sorted_rows(serving_steps.stamp_requests(spark, data_dir))
    assert metadata == [
        (1, "mine", NOON),
        (2, str(uuid.UUID(metadata[1][1], version=4)), NOON),
        (3, "undated", NOON),
    ]
    acks = collect_sorted_rows(serving_steps.publish_requests(spark, data_dir))
    assert acks == [(1, "OK", "mine"), (2, "OK", str(uuid.UUID(acks[1][2], version=4)))]
    messages = dict(collect_sorted_rows(serving_steps.encode_json(spark, data_dir)))
    assert messages.keys() == {1, 2}
    assert json.loads(messages[1]) == {
        "UUID": "mine",
        "Timestamp": "2024-12-11T12:00:00.000000",
        "Carrier": "X1",
        "Origin": "HUB",
        "Dest": "AAA",
        "FlightNum": None,
        "FlightDate": "20241225",
        "DepDelay": 5.5,
        "Distance": 500.0,
        "DayOfMonth": 25,
        "DayOfWeek": 2,
        "DayOfYear": 360,
    }


def test_preview_skips_malformed_lines(spark, warehouse):
    lines = [
        {"line_id": i, "raw_line": "{}" if i % 50 == 0 else "cut"} for i in range(500)
    ]
    preview_df = training_steps.preview_rows(
        spark, warehouse(history_lines=lines), count=3, skip=1
    )
    assert_rows_equal(preview_df.select("line_id"), [(50,), (100,), (150,)])


def test_archiving_recovers_from_failure_and_store_accepts_upserts(
    spark, warehouse, tmp_path, monkeypatch
):
    cutoff = dt.datetime(2024, 10, 1, tzinfo=dt.UTC)
    flight_dates = {
        "august": cutoff.replace(month=8),
        "last": cutoff - dt.timedelta(microseconds=1),
        "at": cutoff,
    }
    rows = [
        {"request_id": request_id, "flight_date": flight_dates.get(request_id)}
        for request_id in (*flight_dates, "undated")
    ]
    responses_df = read_table(
        spark, warehouse(stored_responses=rows), "stored_responses"
    )
    paths = (tmp_path / "store", tmp_path / "archive")
    original_upsert = KeyedTable.upsert
    ParquetResponseStore(spark, paths[0]).start_from(responses_df)
    archive_responses(spark, *paths, dt.datetime(2024, 9, 1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda *args, withdraw=False: 1 / 0 if withdraw else original_upsert(*args),
        )
        archive_responses(spark, *paths, cutoff)
    store, archive = archive_responses(spark, *paths, cutoff)

    expected_archived = [("august", dt.date(2024, 8, 1)), ("last", dt.date(2024, 9, 1))]
    assert_rows_equal(
        archive.read().select("request_id", "archive_month"), expected_archived
    )
    assert_rows_equal(archive.read(periods=[202409]).select("request_id"), [("last",)])
    assert store.find("last").isEmpty()
    store.table.upsert(
        responses_df.filter("request_id = 'last'").withColumn("message_id", F.lit(1))
    )
    assert_rows_equal(
        store.read().select("request_id"), [("at",), ("undated",), ("last",)]
    )


def test_daily_rerun_overwrites_only_the_target_partition(
    strained, awkward_dir, tmp_path
):
    forms_df, distances_df = (
        read_table(strained, awkward_dir, name)
        for name in ("request_forms", "route_distances")
    )
    model = load_serving_model(strained, awkward_dir)
    day = dt.date(2024, 10, 1)
    first_run_df = score_daily_requests(forms_df, distances_df, model, tmp_path)
    rerun_df = score_daily_requests(
        forms_df.withColumn("carrier", F.lit("amended")),
        distances_df,
        model,
        tmp_path,
        day.isoformat(),
    )

    partition_df = first_run_df.filter(F.col("request_day") == day)
    assert_rows_equal(
        rerun_df.select("form_id", "carrier"),
        collect_sorted_rows(partition_df.select("form_id", F.lit("amended"))),
    )
    stored_df = DatePartitionedTable(
        strained, tmp_path / "results", first_run_df.schema, "request_day"
    ).read()
    assert_rows_equal(
        stored_df,
        collect_sorted_rows(
            first_run_df.filter(F.col("request_day") != day).union(rerun_df)
        ),
    )
    schema = forms_df.withColumn("request_day", F.lit(day)).schema
    quarantine_df = DatePartitionedTable(
        strained, tmp_path / "quarantine", schema, "request_day"
    ).read()
    expected_sql = f"SELECT * REPLACE (if(received_at::DATE = '{day}', 'amended', carrier) AS carrier) FROM ({INVALID_FORMS})"
    assert_matches_sql(quarantine_df.drop("request_day"), expected_sql, awkward_dir)


def test_rescoring_updates_only_predictions_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    stored_df = read_table(spark, awkward_dir, "stored_responses")
    model = load_serving_model(spark, awkward_dir)
    store = ParquetResponseStore(spark, tmp_path)
    store.start_from(stored_df)
    first_run_df = rescore_store(store, model)
    assert_rows_equal(
        store.read().drop("prediction"),
        collect_sorted_rows(stored_df.drop("prediction")),
    )
    assert rescore_store(store, model).filter("changed").isEmpty()
    assert_rows_equal(
        store.read(), collect_sorted_rows(first_run_df.select(*stored_df.columns))
    )


def test_unanswered_requests_are_replayed_unchanged(spark, awkward_dir, tmp_path):
    tables = (
        read_table(spark, awkward_dir, name)
        for name in ("request_messages", "stored_responses", "status_polls")
    )
    topic = FolderTopic(str(tmp_path))
    backlog_df = replay_unanswered(*tables, topic)
    payloads_by_id = {
        row["message_id"]: row["payload"]
        for row in read_rows(awkward_dir, "request_messages")
    }
    expected = [
        (payloads_by_id[row["replay_message_id"]],) for row in backlog_df.collect()
    ]
    assert_rows_equal(topic.read(spark).select("payload"), expected)


def test_decoding_quarantines_rejected_messages(spark, awkward_dir, tmp_path):
    requests.decode_request_messages(spark, awkward_dir, tmp_path)
    expected_sql = f"SELECT message_id, appended_at, payload, verdict FROM {MESSAGES} WHERE verdict <> 'accepted'"
    assert_matches_sql(FolderTable(spark, tmp_path).read(), expected_sql, awkward_dir)


def test_status_poll_returns_prediction_or_wait_status(spark, warehouse):
    data_dir = warehouse(
        stored_responses=[
            {"request_id": "known", "search_timestamp": NOON, "prediction": 2}
        ],
        status_polls=[
            {"request_id": request_id, "polled_at": NOON}
            for request_id in ("known", "KNOWN")
        ],
    )
    status_rows = responses.request_status(spark, data_dir).collect()
    envelopes = {row["request_id"]: json.loads(row["envelope"]) for row in status_rows}
    prediction = envelopes["known"].pop("prediction")
    assert envelopes == {
        "known": {"status": "OK", "id": "known"},
        "KNOWN": {"status": "WAIT", "id": "KNOWN"},
    }
    assert len(prediction) == 13
    assert (
        prediction.items()
        >= {"Identifier": "known", "Prediction": 2, "Origin": None}.items()
    )


def test_end_to_end_service_matches_batch_scoring(spark, tiny_dir, tmp_path):
    tables = [
        read_table(spark, tiny_dir, name)
        for name in ("history_lines", "request_forms", "route_distances")
    ]
    responses_df = train_and_serve(*tables, tmp_path).select(
        "form_id", "status", "response.distance", "response.prediction"
    )
    batch_scored_df = DelayClassifier.load(spark, tmp_path / "model").score_requests(
        read_enriched_forms(spark, tiny_dir)
    )
    expected_by_id = {
        row["form_id"]: ("OK", row["distance"], row["prediction"])
        for row in batch_scored_df.collect()
    }
    form_ids = [row["form_id"] for row in read_rows(tiny_dir, "request_forms")]
    assert_rows_equal(
        responses_df,
        [
            (form_id, *expected_by_id.get(form_id, ("REJECTED", None, None)))
            for form_id in form_ids
        ],
    )
    assert train_and_serve(*tables, tmp_path).count() == len(form_ids)
    assert DelayClassifier.load(spark, tmp_path / "model").version == 1


def test_saving_vocabularies_overwrites_existing_output(
    spark, tiny_dir, awkward_dir, tmp_path
):
    for data_dir in (tiny_dir, awkward_dir):
        features.category_vocabularies(spark, data_dir, tmp_path)
    assert_matches_sql(
        FolderTable(spark, tmp_path).read(),
        features_sql.CATEGORY_VOCABULARIES,
        awkward_dir,
    )
