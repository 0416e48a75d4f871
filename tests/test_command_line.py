"""End-to-end tests that run the CLI commands in the same sequence as a deployment.

The real connectors need running servers, so the tests register fake file-backed data sources instead.
This verifies the options, column names and types passed to each connector.
"""

import bz2
import json
import re
import sys
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.streaming import DataStreamReader

from tarmac.cli import main
from tarmac.sources.stores import (
    CassandraResponses,
    CassandraTable,
    DocumentFolder,
    MongoDocuments,
)
from tarmac.sources.tables import FolderTable
from tarmac.sources.topics import KafkaTopic
from tests.comparison import assert_rows_equal
from tests.made_up import NOON, read_rows, make_stump

KAFKA_RECORD_SCHEMA = "value binary, partition int, offset bigint, timestamp timestamp"
DISTANCE_TABLE_SCHEMA = "origin string, dest string, distance double"
KEYED_TABLE_SCHEMA = """Identifier string, Origin string, DayOfWeek tinyint, DayOfYear smallint, DayOfMonth tinyint,
    Dest string, DepDelay smallint, SearchTimestamp timestamp, FlightDate timestamp, Carrier string,
    Distance double, Route string, Prediction tinyint"""


def run(command, *args, **options):
    main([command, *args, *(f"--{name}={value}" for name, value in options.items())])


def make_fake_data_source(format_name, root, path_option_names, declared_schema):
    """Create a data source that stores rows as Parquet in a directory derived from its connection options."""
    appended_at = NOON

    class FakeReaderWriter(DataSourceArrowWriter, DataSourceReader):
        def __init__(self, options):
            self.folder = Path(
                root, *(options[name] for name in path_option_names if name in options)
            )

        def write(self, batches):
            self.folder.mkdir(parents=True, exist_ok=True)
            for batch in batches:
                pq.write_table(pa.table(batch), self.folder / f"{uuid.uuid4()}.parquet")
            return WriterCommitMessage()

        def read(self, partition):
            for offset, row in enumerate(pq.read_table(self.folder).to_pylist()):
                row.pop("_id", None)
                yield (
                    (row["value"], 0, offset, appended_at)
                    if "value" in row
                    else tuple(row.values())
                )

    class FakeStreamReader(FakeReaderWriter, DataSourceStreamReader):
        def partitions(self, start, end):
            return [InputPartition(0)]

        def initialOffset(self):
            return {"read": False}

        def latestOffset(self):
            return {"read": True}

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return declared_schema

        def reader(self, schema):
            return FakeReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return FakeReaderWriter(self.options)

        def streamReader(self, schema):
            return FakeStreamReader(self.options)

    return FakeDataSource


@pytest.fixture
def data_dir(warehouse):
    form = {
        "received_at": NOON,
        "carrier": "X1",
        "flight_date": "2024-12-12",
        "origin": "HUB",
        "dest": "Zürich",
    }
    return warehouse(
        request_forms=[
            form | {"form_id": 1, "request_id": "late", "dep_delay": "90"},
            form | {"form_id": 2, "dep_delay": "0"},
        ],
        route_distances=[],
        forest_nodes=make_stump(),
    )


def get_status_response(capsys, store, request_id):
    capsys.readouterr()
    run("status", store=store, id=request_id)
    return json.loads(capsys.readouterr().out)


def test_file_based_pipeline_end_to_end(spark, tiny_dir, data_dir, tmp_path, capsys):
    history, csv, model, topic, store = (
        tmp_path / name for name in ("history", "csv", "model", "topic", "store")
    )
    history.write_text(
        "\n".join(row["raw_line"] for row in read_rows(tiny_dir, "history_lines"))
    )
    csv.write_text("Origin,Dest,Distance\nHUB,Zürich,4700\n", encoding="utf-8")

    run(
        "ingest",
        input=history,
        table=tmp_path / "records",
        quarantine=tmp_path / "bad-lines",
    )
    run(
        "load-distances",
        input=csv,
        table=tmp_path / "distances",
        quarantine=tmp_path / "bad-distances",
    )
    run("train", input=history, model=model)
    run(
        "publish",
        data=data_dir,
        distances=tmp_path / "distances",
        topic=topic,
        output=tmp_path / "publisher",
    )
    assert get_status_response(capsys, store, "late") == {
        "status": "WAIT",
        "id": "late",
    }

    dirs = {name: tmp_path / name for name in ("documents", "quarantine", "progress")}
    run("score", topic=topic, model=model, store=store, **dirs)
    assert (
        get_status_response(capsys, store, "late")["prediction"].items()
        >= {"Distance": 4700.0, "DepDelay": 90}.items()
    )
    assert DocumentFolder(spark, dirs["documents"]).read().count() == 2

    run("archive", store=store, archive=tmp_path / "archive", cutoff="2025-01-01")
    assert get_status_response(capsys, store, "late")["status"] == "WAIT"


def test_topic_options_are_passed_to_connector(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        DataStreamReader, "options", lambda reader, **options: sys.exit(options)
    )
    dirs = {name: tmp_path / name for name in ("model", "quarantine", "progress")}
    with pytest.raises(SystemExit) as exc_info:
        run(
            "score",
            "--topic-option=startingOffsets=latest",
            "--topic-option=a=b=c",
            topic="kafka://k/t",
            **dirs,
        )
    assert (
        exc_info.value.code.items()
        >= {"startingOffsets": "latest", "a": "b=c", "subscribe": "t"}.items()
    )


def test_publishing_and_scoring_through_connectors(
    spark, data_dir, tmp_path, capsys, monkeypatch
):
    for connector in (KafkaTopic, CassandraTable, CassandraResponses, MongoDocuments):
        monkeypatch.setattr(connector, "FORMAT", f"files_for_{connector.__name__}")
    topic_options = ["kafka.bootstrap.servers", "topic", "subscribe"]
    spark.dataSource.register(
        make_fake_data_source(
            KafkaTopic.FORMAT, tmp_path, topic_options, KAFKA_RECORD_SCHEMA
        )
    )
    spark.dataSource.register(
        make_fake_data_source(
            CassandraResponses.FORMAT,
            tmp_path,
            ["keyspace", "table"],
            KEYED_TABLE_SCHEMA,
        )
    )
    spark.dataSource.register(
        make_fake_data_source(
            CassandraTable.FORMAT,
            tmp_path,
            ["keyspace", "table"],
            DISTANCE_TABLE_SCHEMA,
        )
    )
    spark.dataSource.register(
        make_fake_data_source(
            MongoDocuments.FORMAT, tmp_path, ["database", "collection"], None
        )
    )
    topic = "kafka://broker/requests"
    store = "cassandra://space/responses"
    documents = "mongo://base/answers"
    distances = "cassandra://space/distances"
    csv = tmp_path / "distances.csv"
    csv.write_text("HUB,Zürich,4700", encoding="utf-8")

    run(
        "load-distances",
        input=csv,
        table=distances,
        quarantine=tmp_path / "bad-distances",
    )
    run(
        "publish",
        data=data_dir,
        distances=distances,
        topic=topic,
        output=tmp_path / "publisher",
    )
    assert pq.read_table(tmp_path / "broker" / "requests").column_names == ["value"]
    assert KafkaTopic("broker", "requests").read(spark).count() == 2

    dirs = {name: tmp_path / name for name in ("quarantine", "progress")}
    run(
        "score",
        topic=topic,
        model=f"{data_dir}/forest_nodes.parquet",
        store=store,
        documents=documents,
        **dirs,
    )
    assert (
        get_status_response(capsys, store, "late")["prediction"].items()
        >= {"Distance": 4700.0, "Prediction": 3}.items()
    )
    collection = MongoDocuments(spark, "base", "answers").read()
    assert_rows_equal(
        collection.select("dep_delay", "prediction"), [(90.0, 3.0), (0.0, 1.0)]
    )
    assert (
        len(set(pq.read_table(tmp_path / "base" / "answers")["_id"].to_pylist())) == 2
    )


def test_publish_fails_when_distance_table_is_missing(spark, data_dir, tmp_path):
    with pytest.raises(SystemExit, match="No distances"):
        run(
            "publish",
            data=data_dir,
            distances=tmp_path / "typo",
            topic=tmp_path / "topic",
            output=tmp_path / "out",
        )


def test_query_and_daily_commands(spark, data_dir, tmp_path, capsys):
    run("query", "validate_request_forms", data=data_dir, output=tmp_path / "result")
    assert pq.read_table(tmp_path / "result")["verdict"].to_pylist() == ["ok", "ok"]
    run(
        "daily",
        data=data_dir,
        model=f"{data_dir}/forest_nodes.parquet",
        output=tmp_path / "daily",
        day=NOON.date(),
    )
    assert "Very Late (30+ Minutes Late)" in capsys.readouterr().out


def test_serve_command_end_to_end(spark, tiny_dir, tmp_path, capsys):
    run("serve", data=tiny_dir, output=tmp_path)
    stdout = capsys.readouterr().out
    assert "OK" in stdout and "WAIT" not in stdout


def test_watch_and_route_totals_commands(spark, data_dir, tmp_path, capsys):
    model = f"{data_dir}/forest_nodes.parquet"
    topic = tmp_path / "topic"
    run("publish", data=data_dir, topic=topic, output=tmp_path / "publisher")
    run(
        "watch",
        topic=topic,
        model=model,
        output=tmp_path / "figures",
        progress=tmp_path / "watched",
    )
    assert (
        FolderTable(spark, tmp_path / "figures" / "health").read().first()["accepted"]
        == 2
    )

    dirs = {
        name: tmp_path / name for name in ("input", "table", "quarantine", "progress")
    }
    dirs["input"].mkdir()
    for delay in (10, 45):
        line = json.dumps(
            {
                "Origin": "HUB",
                "Dest": "AAA",
                "FlightDate": "2024-05-02T00:00:00Z",
                "ArrDelay": delay,
            }
        )
        (dirs["input"] / f"{delay}.jsonl.bz2").write_bytes(bz2.compress(line.encode()))
        run("route-totals", **dirs)
    assert "27.5" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("day", "total"), [("2024-12-11", 20), ("2024-12-11 ", 0), ("soon", 0), ("", 20)]
)
def test_search_prints_requested_page_and_total(spark, warehouse, capsys, day, total):
    flights = [
        {
            "flight_id": flight_id,
            "flight_num": f"no.{flight_id}",
            "flight_date": NOON.date(),
            "origin": origin,
        }
        for flight_id, origin in enumerate(["HUB", "hub"] * 20)
    ]
    run(
        "search",
        f"--flight-date={day}",
        data=warehouse(flights=flights),
        origin="HUB",
        start=18,
    )
    stdout = capsys.readouterr().out
    assert stdout.startswith(f"{total} flights")
    assert re.findall(r"no\.\d+", stdout) == (["no.36", "no.38"] if total else [])
