import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarmac import settings, workspace
from tarmac.operators.joins import fits_broadcast
from tarmac.sources.tables import (
    MicroBatch,
    DatePartitionedTable,
    FolderTable,
    KeyedTable,
)
from tarmac.sources.versions import HadoopFileSystem, VersionedFolder
from tests.comparison import assert_rows_equal, get_physical_plan

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(list(data), SCHEMA)


def test_replace_supersedes_earlier_writes_without_deleting_them(spark, rows, tmp_path):
    table = FolderTable(spark, tmp_path, SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    table.append(rows(("c", 3)))
    assert_rows_equal(table.read(), [("b", 2), ("c", 3)])
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert_rows_equal(spark.read.parquet(*table.superseded()), [("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = FolderTable(spark, tmp_path)
    table.replace(rows(("a", 1)))
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(
            rows(("b", 2)).withColumn(
                "value", F.raise_error("disk on fire").cast("int")
            )
        )
    assert_rows_equal(table.read(), [("a", 1)])
    assert_rows_equal(table.replace(rows(("c", 3))), [("c", 3)])


def test_append_is_idempotent_per_stream_and_batch_id(spark, rows, tmp_path):
    table = FolderTable(spark, tmp_path)
    table.append(rows(("a", 1)), MicroBatch("first", 0))
    assert_rows_equal(table.append(rows(("a", 99)), MicroBatch("first", 0)), [("a", 1)])
    table.append(rows(("b", 2)), MicroBatch("second", 0))
    assert table.holds(MicroBatch("first", 0))
    assert not table.holds(MicroBatch("first", 1))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_upsert_replaces_whole_rows_and_supports_deletes(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    table.upsert(rows(("a", None), ("b", 0), ("d", 4)), withdraw=F.col("key") == "b")
    assert_rows_equal(table.read(), [("a", None), ("c", 3), ("d", 4)])
    table.upsert(rows(("b", 5)))
    assert_rows_equal(
        table.read(matching=rows(("b", 0), ("z", 0)).select("key")), [("b", 5)]
    )


def test_compaction_preserves_rows_and_replay_detection(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER_WRITES", 3)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    for batch_id in range(5):
        table.upsert(
            rows(("latest", batch_id), (f"key-{batch_id}", batch_id)),
            MicroBatch("stream", batch_id),
        )
    table.upsert(rows(("latest", 99)), MicroBatch("stream", 4))
    assert table.superseded()
    assert_rows_equal(
        table.read(),
        [("latest", 4), *((f"key-{batch_id}", batch_id) for batch_id in range(5))],
    )


def test_compaction_merges_small_writes_without_rewriting_large_base(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER_WRITES", 4)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.replace(
        spark.range(20_000)
        .selectExpr("md5(string(id)) AS key", "id AS value")
        .union(rows(("gone", 0)))
    )
    table.upsert(rows(("gone", 0)), withdraw=True)
    for value in range(6):
        table.upsert(rows(("latest", value)))
    assert table.superseded() and not any(
        "/0000000001." in path for path in table.superseded()
    )
    assert_rows_equal(table.read().filter("length(key) < 32"), [("latest", 5)])
    assert table.read().count() == 20_001


def test_compaction_merges_appended_writes(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(FolderTable, "COMPACT_AFTER_WRITES", 3)
    table = FolderTable(spark, tmp_path, period=F.col("value") % 2)
    for batch_id in range(7):
        table.append(rows(("a", batch_id)), MicroBatch("stream", batch_id))
    assert len({file.split("/")[-3] for file in table.read().inputFiles()}) <= 3
    assert_rows_equal(table.read(), [("a", batch_id) for batch_id in range(7)])
    assert_rows_equal(table.read(periods=[1]), [("a", 1), ("a", 3), ("a", 5)])


def test_small_upsert_does_not_shuffle_base_and_lookup_reads_one_bucket(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.replace(spark.range(5000).selectExpr("id AS key", "id AS value"))
    table.upsert(rows(("7", -7), (None, 0)))
    base_plan, _, _ = get_physical_plan(table.read()).partition("Window")
    assert "LeftAnti" in base_plan and "Exchange hashpartitioning" not in base_plan
    assert_rows_equal(
        table.read().filter("key IS NULL OR key IN (7, 8)"),
        [("7", -7), ("8", 8), (None, 0)],
    )
    for key, expected in {"7": [("7", -7)], "8": [("8", 8)], "absent": []}.items():
        assert_rows_equal(table.find(key), expected)
        assert sum("/0000000001." in file for file in table.find(key).inputFiles()) == 1


def test_file_system_calls_per_write_do_not_grow(spark, tmp_path, monkeypatch):
    calls = []
    calls_per_write = []
    folder = VersionedFolder(spark, tmp_path)
    for name in ("exists", "names_in", "read_text"):
        monkeypatch.setattr(
            HadoopFileSystem,
            name,
            lambda *args, original=getattr(HadoopFileSystem, name): calls.append(0)
            or original(*args),
        )
    for _ in range(300):
        calls.clear()
        with folder.new_version("tag"):
            pass
        calls_per_write.append(len(calls))
    assert max(calls_per_write[250:]) <= max(calls_per_write[:5])
    calls.clear()
    assert VersionedFolder(spark, tmp_path).newest().number == 300
    assert len(calls) < 40


def test_broadcast_size_check_does_not_scan_large_files(spark, tmp_path, monkeypatch):
    spark.range(50_000).write.parquet(str(tmp_path / "large"))
    monkeypatch.setattr(settings, "broadcast_bytes", lambda session: 1000)
    assert not fits_broadcast(
        spark.read.parquet(str(tmp_path / "large")).filter(
            F.raise_error("scanned").isNull()
        )
    )


def test_replace_day_leaves_other_partitions_unchanged(spark, tmp_path):
    schema, (day1, day2, day3) = "day date, value int", (
        dt.date(2024, 5, day) for day in (1, 2, 3)
    )
    table = DatePartitionedTable(spark, tmp_path, schema, "day")
    table.replace_day(
        spark.createDataFrame([(day1, 1), (day2, 2), (day2, 2), (day3, 3)], schema),
        None,
    )
    table.replace_day(spark.createDataFrame([(day2, 20)], schema), day2)
    table.replace_day(spark.createDataFrame([(day2, 21)], schema), day2)
    table.replace_day(spark.createDataFrame([], schema), day3)
    assert_rows_equal(table.read(), [(day1, 1), (day2, 21)])


def test_run_dir_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = workspace.get_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get(
        workspace.CHECKPOINT_DIR_KEY, checkpoint_dir
    )
    assert workspace.new_run_dir(spark, "job").startswith(f"{checkpoint_dir}/job-")


def test_cluster_without_checkpoint_dir_raises():
    class FakeClusterSession:
        master, conf = "yarn", {}
        sparkContext = property(lambda self: self)
        getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(FakeClusterSession())
