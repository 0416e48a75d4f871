"""Materialize intermediate tables to shared storage while limiting disk usage in long-running jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.sources.versions import VersionedFolder
from tarmac.workspace import new_run_dir

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a table that survives executor loss, and clean up the upstream shuffle files."""
    return _write_and_reload(rows, new_run_dir(rows.sparkSession, "table"))


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, but write to a new temporary directory that is deleted when the context exits."""
    spark = rows.sparkSession
    temp_dir = new_run_dir(spark, "scratch")
    try:
        yield _write_and_reload(rows, temp_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def load_or_compute(
    spark: SparkSession, location: str, compute: Callable[[], DataFrame], source: str
) -> DataFrame:
    """Load the table at ``location``, computing it only if no previous run has committed it.

    ``source`` identifies the input. Raises ValueError if the existing table was built from a different source.
    """
    versions = VersionedFolder(spark, location)
    if versions.newest() is None:
        rows = compute()
        with versions.new_version(source, rows.schema.jsonValue()) as pending_version:
            _write_and_reload(rows, pending_version.path)
    latest_version = versions.newest()
    if latest_version.tag != source:
        raise ValueError(
            f"{location} holds a result for {latest_version.tag}, not for {source}"
        )
    return spark.read.schema(StructType.fromJson(latest_version.schema)).parquet(
        latest_version.path
    )


@contextmanager
def configured(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration for actions run inside the context."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _write_and_reload(rows: DataFrame, output_dir: str) -> DataFrame:
    with configured(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF_KEY: "true"}):
        rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)
