"""Spark session setup and configuration accessors."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tarmac.broadcastBytes"
MIN_SLICE_ROWS = "spark.tarmac.minSliceRows"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Jobs rebuild wide expressions for every batch. Capturing each expression's Python call site costs
    # several JVM round trips, and a single job overflows the default codegen cache of 100 classes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(name: str) -> SparkSession:
    """Build a session for the CLI. The master and resource settings come from ``spark-submit``."""
    return SparkSession.builder.appName(name).config(map=SESSION_SETTINGS).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice when splitting a skewed group."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "5000"))


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
