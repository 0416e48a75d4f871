"""Readers for the warehouse, a directory with one Parquet file or dataset per table, named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import TABLE_SCHEMAS

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        get_table_path(data_dir, table)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table as a stream that also picks up files added later."""
    # The file source requires a directory or glob. A glob matching only this table also works for a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(get_table_path(escaped_dir, f"{{{table}}}"))
