"""Readers for line-delimited text files: flight history (JSON Lines) and distances (CSV).

Files are read as lines and parsed afterwards, so malformed records can be quarantined with their raw text.
The codec is inferred from the file extension; bzip2 and uncompressed files are splittable.
"""

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.warehouse import MAX_BATCH_BYTES


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or directory into a ``raw_line`` column."""
    return spark.read.text(path).select("value").toDF("raw_line")


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of files arriving in a directory into a ``raw_line`` column."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.text(input_dir).select("value").toDF("raw_line")
