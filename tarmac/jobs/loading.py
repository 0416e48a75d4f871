"""Load raw files into tables. Unparseable records are quarantined with their raw text, never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.values import is_not_null
from tarmac.operators.distances import decode_distances, deduplicate_distances
from tarmac.operators.history import (
    FLIGHT_KEY,
    HISTORY_COLUMNS,
    decode_history,
    upsert_feed,
)
from tarmac.sources.locations import open_distance_table
from tarmac.sources.tables import FolderTable
from tarmac.sources.text_files import read_lines
from tarmac.workspace import materialize_table


def validate_history(
    lines: DataFrame, is_usable: Column, quarantine_path: str
) -> DataFrame:
    """Decode history lines once and quarantine those that are malformed or fail the ``is_usable`` check.

    Returns all well-formed records with a boolean ``usable`` column.
    """
    reason = F.when(~F.col("well_formed"), "malformed").when(~is_usable, "incomplete")
    decoded_df = materialize_table(
        decode_history(lines)
        .withColumn("reason", reason)
        .withColumn("raw_line", F.when(is_not_null("reason"), F.col("raw_line")))
    )
    rejected_df = decoded_df.filter(is_not_null("reason")).select(
        *lines.columns, "reason"
    )
    FolderTable(lines.sparkSession, quarantine_path, rejected_df.schema).replace(
        rejected_df
    )
    records = decoded_df.filter("well_formed").withColumn(
        "usable", ~is_not_null("reason")
    )
    return records.drop("raw_line", "well_formed", "reason")


def ingest_history(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load plain or compressed JSON Lines files into the typed history table, overwriting existing data."""
    decoded_df = decode_history(read_lines(spark, input_path))
    decoded_df = decoded_df.withColumn(
        "raw_line", F.when(~F.col("well_formed"), F.col("raw_line"))
    )

    def write_quarantine(malformed_df: DataFrame) -> None:
        FolderTable(spark, quarantine_path).replace(
            malformed_df.select("raw_line", F.lit("malformed").alias("reason"))
        )

    table = FolderTable(spark, table_path, decoded_df.select(*HISTORY_COLUMNS).schema)
    return table.replace_sifted(decoded_df, "well_formed", write_quarantine)


def merge_history(
    flights: DataFrame, lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert numbered history lines into ``flights`` and overwrite the table at ``table_path`` with the result.

    ``flights`` may be read from that same table, which is replaced only after the result is fully written.
    """
    updates = validate_history(lines, is_not_null(*FLIGHT_KEY), quarantine_path).filter(
        "usable"
    )
    merged_df = upsert_feed(flights.drop("line_id", "merge_action"), updates)
    return FolderTable(flights.sparkSession, table_path, merged_df.schema).replace(
        merged_df
    )


def load_distances(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert route distances from CSV files into the distance table and return the full table."""
    decoded_df = decode_distances(read_lines(spark, input_path))
    rejected_df = decoded_df.filter(~F.col("valid")).select("raw_line")
    FolderTable(spark, quarantine_path, rejected_df.schema).replace(rejected_df)
    table = open_distance_table(spark, table_path)
    table.upsert(deduplicate_distances(decoded_df))
    return table.read()
