"""Parse route distances from CSV and look them up by route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.typed_text import typed_number
from tarmac.functions.values import is_non_empty, is_not_null
from tarmac.operators.joins import join_lookup

ROUTE_KEY = ("origin", "dest")
UNKNOWN_ROUTE_DISTANCE = 0.0

CSV_HEADER = "Origin,Dest,Distance"
_CSV_SCHEMA = "origin string, dest string, distance string, _wrong_field_count string"
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_wrong_field_count"}
# Spark's CSV parser fails the whole job on a line with many more fields than this. A line with this many commas
# is parsed only if it has three fields, with all other commas in quotes; otherwise it is invalid anyway.
_MAX_PARSER_FIELDS = 20_000
_CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^,"][^,]*+)'


def decode_distances(lines: DataFrame) -> DataFrame:
    """Parse the CSV records in ``raw_line``, adding ``origin``, ``dest``, ``distance`` and ``valid``.

    Empty lines and headers are skipped, including headers repeated in concatenated files.
    """
    line, record = F.col("raw_line"), F.col("record")
    is_parsable = (F.regexp_count(line, F.lit(",")) < _MAX_PARSER_FIELDS) | line.rlike(
        f"^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$"
    )
    is_valid = (
        record["_wrong_field_count"].isNull()
        & is_non_empty(*ROUTE_KEY)
        & is_not_null("distance")
    )
    return (
        lines.filter(~line.isin("", CSV_HEADER))
        .withColumn(
            "record", F.from_csv(F.when(is_parsable, line), _CSV_SCHEMA, _CSV_OPTIONS)
        )
        .select(
            "*",
            "record.origin",
            "record.dest",
            typed_number(record["distance"]).alias("distance"),
        )
        .withColumn("valid", F.coalesce(is_valid, F.lit(False)))
        .drop("record")
    )


def deduplicate_distances(decoded: DataFrame) -> DataFrame:
    """Keep the largest valid distance per directed route, so the result does not depend on line order."""
    return (
        decoded.filter("valid")
        .groupBy(*ROUTE_KEY)
        .agg(F.max("distance").alias("distance"))
    )


def with_distance(df: DataFrame, distances: DataFrame) -> DataFrame:
    """Add the stored ``distance`` of each row's directed route, defaulting to 0 for unknown routes."""
    joined = join_lookup(df, distances.withColumn("_stored", F.lit(True)), ROUTE_KEY)
    distance = F.when(F.col("_stored"), F.col("distance")).otherwise(
        UNKNOWN_ROUTE_DISTANCE
    )
    return joined.select(*df.columns, distance.alias("distance"))
