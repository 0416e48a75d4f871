"""Parse, deduplicate and upsert flight history records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import to_utc_date
from tarmac.functions.typed_text import iso_instant
from tarmac.functions.values import is_not_null
from tarmac.operators.joins import join_lookup
from tarmac.operators.json_records import decode_json
from tarmac.schemas import HISTORY_FIELDS
from tarmac.workspace import materialize

HISTORY_COLUMNS = tuple(field.column for field in HISTORY_FIELDS)
FLIGHT_KEY = ("carrier", "flight_date", "flight_num", "origin")
_CORRECTED_COLUMNS = ("dep_delay", "arr_delay")


def decode_history(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` in a batch or streaming DataFrame, adding ``well_formed`` and the 13 typed history columns.

    The source writes the flight date as midnight UTC expressed in its local offset, so the correct date is
    the UTC date of that timestamp, which often differs from the date in the raw string.
    """
    return decode_json(lines, "raw_line", HISTORY_FIELDS).withColumns(
        {
            "crs_arr_time": iso_instant("crs_arr_time"),
            "crs_dep_time": iso_instant("crs_dep_time"),
            "flight_date": to_utc_date(iso_instant("flight_date")),
        }
    )


def parse_history_records(lines: DataFrame) -> DataFrame:
    """Parse history lines into typed columns, dropping malformed records and the raw text."""
    return decode_history(lines).filter("well_formed").drop("raw_line", "well_formed")


def get_latest_versions(flights: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each flight, with ``first_flight_id`` and ``version_count``.

    A row with a null in its flight key cannot be matched and is treated as a separate flight.
    """
    value_columns = [name for name in flights.columns if name not in FLIGHT_KEY]
    fallback_key = F.when(~is_not_null(*FLIGHT_KEY), F.col("flight_id"))
    return (
        flights.groupBy(*FLIGHT_KEY, fallback_key)
        .agg(
            F.max_by(F.struct(*value_columns), "flight_id").alias("latest"),
            F.min("flight_id").alias("first_flight_id"),
            F.count("*").alias("version_count"),
        )
        .select(*FLIGHT_KEY, "latest.*", "first_flight_id", "version_count")
    )


def upsert_feed(flights: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert decoded history records, which must have complete flight keys, into the flight table.

    The feed is deduplicated by keeping the highest ``line_id`` per flight. That record updates the delays of
    every matching row, or is inserted with a null ``flight_id``. The result has all flight columns,
    ``line_id`` and a ``merge_action`` of ``updated``, ``kept`` or ``inserted``.
    """
    value_columns = [name for name in HISTORY_COLUMNS if name not in FLIGHT_KEY]
    latest_records = materialize(
        feed.groupBy(*FLIGHT_KEY)
        .agg(F.max_by(F.struct("line_id", *value_columns), "line_id").alias("line"))
        .select(*FLIGHT_KEY, "line.*")
    )
    corrections = latest_records.select(
        *FLIGHT_KEY, "line_id", F.struct(*_CORRECTED_COLUMNS).alias("corrected")
    )
    joined = join_lookup(flights, corrections, FLIGHT_KEY)

    is_updated = is_not_null("line_id")
    existing_flights = joined.withColumns(
        {
            name: F.when(is_updated, F.col("corrected")[name]).otherwise(F.col(name))
            for name in _CORRECTED_COLUMNS
        }
    ).select(
        *flights.columns,
        "line_id",
        F.when(is_updated, "updated").otherwise("kept").alias("merge_action")
    )
    new_flights = latest_records.join(
        joined.filter(is_updated).select("line_id").distinct(), "line_id", "left_anti"
    )
    return existing_flights.unionByName(
        new_flights.withColumn("merge_action", F.lit("inserted")),
        allowMissingColumns=True,
    )
