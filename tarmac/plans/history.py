"""Flight history maintenance: profiling, data quality audits, sampling, deduplication and upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import HISTORY_WEEKDAY_BASE, calendar_features
from tarmac.functions.values import (
    all_of,
    null_if_not_finite,
    is_non_empty,
    is_not_null,
)
from tarmac.jobs.loading import merge_history
from tarmac.ml.features import TRAINING_COLUMNS
from tarmac.operators.distances import ROUTE_KEY
from tarmac.operators.history import FLIGHT_KEY, get_latest_versions
from tarmac.operators.inspection import (
    find_failed_checks,
    count_nulls,
    sample_by_hash,
    find_rows_with_nulls,
)
from tarmac.operators.joins import join_lookup
from tarmac.operators.ranking import top_n_per_group
from tarmac.sources.warehouse import read_table
from tarmac.workspace import new_run_dir

_FLIGHT_SUMMARY_COLUMNS = (*FLIGHT_KEY, "dest", "dep_delay", "arr_delay")


def flight_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per flight column, omitting columns with none."""
    return count_nulls(read_table(spark, data_dir, "flights"))


def incomplete_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with nulls in training columns, along with the names of those columns."""
    incomplete = find_rows_with_nulls(
        read_table(spark, data_dir, "flights"), sorted(TRAINING_COLUMNS)
    )
    return incomplete.select(
        "flight_id", "carrier", "flight_date", "origin", "dest", "null_columns"
    )


def sample_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, hash-based sample of about 0.1% of flights."""
    sample = sample_by_hash(read_table(spark, data_dir, "flights"), ["flight_id"])
    return sample.select(
        "flight_id",
        "carrier",
        "origin",
        "dest",
        "crs_dep_time",
        "dep_delay",
        "arr_delay",
    )


def earliest_departures(
    spark: SparkSession, data_dir: str, per_day: int = 6
) -> DataFrame:
    """Return the earliest ``per_day`` scheduled departures of each day. Null departure times sort first."""
    flights = read_table(spark, data_dir, "flights").filter(is_not_null("flight_date"))
    earliest = top_n_per_group(
        flights, ["flight_date"], ["crs_dep_time", "flight_id"], per_day
    )
    return earliest.select(
        "flight_date",
        "place",
        "flight_id",
        "crs_dep_time",
        "carrier",
        "flight_num",
        "origin",
        "dest",
    )


def deduplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded version of each flight, with its version count."""
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id", *_FLIGHT_SUMMARY_COLUMNS
    )
    return get_latest_versions(flights).select(
        "flight_id", "first_flight_id", "version_count", *_FLIGHT_SUMMARY_COLUMNS
    )


def merge_history_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the raw history feed into the flights table."""
    run_dir = new_run_dir(spark, "merge-history")
    flights = read_table(spark, data_dir, "flights")
    history_lines = read_table(spark, data_dir, "history_lines")
    merged = merge_history(
        flights, history_lines, f"{run_dir}/flights", f"{run_dir}/quarantine"
    )
    return merged.select(
        "flight_id", "line_id", "merge_action", *_FLIGHT_SUMMARY_COLUMNS
    )


def flight_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each flight's failed consistency checks, internal and against the distance, airline and airplane tables."""
    calendar = calendar_features("flight_date", HISTORY_WEEKDAY_BASE)
    flights = enriched = read_table(spark, data_dir, "flights").select(
        "flight_id",
        "carrier",
        "tail_num",
        *ROUTE_KEY,
        "distance",
        "crs_dep_time",
        "crs_arr_time",
        "flight_date",
        *calendar,
    )
    lookups = {
        "route": (
            read_table(spark, data_dir, "route_distances").toDF(
                *ROUTE_KEY, "stored_distance"
            ),
            ROUTE_KEY,
        ),
        "carrier": (
            read_table(spark, data_dir, "airlines").select("carrier").distinct(),
            ["carrier"],
        ),
        "airplane": (
            read_table(spark, data_dir, "airplanes").select("tail_num").distinct(),
            ["tail_num"],
        ),
    }
    for name, (lookup, join_keys) in lookups.items():
        enriched = join_lookup(
            enriched,
            lookup.withColumn(f"{name}_found", F.lit(True)),
            join_keys,
            keys_from=flights,
        )

    failure_conditions = {
        "calendar": ~all_of(
            F.col(name) == expected for name, expected in calendar.items()
        ),
        "schedule": F.col("crs_arr_time") <= F.col("crs_dep_time"),
        "distance": F.abs(
            null_if_not_finite("distance") - null_if_not_finite("stored_distance")
        )
        > 10,
        "unknown_route": is_not_null(*ROUTE_KEY) & ~is_not_null("route_found"),
        "unknown_carrier": is_not_null("carrier") & ~is_not_null("carrier_found"),
        "unknown_airplane": is_non_empty("tail_num") & ~is_not_null("airplane_found"),
    }
    return find_failed_checks(enriched, "flight_id", failure_conditions)
