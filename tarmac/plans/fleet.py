"""Queries for carriers, their fleets and the airplane registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.values import (
    null_if_empty,
    floor_div,
    is_non_empty,
    is_finite,
    is_not_null,
)
from tarmac.operators.ordered import OrderedGroups, before, row_count
from tarmac.sources.warehouse import read_table

UNKNOWN_MANUFACTURER = "UNKNOWN"
_LOGBOOK_COLUMNS = ("carrier", "flight_date", "flight_num", "origin", "dest")


def flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per calendar month."""
    return (
        read_table(spark, data_dir, "flights")
        .filter(is_not_null("flight_date"))
        .groupBy(
            F.year("flight_date").alias("flight_year"),
            F.month("flight_date").alias("flight_month"),
        )
        .agg(F.count("*").alias("total_flights"))
    )


def list_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct carrier codes in the flight history."""
    return (
        read_table(spark, data_dir, "flights")
        .select("carrier")
        .filter(is_not_null("carrier"))
        .distinct()
    )


def carrier_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's sorted tail numbers, deduplicating them before they are collected into an array."""
    return (
        read_table(spark, data_dir, "flights")
        .filter(is_not_null("carrier"))
        .select("carrier", null_if_empty("tail_num").alias("tail_num"))
        .distinct()
        .groupBy("carrier")
        .agg(
            F.count("tail_num").alias("fleet_count"),
            F.sort_array(F.collect_list("tail_num")).alias("tail_numbers"),
        )
    )


def airline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet, name, site, logo and summary of each carrier with flights, one row per distinct profile."""
    profiles = read_table(spark, data_dir, "airlines").distinct()
    fleets = carrier_fleet(spark, data_dir).join(profiles, "carrier", "left")
    return fleets.select(*profiles.columns, "fleet_count", "tail_numbers")


def flights_per_airplane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each airplane's flights into a sorted array. Use ``airplane_logbook_pages`` if too large for one row."""
    flights = _read_airplane_flights(spark, data_dir)
    ordered_groups = OrderedGroups(flights, ["tail_num"], _LOGBOOK_COLUMNS)
    logbooks = ordered_groups.collect(flights, F.struct(*_LOGBOOK_COLUMNS), "flights")
    return logbooks.select(
        "tail_num", F.size("flights").cast("bigint").alias("flight_count"), "flights"
    )


def airplane_logbook_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each airplane's flights to support tail numbers whose full list would not fit in one row."""
    flights = _read_airplane_flights(spark, data_dir)
    ordered_groups = OrderedGroups(
        flights, ["tail_num"], [*_LOGBOOK_COLUMNS, "flight_id"]
    )
    return (
        ordered_groups.scan(flights, position=before(row_count()))
        .groupBy("tail_num", (floor_div("position", page_size) + 1).alias("page_no"))
        .agg(F.sort_array(F.collect_list(F.struct(*_LOGBOOK_COLUMNS))).alias("flights"))
    )


def airplanes_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct registered airplanes per manufacturer."""
    return (
        read_table(spark, data_dir, "airplanes")
        .filter(is_non_empty("tail_num"))
        .groupBy(
            F.coalesce(
                null_if_empty("manufacturer"), F.lit(UNKNOWN_MANUFACTURER)
            ).alias("manufacturer")
        )
        .agg(F.count_distinct("tail_num").alias("total"))
    )


def delay_by_manufacturer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean arrival delay by manufacturer and five-year age band (-1 if the age is null or outside 0-99).

    If a tail number has several registry records, the one with the latest build year is used.
    """
    build_year = F.col("build_year").cast("bigint")
    manufacturer = F.col("manufacturer")
    sort_key = F.struct(
        build_year.isNull(), -build_year, manufacturer.isNull(), manufacturer
    )
    registry = (
        read_table(spark, data_dir, "airplanes")
        .filter(is_non_empty("tail_num"))
        .groupBy("tail_num")
        .agg(
            F.min(sort_key)["manufacturer"].alias("manufacturer"),
            F.max("build_year").alias("build_year"),
        )
    )
    yearly_totals = (
        read_table(spark, data_dir, "flights")
        .filter(is_not_null("flight_date") & is_finite("arr_delay"))
        .groupBy(
            null_if_empty("tail_num").alias("tail_num"),
            F.year("flight_date").cast("bigint").alias("year"),
        )
        .agg(F.count("*").alias("flights"), F.sum("arr_delay").alias("minutes"))
    )
    age = F.col("year") - F.col("build_year")
    return (
        yearly_totals.join(registry, "tail_num", "left")
        .groupBy(
            F.coalesce(
                null_if_empty("manufacturer"), F.lit(UNKNOWN_MANUFACTURER)
            ).alias("manufacturer"),
            F.when(age.between(0, 99), age - age % 5)
            .otherwise(-1)
            .cast("int")
            .alias("age_band"),
        )
        .agg(
            F.sum("flights").alias("flight_count"),
            F.count_distinct("tail_num").alias("airplane_count"),
            (F.sum("minutes") / F.sum("flights")).alias("mean_arr_delay"),
        )
    )


def _read_airplane_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = read_table(spark, data_dir, "flights").filter(is_non_empty("tail_num"))
    return flights.select("tail_num", "flight_id", *_LOGBOOK_COLUMNS)
