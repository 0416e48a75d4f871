"""Airplane rotation queries: inbound delays, delay propagation and carrier history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import MICROS_PER_MINUTE, time_diff
from tarmac.functions.delay_classes import is_very_late
from tarmac.functions.values import null_if_not_finite, is_non_empty, is_not_null
from tarmac.operators.ordered import (
    OrderedGroups,
    after,
    before,
    greatest,
    least,
    overall,
    row_count,
    total,
)
from tarmac.sources.warehouse import read_table


def inbound_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg with the airplane's previous flight, inbound delay and scheduled ground time."""
    legs, _ = _build_legs_with_previous(
        read_table(spark, data_dir, "flights"),
        previous_columns=["arr_delay", "crs_arr_time", "dest"],
    )
    return legs.select(
        "flight_id",
        "tail_num",
        F.col("previous.flight_id").alias("previous_flight_id"),
        null_if_not_finite("previous.arr_delay").alias("inbound_delay"),
        time_diff("previous.crs_arr_time", "crs_dep_time", MICROS_PER_MINUTE).alias(
            "ground_minutes"
        ),
        F.coalesce(F.col("previous.dest") == F.col("origin"), F.lit(False)).alias(
            "connected"
        ),
    )


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of two or more connected, very late legs flown by the same airplane on the same day."""
    flights = read_table(spark, data_dir, "flights")
    legs, rotations = _build_legs_with_previous(
        flights, previous_columns=["arr_delay", "flight_date", "dest"]
    )
    continues_chain = (
        is_very_late("previous.arr_delay")
        & (F.col("previous.flight_date") == F.col("flight_date"))
        & (F.col("previous.dest") == F.col("origin"))
    )
    chain_start_flag = F.when(continues_chain, 0).otherwise(1).alias("starts")
    very_late_legs = legs.filter(is_very_late()).select(
        "tail_num",
        "crs_dep_time",
        "flight_id",
        "flight_date",
        "origin",
        "dest",
        "arr_delay",
        chain_start_flag,
    )
    return (
        rotations.scan(very_late_legs, earlier_starts=before(total("starts")))
        .groupBy("tail_num", "flight_date", F.col("earlier_starts") + F.col("starts"))
        .agg(
            F.min_by(F.struct("flight_id", "origin"), "crs_dep_time").alias("first"),
            F.max_by(F.struct("flight_id", "dest"), "crs_dep_time").alias("last"),
            F.count("*").alias("leg_count"),
            F.sum("arr_delay").alias("total_arr_delay"),
        )
        .filter(F.col("leg_count") >= 2)
        .select(
            F.col("first.flight_id").alias("first_flight_id"),
            F.col("last.flight_id").alias("last_flight_id"),
            "tail_num",
            "flight_date",
            F.col("first.origin").alias("first_origin"),
            F.col("last.dest").alias("last_dest"),
            "leg_count",
            "total_arr_delay",
        )
    )


def airplane_carrier_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each airplane's carrier history as SCD Type 2 periods. Each period ends when the next begins."""
    flights = (
        read_table(spark, data_dir, "flights")
        .filter(is_non_empty("tail_num") & is_not_null("carrier", "crs_dep_time"))
        .select("tail_num", "crs_dep_time", "flight_id", "carrier")
    )
    rotations = OrderedGroups(flights, ["tail_num"], ["crs_dep_time", "flight_id"])
    carrier_changes = rotations.scan(
        flights,
        previous=before(greatest(F.struct("crs_dep_time", "flight_id", "carrier"))),
        position=before(row_count()),
        all_flights=overall(row_count()),
    ).filter(~F.col("previous.carrier").eqNullSafe(F.col("carrier")))
    next_change = after(least(F.struct("position", "crs_dep_time")))
    periods = rotations.scan(
        carrier_changes, earlier=before(row_count()), next=next_change
    )
    return periods.select(
        "tail_num",
        (F.col("earlier") + 1).cast("int").alias("period_no"),
        "carrier",
        F.col("crs_dep_time").alias("valid_from"),
        F.col("next.crs_dep_time").alias("valid_to"),
        (F.coalesce("next.position", "all_flights") - F.col("position")).alias(
            "flight_count"
        ),
    )


def _build_legs_with_previous(
    flights: DataFrame, previous_columns: list[str]
) -> tuple[DataFrame, OrderedGroups]:
    """Deduplicate flights by airplane and departure time, and add the preceding leg as ``previous``.

    Among duplicates, the last loaded row sorts first and is kept. It is the only one whose predecessor
    has a different departure time, so a single window both deduplicates and finds the previous leg.
    """
    flights = flights.filter(is_non_empty("tail_num") & is_not_null("crs_dep_time"))
    rotations = OrderedGroups(
        flights, ["tail_num"], ["crs_dep_time", F.bitwise_not("flight_id")]
    )
    legs = rotations.scan(
        flights,
        previous=before(
            greatest(F.struct("crs_dep_time", "flight_id", *previous_columns))
        ),
    )
    return (
        legs.filter(~F.col("previous.crs_dep_time").eqNullSafe(F.col("crs_dep_time"))),
        rotations,
    )
