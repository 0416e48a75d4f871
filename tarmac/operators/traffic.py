"""Airport traffic and delay metrics around each scheduled departure."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.functions.calendar import MICROS_PER_MINUTE
from tarmac.functions.values import null_if_not_finite, floor_div, zero_if_null


def compute_departure_traffic(
    flights_df: DataFrame, nearby_minutes: int = 30, prior_minutes: int = 120
) -> DataFrame:
    """Compute traffic metrics per ``origin`` and ``crs_dep_time``, which must not be null.

    ``nearby_departures`` counts the other departures up to ``nearby_minutes`` before or after, and
    ``prior_mean_delay`` averages the finite departure delays in the preceding ``prior_minutes``.

    Flights are pre-aggregated by timestamp, then bucketed into blocks of ``prior_minutes`` with rows
    replicated from adjacent blocks, so a hub is spread across many tasks. All window frames are
    expanding, which keeps the cost linear regardless of schedule density.
    """
    if nearby_minutes > prior_minutes:
        raise ValueError("The nearby period must not be longer than the prior period.")
    nearby_us = nearby_minutes * MICROS_PER_MINUTE
    prior_us = prior_minutes * MICROS_PER_MINUTE
    time, shift = F.col("time"), F.col("shift")
    bucketed_df = (
        flights_df.groupBy("origin", F.unix_micros("crs_dep_time").alias("time"))
        .agg(
            F.count("*").alias("departures"),
            F.count(null_if_not_finite("dep_delay")).alias("delays"),
            F.sum(null_if_not_finite("dep_delay")).alias("minutes"),
        )
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .filter((shift >= 0) | (F.pmod(time, F.lit(prior_us)) < nearby_us))
        .withColumn("block", floor_div(time, prior_us) + shift)
    )
    asc_window = Window.partitionBy("block", "origin").orderBy(time)
    desc_window = Window.partitionBy("block", "origin").orderBy(time.desc())

    def sum_up_to(offset: int, value: Column, window: WindowSpec) -> Column:
        return zero_if_null(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    def sum_prior_period(col_name: str) -> Column:
        current_block_sum = sum_up_to(
            -1, F.when(shift == 0, F.col(col_name)), asc_window
        )
        return current_block_sum + sum_up_to(
            prior_us, F.when(shift == 1, F.col(col_name)), desc_window
        )

    departures = F.col("departures")
    nearby_count = sum_up_to(nearby_us, departures, asc_window) - sum_up_to(
        -nearby_us - 1, departures, asc_window
    )
    return (
        bucketed_df.select(
            "origin",
            F.timestamp_micros(time).alias("crs_dep_time"),
            "shift",
            (nearby_count - 1).alias("nearby_departures"),
            F.try_divide(sum_prior_period("minutes"), sum_prior_period("delays")).alias(
                "prior_mean_delay"
            ),
        )
        .filter(shift == 0)
        .drop("shift")
    )
