"""Traffic, delay and weather queries for departure airports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.values import (
    bin_index,
    null_if_not_finite,
    is_non_empty,
    is_finite,
    is_not_null,
)
from tarmac.operators.connections import count_connections
from tarmac.operators.joins import join_lookup
from tarmac.operators.traffic import compute_departure_traffic
from tarmac.sources.warehouse import read_table
from tarmac.workspace import materialize

_QUANTILE_ACCURACY = 4000
_DISTINCT_SKETCH_BITS = 14


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's count of other departures within 30 minutes and the mean delay over the prior two hours."""
    join_keys = ["origin", "crs_dep_time"]
    flights_df = read_table(spark, data_dir, "flights").filter(is_not_null(*join_keys))
    traffic_df = materialize(compute_departure_traffic(flights_df))
    return join_lookup(
        flights_df.select("flight_id", *join_keys), traffic_df, join_keys, "inner"
    ).drop(*join_keys)


def missed_connections(
    spark: SparkSession, data_dir: str, min_layover: int = 45, max_layover: int = 180
) -> DataFrame:
    """Count scheduled connections missed due to delays, per carrier, airport and month."""
    counts_df = count_connections(
        read_table(spark, data_dir, "flights"), min_layover, max_layover
    )
    return counts_df.withColumn(
        "missed_share",
        F.try_divide("missed", F.col("connection_count") - F.col("unflown")),
    )


def rolling_origin_delay(
    spark: SparkSession, data_dir: str, window_days: int = 7
) -> DataFrame:
    """Return each airport's daily and rolling mean departure delay. The trailing window runs over daily totals."""
    daily_df = (
        read_table(spark, data_dir, "flights")
        .filter(is_not_null("origin", "flight_date") & is_finite("dep_delay"))
        .groupBy("origin", "flight_date")
        .agg(F.count("*").alias("day_flights"), F.sum("dep_delay").alias("minutes"))
    )
    rolling_window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(1 - window_days, 0)
    )
    week_flights = F.sum("day_flights").over(rolling_window)
    return daily_df.select(
        "origin",
        "flight_date",
        "day_flights",
        (F.col("minutes") / F.col("day_flights")).alias("day_mean_delay"),
        week_flights.alias("week_flights"),
        (F.sum("minutes").over(rolling_window) / week_flights).alias("week_mean_delay"),
    )


def weather_delay_histogram(
    spark: SparkSession,
    data_dir: str,
    edges: Sequence[int] = (0, 15, 30, 60, 120, 240, 480),
) -> DataFrame:
    """Count weather delays per duration bin (in minutes), including empty bins. The last bin has no upper bound."""
    labels = [f"{start}-{end}" for start, end in zip(edges, edges[1:])] + [
        f"{edges[-1]}+"
    ]
    bins = (
        F.struct(
            F.lit(start).alias("bin_start"),
            F.lit(label).alias("bin_label"),
            F.count_if(F.col("bin") == bin_number).alias("flight_count"),
        )
        for bin_number, (start, label) in enumerate(zip(edges, labels), start=1)
    )
    return (
        read_table(spark, data_dir, "flights")
        .filter(is_finite("weather_delay") & (F.col("weather_delay") > 0))
        .select(bin_index("weather_delay", edges).alias("bin"))
        .agg(F.array(*bins).alias("bins"))
        .select(F.inline("bins"))
    )


def weather_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which weather delayed at least 20% of an airport's flights."""
    is_weather_delayed = null_if_not_finite("weather_delay") > 0
    disrupted_days_df = (
        read_table(spark, data_dir, "flights")
        .filter(is_not_null("origin", "flight_date"))
        .groupBy("origin", "flight_date")
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_weather_delayed).alias("hit_count"),
            F.sum(F.when(is_weather_delayed, F.col("weather_delay"))).alias(
                "weather_minutes"
            ),
        )
        .filter(F.col("hit_count") * 5 >= F.col("flight_count"))
    )
    # Gaps and islands: the day number minus the row number is constant across consecutive days.
    streak_id = F.unix_date("flight_date") - F.row_number().over(
        Window.partitionBy("origin").orderBy("flight_date")
    )
    return (
        disrupted_days_df.withColumn("spell", streak_id)
        .groupBy("origin", "spell")
        .agg(
            F.min("flight_date").alias("first_day"),
            F.max("flight_date").alias("last_day"),
            *(
                F.sum(name).alias(name)
                for name in ("flight_count", "hit_count", "weather_minutes")
            ),
        )
        .drop("spell")
    )


def approx_delay_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate arrival delay quantiles per airport using a mergeable sketch, with a rank error well below 0.001."""
    quantiles = F.percentile_approx(
        "arr_delay", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "flights")
        .filter(is_not_null("origin") & is_finite("arr_delay"))
        .groupBy("origin")
        .agg(
            F.count("*").alias("flight_count"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("quantiles"),
        )
        .select(
            "origin", "flight_count", F.explode("quantiles").alias("pct", "arr_delay")
        )
        .select("origin", "pct", "flight_count", "arr_delay")
    )


def approx_active_airplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct airplanes departing each airport, per month and overall.

    A single scan builds monthly HyperLogLog sketches, which are merged for the overall estimate.
    """
    monthly_df = (
        read_table(spark, data_dir, "flights")
        .filter(is_not_null("origin", "flight_date") & is_non_empty("tail_num"))
        .groupBy("origin", F.trunc("flight_date", "month").alias("month"))
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg("tail_num", _DISTINCT_SKETCH_BITS).alias("airplanes"),
        )
    )
    return (
        monthly_df.withColumn(
            "time_span",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("origin", "time_span")
        .agg(
            F.sum("flights").alias("flight_count"),
            F.hll_sketch_estimate(F.hll_union_agg("airplanes")).alias(
                "airplane_estimate"
            ),
        )
    )
