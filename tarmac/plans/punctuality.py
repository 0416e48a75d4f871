"""On-time performance queries for carriers and routes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.delay_classes import FOUR_CLASSES, is_very_late
from tarmac.functions.values import (
    null_if_not_finite,
    is_finite,
    is_not_null,
    zero_if_null,
)
from tarmac.ml.clustering import with_clusters
from tarmac.ml.regression import fit_least_squares_by_group
from tarmac.operators.distances import ROUTE_KEY
from tarmac.operators.ordered import OrderedGroups, before, overall, total
from tarmac.operators.ranking import top_n_per_group
from tarmac.sources.warehouse import read_table
from tarmac.workspace import materialize

_CLASS_COLUMNS = ("early", "slightly_early", "slightly_late", "very_late")
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
_HHMM_PATTERN = r"\A(([01]\d|2[0-3])[0-5]\d|2400)\z"


def carrier_punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delay class counts and mean arrival delay by carrier and month, by carrier, and overall."""
    delay = null_if_not_finite("arr_delay")
    count_exprs = {
        "flight_count": F.count("*"),
        "unarrived": F.count_if(delay.isNull()),
        **{
            name: F.count_if(FOUR_CLASSES.classify(delay) == index)
            for index, name in enumerate(_CLASS_COLUMNS)
        },
    }
    # Pre-aggregate by month so the rollup does not expand every flight into three rows.
    monthly_stats = (
        read_table(spark, data_dir, "flights")
        .filter(is_not_null("carrier", "flight_date"))
        .groupBy("carrier", F.trunc("flight_date", "month").alias("month_start"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sum(delay).alias("minutes"),
        )
    )
    # Spark's rollup emits no grand total for empty input, so add an all-null row to guarantee one.
    null_row = spark.range(1, numPartitions=1).select()
    return (
        monthly_stats.unionByName(null_row, allowMissingColumns=True)
        .rollup("carrier", "month_start")
        .agg(
            F.when(F.grouping_id() == 0, "month")
            .when(F.grouping_id() == 1, "carrier")
            .otherwise("all")
            .alias("grain"),
            *(zero_if_null(F.sum(name)).alias(name) for name in count_exprs),
            F.try_divide(
                F.sum("minutes"), F.sum("flight_count") - F.sum("unarrived")
            ).alias("mean_arr_delay"),
        )
        .filter(is_not_null("carrier") | (F.col("grain") == "all"))
        .select("grain", "carrier", "month_start", *count_exprs, "mean_arr_delay")
    )


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, exact median and exact 90th percentile of arrival delay per route.

    All statistics are derived from a histogram of distinct delays, which avoids sorting individual flights.
    """
    delay = F.col("arr_delay")
    frequency = F.col("count")
    flight_count = F.col("flight_count")
    histogram = materialize(
        _read_arrivals(spark, data_dir, *ROUTE_KEY)
        .groupBy(*ROUTE_KEY, "arr_delay", "carrier")
        .count()
    )
    cumulative = OrderedGroups(histogram, ROUTE_KEY, ["arr_delay", "carrier"]).scan(
        histogram,
        below=before(total(frequency)),
        flight_count=overall(total(frequency)),
        minutes=overall(total(frequency * delay)),
    )
    mean = F.col("minutes") / flight_count

    def percentile(percent: int) -> Column:
        return F.min(
            F.when((F.col("below") + frequency) * 100 >= flight_count * percent, delay)
        )

    return cumulative.groupBy(*ROUTE_KEY, "flight_count").agg(
        F.count_distinct("carrier").alias("carrier_count"),
        F.min(mean).alias("mean_delay"),
        F.sqrt(
            F.try_divide(F.sum(frequency * (delay - mean) ** 2), flight_count - 1)
        ).alias("stddev_delay"),
        percentile(50).alias("median_delay"),
        percentile(90).alias("p90_delay"),
    )


def worst_routes_per_carrier(
    spark: SparkSession, data_dir: str, top_n: int = 5, min_flights: int = 5
) -> DataFrame:
    """Return each carrier's ``top_n`` routes by share of very late arrivals."""
    route_stats = (
        _read_arrivals(spark, data_dir, "carrier", *ROUTE_KEY)
        .groupBy("carrier", *ROUTE_KEY)
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_very_late()).alias("very_late"),
        )
        .filter(F.col("flight_count") >= min_flights)
        .withColumn("very_late_share", F.col("very_late") / F.col("flight_count"))
    )
    ranked = top_n_per_group(
        route_stats,
        ["carrier"],
        [F.desc("very_late_share"), F.desc("flight_count"), *ROUTE_KEY],
        top_n,
    )
    return ranked.select(
        "carrier", "place", *ROUTE_KEY, "flight_count", "very_late", "very_late_share"
    )


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure delay by local departure hour, pivoted by weekday. Time 2400 maps to hour 0."""
    hour = F.substring("dep_time", 1, 2).try_cast("int") % 24
    weekday_means = (
        F.avg(F.when(F.weekday("flight_date") == index, F.col("dep_delay"))).alias(name)
        for index, name in enumerate(_WEEKDAYS)
    )
    return (
        read_table(spark, data_dir, "flights")
        .filter(
            is_not_null("flight_date")
            & is_finite("dep_delay")
            & F.col("dep_time").rlike(_HHMM_PATTERN)
        )
        .groupBy(hour.alias("dep_hour"))
        .agg(F.count("*").alias("flight_count"), *weekday_means)
    )


def carrier_delay_regression(
    spark: SparkSession, data_dir: str, min_flights: int = 30
) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay and distance for each carrier."""
    flights = _read_arrivals(spark, data_dir, "carrier").filter(
        is_finite("dep_delay", "distance")
    )
    flights = flights.select(
        "flight_id", "carrier", "arr_delay", "dep_delay", "distance"
    )
    fits = fit_least_squares_by_group(
        flights, "carrier", y="arr_delay", x="dep_delay", z="distance"
    )
    return fits.withColumnRenamed("row_count", "flight_count").filter(
        F.col("flight_count") >= min_flights
    )


def cluster_routes_by_delay(
    spark: SparkSession, data_dir: str, num_clusters: int = 4, min_flights: int = 10
) -> DataFrame:
    """Cluster routes with k-means, using their shares of the four delay classes as features."""
    share_exprs = {
        f"share_{index}": F.count_if(FOUR_CLASSES.classify() == index) / F.count("*")
        for index in range(len(FOUR_CLASSES))
    }
    route_features = (
        _read_arrivals(spark, data_dir, *ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("flight_count"),
            *(expr.alias(name) for name, expr in share_exprs.items()),
        )
        .filter(F.col("flight_count") >= min_flights)
    )
    return with_clusters(materialize(route_features), list(share_exprs), num_clusters)


def _read_arrivals(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Read flights with a finite arrival delay and no nulls in ``required_columns``."""
    return read_table(spark, data_dir, "flights").filter(
        is_not_null(*required_columns) & is_finite("arr_delay")
    )
