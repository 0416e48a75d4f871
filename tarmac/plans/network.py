"""Graph queries on the route network: PageRank, connected components and shortest paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import MICROS_PER_MINUTE
from tarmac.functions.values import is_non_empty, is_finite, is_not_null
from tarmac.operators.distances import ROUTE_KEY
from tarmac.operators.graph import shortest_paths, connected_components, pagerank
from tarmac.operators.joins import fits_broadcast, join_lookup
from tarmac.sources.warehouse import read_table
from tarmac.workspace import materialize, materialize_table


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by flight count."""
    routes = (
        read_table(spark, data_dir, "flights")
        .filter(is_non_empty(*ROUTE_KEY) & (F.col("origin") != F.col("dest")))
        .groupBy(*ROUTE_KEY)
        .count()
    )
    return pagerank(routes.toDF("source", "target", "weight")).toDF(
        "airport", "departures", "score"
    )


def carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's route network for each month."""
    edges = (
        read_table(spark, data_dir, "flights")
        .filter(is_not_null("flight_date") & is_non_empty("carrier", *ROUTE_KEY))
        .select("carrier", F.trunc("flight_date", "month"), *ROUTE_KEY)
        .toDF("carrier", "month_start", "node", "other")
    )
    return connected_components(edges, ["carrier", "month_start"]).select(
        "carrier",
        "month_start",
        F.col("node").alias("airport"),
        "component",
        "component_size",
    )


def shortest_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest distance in miles and the fewest legs over stored routes for each requested airport pair."""
    forms = read_table(spark, data_dir, "request_forms")
    requested_routes = materialize(
        forms.filter(is_non_empty(*ROUTE_KEY) & (F.col("origin") != F.col("dest")))
        .select(*ROUTE_KEY)
        .distinct()
    )
    edges = read_table(spark, data_dir, "route_distances").filter(
        is_finite("distance") & (F.col("distance") > 0)
    )
    can_broadcast = fits_broadcast(edges)

    def extend_paths(frontier: DataFrame) -> DataFrame:
        next_legs = edges.withColumnRenamed("origin", "via")
        joined = join_lookup(
            frontier.withColumnRenamed("dest", "via"),
            next_legs,
            ["via"],
            "inner",
            small=can_broadcast,
        )
        return joined.select(
            *ROUTE_KEY, (F.col("cost") + F.col("distance")).alias("cost")
        )

    first_legs = edges.join(
        requested_routes.select("origin").distinct(), "origin"
    ).withColumnRenamed("distance", "cost")
    paths = shortest_paths(first_legs, ROUTE_KEY, extend_paths)
    return requested_routes.join(paths, list(ROUTE_KEY), "left").withColumnRenamed(
        "cost", "shortest_miles"
    )


def earliest_arrivals_from_hub(
    spark: SparkSession, data_dir: str, connection_minutes: int = 45
) -> DataFrame:
    """Find each day's earliest arrival and fewest legs to each airport from the airport with the most departures."""
    legs = materialize_table(
        read_table(spark, data_dir, "flights")
        .filter(
            is_not_null("flight_date", *ROUTE_KEY)
            & (F.col("crs_arr_time") > F.col("crs_dep_time"))
        )
        .groupBy(
            "flight_date",
            "origin",
            F.col("dest").alias("airport"),
            F.unix_micros("crs_dep_time").alias("leaves"),
        )
        .agg(
            F.min(F.unix_micros("crs_arr_time")).alias("cost"),
            F.count("*").alias("flights"),
        )
    )
    departure_counts = legs.groupBy("origin").agg(F.sum("flights").alias("flights"))
    busiest_airport = departure_counts.orderBy(F.desc("flights"), "origin").first()
    hub = F.lit(busiest_airport["origin"] if busiest_airport else None)
    legs = legs.filter(F.col("airport") != hub)

    def find_connections(arrivals: DataFrame) -> DataFrame:
        ready_times = arrivals.select(
            "flight_date",
            "airport",
            F.col("cost") + connection_minutes * MICROS_PER_MINUTE,
        )
        joined = join_lookup(
            legs,
            ready_times.toDF("flight_date", "origin", "ready"),
            ["flight_date", "origin"],
            "inner",
        )
        return joined.filter(F.col("leaves") >= F.col("ready"))

    paths = shortest_paths(
        legs.filter(F.col("origin") == hub),
        ["flight_date", "airport"],
        find_connections,
    )
    earliest_arrival = F.timestamp_micros("cost").alias("earliest_arrival")
    return paths.select("flight_date", "airport", earliest_arrival, "fewest_legs")


def missing_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested routes with no stored distance, plus their reverse-route and most frequent flown distances."""
    route_distances = read_table(spark, data_dir, "route_distances")
    missing_routes = (
        read_table(spark, data_dir, "request_forms")
        .filter(is_non_empty(*ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("form_count"))
        .join(route_distances, list(ROUTE_KEY), "left_anti")
    )
    flown_distances = (
        read_table(spark, data_dir, "flights")
        .filter(is_finite("distance") & (F.col("distance") > 0))
        .groupBy(*ROUTE_KEY, "distance")
        .count()
        .groupBy(*ROUTE_KEY)
        .agg(
            F.min(F.struct(-F.col("count"), "distance"))["distance"].alias(
                "flown_distance"
            )
        )
    )
    reverse_distances = route_distances.toDF("dest", "origin", "reverse_distance")
    return missing_routes.join(reverse_distances, list(ROUTE_KEY), "left").join(
        flown_distances, list(ROUTE_KEY), "left"
    )
