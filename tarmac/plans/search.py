"""Queries for the flight search, flight detail and airplane registry pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.values import is_non_empty
from tarmac.operators.distances import ROUTE_KEY
from tarmac.operators.joins import join_many_to_many
from tarmac.operators.search import SearchForm, SearchLog, with_navigation
from tarmac.sources.warehouse import read_table
from tarmac.workspace import materialize

FLIGHT_SEARCH = SearchForm(
    terms=("carrier", "origin", "dest", "flight_date", "tail_num", "flight_num"),
    page_size=15,
    selective_terms=("tail_num", "flight_num"),
)
AIRPLANE_SEARCH = SearchForm(
    terms=("tail_num", "manufacturer", "model_name"), page_size=5
)

FLIGHT_ORDER = ("crs_dep_time", "flight_id")
LISTED_COLUMNS = (
    "carrier",
    "flight_num",
    *ROUTE_KEY,
    "flight_date",
    "dep_time",
    "tail_num",
    "air_time",
    "distance",
)
_DETAIL_COLUMNS = (
    "flight_id",
    "carrier",
    "flight_num",
    *ROUTE_KEY,
    "tail_num",
    "flight_date",
    "air_time",
    "distance",
)


def search_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight search's requested page, ordered by scheduled departure, with its total hit count."""
    flights = read_table(spark, data_dir, "flights")
    search_log = SearchLog(_searches(spark, data_dir, "flights"), FLIGHT_SEARCH)
    pages = search_log.pages(
        search_log.ranked_hits(flights, FLIGHT_ORDER, LISTED_COLUMNS)
    )
    return pages.select(
        "search_id", "hit_index", "total_hits", "flight_id", *LISTED_COLUMNS
    )


def search_page_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total hit count and the next and previous page ranges for each flight search."""
    search_log = SearchLog(_searches(spark, data_dir, "flights"), FLIGHT_SEARCH)
    totals = search_log.totals(read_table(spark, data_dir, "flights"))
    return with_navigation(totals, FLIGHT_SEARCH.page_size).drop("start", "end")


def flight_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights matching each detail request's carrier, date and flight number."""
    join_keys = ["carrier", "day", "flight_num"]
    requests = (
        _searches(spark, data_dir, "flight")
        .withColumnRenamed("flight_date", "day")
        .filter(is_non_empty(*join_keys))
    )
    flights = read_table(spark, data_dir, "flights").select(
        *_DETAIL_COLUMNS, F.col("flight_date").cast("string").alias("day")
    )
    return join_many_to_many(
        flights, requests.select("search_id", *join_keys), join_keys
    ).select("search_id", *_DETAIL_COLUMNS)


def search_airplanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry search's requested page, ordered by all airplane columns, with its total hit count."""
    return _paginate_airplane_hits(
        _read_airplane_search_log(spark, data_dir),
        read_table(spark, data_dir, "airplanes"),
    )


def paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total hit count and the next and previous page ranges for each registry search."""
    totals = _read_airplane_search_log(spark, data_dir).totals(
        read_table(spark, data_dir, "airplanes")
    )
    return with_navigation(totals, AIRPLANE_SEARCH.page_size).drop("start", "end")


def hits_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``search_airplanes`` results, plus a row with the total hit count for each empty page."""
    search_log = _read_airplane_search_log(spark, data_dir)
    airplanes = read_table(spark, data_dir, "airplanes")
    totals = search_log.totals(airplanes).select("search_id", "total_hits")
    return totals.join(
        _paginate_airplane_hits(search_log, airplanes).drop("total_hits"),
        "search_id",
        "left",
    )


def _read_airplane_search_log(spark: SparkSession, data_dir: str) -> SearchLog:
    return SearchLog(_searches(spark, data_dir, "airplanes"), AIRPLANE_SEARCH)


def _paginate_airplane_hits(search_log: SearchLog, airplanes: DataFrame) -> DataFrame:
    # Duplicate rows can appear in any order, but need a tiebreaker so large groups of them can be split into ranges.
    indexed = materialize(
        airplanes.withColumn("row_id", F.monotonically_increasing_id())
    )
    return search_log.pages(
        search_log.ranked_hits(indexed, indexed.columns).drop("row_id")
    )


def _searches(spark: SparkSession, data_dir: str, page_kind: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests").filter(
        F.col("page_kind") == page_kind
    )
