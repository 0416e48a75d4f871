"""Format prediction responses for the document store, the key-value store and polling clients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import to_utc_midnight
from tarmac.functions.values import is_not_null, route
from tarmac.operators.joins import join_lookup
from tarmac.operators.json_records import WRITE_OPTIONS
from tarmac.schemas import PUBLISHED_FIELDS

OK = "OK"
WAIT = "WAIT"

# Column name mappings for the document store and the key-value store.
DOCUMENT_NAMES = {field.column: field.name for field in PUBLISHED_FIELDS} | {
    "route": "Route",
    "prediction": "Prediction",
}
KEYED_NAMES = DOCUMENT_NAMES | {
    "request_id": "Identifier",
    "search_timestamp": "SearchTimestamp",
}

DOCUMENT_SCHEMA = """message_id bigint, UUID string, Origin string, DayOfWeek int, DayOfYear int,
    DayOfMonth int, Dest string, DepDelay double, Timestamp timestamp, FlightDate date, Carrier string,
    Distance double, Route string, Prediction double"""


def to_responses(scored_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast scored requests to the key-value store's narrow types and append ``extra_cols``.

    The delay is truncated toward zero, and values that overflow their type become null.
    """
    return scored_df.select(
        "request_id",
        "origin",
        F.col("day_of_week").try_cast("tinyint"),
        F.col("day_of_year").try_cast("smallint"),
        F.col("day_of_month").try_cast("tinyint"),
        "dest",
        F.col("dep_delay").try_cast("smallint"),
        F.col("request_time").alias("search_timestamp"),
        to_utc_midnight("flight_date").alias("flight_date"),
        "carrier",
        "distance",
        route().alias("route"),
        F.col("prediction").try_cast("tinyint"),
        *extra_cols,
    )


def get_latest_per_request(df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``, keeping the latest message in topic order."""
    values = F.struct(*df.drop("request_id").columns)
    return (
        df.groupBy("request_id")
        .agg(F.max_by(values, "message_id").alias("last"))
        .select("request_id", "last.*")
    )


def to_documents(scored_df: DataFrame) -> DataFrame:
    """Convert scored requests to documents, keeping full-precision values and using the message field names."""
    documents_df = scored_df.select(
        "message_id",
        "request_id",
        "origin",
        "day_of_week",
        "day_of_year",
        "day_of_month",
        "dest",
        "dep_delay",
        "request_time",
        "flight_date",
        "carrier",
        "distance",
        route().alias("route"),
        F.col("prediction").cast("double"),
    )
    return documents_df.withColumnsRenamed(DOCUMENT_NAMES)


def from_documents(documents_df: DataFrame) -> DataFrame:
    """Rename document fields to the library's column names."""
    return documents_df.withColumnsRenamed(
        {name: column for column, name in DOCUMENT_NAMES.items()}
    )


def find_responses(responses_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Return the stored responses whose ``request_id`` appears in ``polls_df``, ignoring duplicate polls."""
    return responses_df.join(polls_df.select("request_id").distinct(), "request_id")


def with_status(polls_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Add ``status`` and the stored ``response`` as a struct.

    The status is OK if a response exists and WAIT otherwise, even for an ID that was never issued.
    """
    lookup = responses_df.select(
        "request_id", F.struct(*responses_df.columns).alias("response")
    )
    status = F.when(is_not_null("response"), OK).otherwise(WAIT)
    return join_lookup(polls_df, lookup, ["request_id"]).select(
        *polls_df.columns, status.alias("status"), "response"
    )


def with_envelope(status_df: DataFrame) -> DataFrame:
    """Add ``envelope``, the JSON reply to a poll, to the result of ``with_status``."""

    def build_reply(*extra_cols: Column) -> Column:
        return F.to_json(
            F.struct("status", F.col("request_id").alias("id"), *extra_cols),
            WRITE_OPTIONS,
        )

    response_fields = status_df.schema["response"].dataType.names
    prediction = F.struct(
        *(F.col("response")[name].alias(KEYED_NAMES[name]) for name in response_fields)
    )
    envelope = F.when(
        is_not_null("response"), build_reply(prediction.alias("prediction"))
    ).otherwise(build_reply())
    return status_df.withColumn("envelope", envelope)
