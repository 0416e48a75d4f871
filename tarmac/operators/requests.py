"""Parse and validate prediction request forms, and encode and decode request messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import REQUEST_WEEKDAY_BASE, calendar_features
from tarmac.functions.typed_text import iso_instant, typed_date, typed_number
from tarmac.functions.values import null_if_empty, is_not_null
from tarmac.operators.distances import with_distance
from tarmac.operators.json_records import decode_json, encode_json
from tarmac.schemas import MESSAGE_FIELDS, PUBLISHED_FIELDS

ACCEPTED = "accepted"
MESSAGE_VERDICTS = ("malformed", "no_id", "bad_date", ACCEPTED)


def parse_forms(forms_df: DataFrame) -> DataFrame:
    """Parse ``dep_delay`` and ``flight_date`` (null if invalid) and add the calendar columns.

    The raw date string is preserved in ``typed_date`` because messages include it verbatim.
    """
    parsed_df = forms_df.withColumnRenamed("flight_date", "typed_date").withColumns(
        {
            "dep_delay": typed_number("dep_delay"),
            "flight_date": typed_date("typed_date"),
        }
    )
    return parsed_df.withColumns(calendar_features("flight_date", REQUEST_WEEKDAY_BASE))


def validate_forms(forms_df: DataFrame) -> DataFrame:
    """Parse the forms and add a ``verdict`` with each form's most severe validation error, or ``ok``."""
    verdict = (
        F.when(~is_not_null("flight_date"), "bad_date")
        .when(
            ~is_not_null(
                null_if_empty("carrier"), null_if_empty("origin"), null_if_empty("dest")
            ),
            "missing_code",
        )
        .when(~is_not_null("dep_delay"), "no_delay")
        .otherwise("ok")
    )
    return parse_forms(forms_df).withColumn("verdict", verdict)


def get_rejected_forms(forms_df: DataFrame) -> DataFrame:
    """Return the raw forms that cannot be scored because their date fails to parse."""
    return forms_df.filter(typed_date("flight_date").isNull())


def enrich_forms(forms_df: DataFrame, distances_df: DataFrame) -> DataFrame:
    """Return the forms with a valid date as parsed requests, enriched with calendar columns and distance."""
    return with_distance(
        parse_forms(forms_df).filter(is_not_null("flight_date")), distances_df
    )


def with_request_metadata(requests_df: DataFrame) -> DataFrame:
    """Add ``request_time`` and fill any missing ``request_id`` with a random UUID.

    Generated IDs are non-deterministic across evaluations, so persist the result before exposing it.
    """
    return requests_df.withColumns(
        {
            "request_id": F.coalesce(null_if_empty("request_id"), F.expr("uuid()")),
            "request_time": F.col("received_at"),
        }
    )


def encode_requests(requests_df: DataFrame) -> DataFrame:
    """Return ``form_id``, the twelve published fields and their JSON serialization in ``message``."""
    return requests_df.withColumn("flight_date", F.col("typed_date")).select(
        "form_id",
        *(field.column for field in PUBLISHED_FIELDS),
        encode_json(PUBLISHED_FIELDS).alias("message")
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode a batch or stream of messages, adding a ``verdict`` and the 17 schema fields.

    Only rejected messages keep their ``payload``, so the result is small enough to cache or store.
    """
    malformed, no_id, bad_date, accepted = MESSAGE_VERDICTS
    verdict = (
        F.when(~F.col("well_formed"), malformed)
        .when(~is_not_null(null_if_empty("request_id")), no_id)
        .when(~is_not_null("flight_date"), bad_date)
        .otherwise(accepted)
    )
    return (
        decode_json(messages_df, "payload", MESSAGE_FIELDS)
        .withColumns(
            {
                "request_time": iso_instant("request_time"),
                "flight_date": typed_date("flight_date"),
            }
        )
        .select(
            *messages_df.columns,
            verdict.alias("verdict"),
            *(field.column for field in MESSAGE_FIELDS)
        )
        .withColumn("payload", F.when(F.col("verdict") != accepted, F.col("payload")))
    )


def get_accepted_requests(decoded_df: DataFrame) -> DataFrame:
    """Return the accepted messages, dropping the payload, the verdict and the fields unused by scoring."""
    unused_cols = (
        field.column for field in MESSAGE_FIELDS if field not in PUBLISHED_FIELDS
    )
    return decoded_df.filter(F.col("verdict") == ACCEPTED).drop(
        "payload", "verdict", *unused_cols
    )


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected messages with the columns needed to debug and replay them."""
    return decoded_df.filter(F.col("verdict") != ACCEPTED).select(
        "message_id", "appended_at", "payload", "verdict"
    )
