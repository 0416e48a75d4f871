"""Strict parsers for strings from users or external systems. Invalid input returns null.

Spark's casts alone are too lenient here: they accept ``1d`` as a number and ``2024`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.values import ColumnOrName, as_column, null_if_not_finite

_NUMBER_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}(-?)\d\d\1\d\d(T|\z)"
_DAY_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_MINUTE_PATTERN = _DAY_PATTERN + r"[T ]\d\d:\d\d"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def typed_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    text = as_column(text)
    return F.when(
        text.rlike(_NUMBER_PATTERN), null_if_not_finite(text.try_cast("double"))
    )


def typed_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyyMMdd`` date. Any suffix starting with ``T`` is ignored."""
    text = as_column(text)
    iso_date = F.when(text.substr(5, 1) == "-", text.substr(1, 10)).otherwise(
        F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    )
    return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp. The offset defaults to UTC and the time to midnight."""
    text = as_column(text)
    normalized = (
        F.when(text.rlike(_SECOND_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text)
        .when(text.rlike(_SECOND_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(_MINUTE_PATTERN + _UTC_OFFSET_PATTERN + r"\z"),
            F.regexp_replace(text, _MINUTE_PATTERN, "$0:00"),
        )
        .when(text.rlike(_MINUTE_PATTERN + r"\z"), F.concat(text, F.lit(":00Z")))
        .when(text.rlike(_DAY_PATTERN + r"\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")
