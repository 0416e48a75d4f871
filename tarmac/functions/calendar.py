"""Date and time helpers and calendar features. Timestamps are always interpreted in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.values import ColumnOrName, floor_div

# Durations in microseconds, the resolution of a timestamp.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Monday's weekday index. It differs between requests and flight history; models use the history convention.
REQUEST_WEEKDAY_BASE = 0
HISTORY_WEEKDAY_BASE = 1


def to_utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def to_utc_midnight(date: ColumnOrName) -> Column:
    return F.timestamp_micros(F.unix_date(date).cast("bigint") * MICROS_PER_DAY)


def time_diff(start: ColumnOrName, end: ColumnOrName, micros_per_unit: int) -> Column:
    """Return ``end`` minus ``start`` in the given unit, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / micros_per_unit


def calendar_features(date: ColumnOrName, weekday_base: int) -> dict[str, Column]:
    """Return the day of year, month and week for a date, with Monday numbered ``weekday_base``."""
    return {
        "day_of_year": F.dayofyear(date),
        "day_of_month": F.dayofmonth(date),
        "day_of_week": F.weekday(date) + weekday_base,
    }


def to_model_weekday(request_weekday: ColumnOrName = "day_of_week") -> Column:
    """Convert a request's weekday to the numbering the model was trained on."""
    return F.try_add(
        request_weekday, F.lit(float(HISTORY_WEEKDAY_BASE - REQUEST_WEEKDAY_BASE))
    )
