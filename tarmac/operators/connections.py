"""Count scheduled and missed flight connections without a self-join of the flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import MICROS_PER_MINUTE, to_utc_date
from tarmac.functions.values import (
    null_if_not_finite,
    floor_div,
    is_not_null,
    zero_if_null,
)
from tarmac.operators.ordered import OrderedGroups, before, overall, total
from tarmac.workspace import materialize_table

_REPORT_KEYS = ["carrier", "airport", "month_start"]


def count_connections(
    flights: DataFrame, min_layover: int = 45, max_layover: int = 180
) -> DataFrame:
    """Return ``connection_count``, ``unflown`` and ``missed`` per ``carrier``, ``airport`` and arrival ``month_start``.

    A connection is an arrival and a departure with the same carrier and airport, scheduled ``min_layover`` to
    ``max_layover`` minutes apart. It is unflown if either delay is unknown, and missed if the actual layover is
    shorter than ``min_layover``. Delays are applied with microsecond precision.

    An arrival's connection count is the number of departures before the end of its layover window minus the number
    before the start. Both are running counts over a timeline, partitioned into blocks to spread a hub across tasks.
    """
    if not 0 <= min_layover <= max_layover:
        raise ValueError("The shortest layover must lie between 0 and the longest.")
    timeline = _build_timeline(
        flights,
        min_layover * MICROS_PER_MINUTE,
        (max_layover - min_layover) * MICROS_PER_MINUTE + 1,
    )
    sign = F.col("sign")
    is_flown = is_not_null("actual")
    flown_departures = total(((sign == 0) & is_flown).cast("int"))
    ordered_blocks = OrderedGroups(
        timeline, ["carrier", "airport", "block"], ["time", sign == 0, "flight_id"]
    )
    running_counts = materialize_table(
        ordered_blocks.scan(
            timeline,
            scheduled=before(total((sign == 0).cast("int"))),
            flown=before(flown_departures),
            all_flown=overall(flown_departures),
        )
    )
    connection_count = F.sum(sign * F.col("scheduled"))
    unflown_count = connection_count - F.sum(
        F.when(is_flown, sign * F.col("flown")).otherwise(0)
    )
    return (
        running_counts.filter(sign != 0)
        .groupBy(*_REPORT_KEYS)
        .agg(connection_count.alias("connection_count"), unflown_count.alias("unflown"))
        .filter(F.col("connection_count") > 0)
        .join(
            _count_missed_connections(running_counts.filter(is_flown)),
            _REPORT_KEYS,
            "left",
        )
        .withColumn("missed", zero_if_null("missed"))
    )


def _build_timeline(
    flights: DataFrame, min_layover_micros: int, window_micros: int
) -> DataFrame:
    """Build events for departures (``sign`` 0) and the start (-1) and end (+1) of each arrival's layover window.

    ``actual`` is the actual departure time, or the time arriving passengers are actually ready to connect. A window
    belongs to the block in which it starts, so each departure is also replicated to the preceding block.
    """

    def apply_delay(scheduled_time: Column, delay_column: str) -> Column:
        return (
            scheduled_time
            + F.rint(null_if_not_finite(delay_column) * MICROS_PER_MINUTE)
        ).alias("actual")

    flights = flights.filter(
        is_not_null("carrier", "origin", "dest")
        & (F.col("crs_arr_time") > F.col("crs_dep_time"))
    )
    departure_time = F.unix_micros("crs_dep_time")
    ready_time = F.unix_micros("crs_arr_time") + min_layover_micros
    side = F.col("side")
    exploded = flights.withColumn("side", F.explode(F.lit([0, 1])))
    departures = exploded.select(
        "flight_id",
        "carrier",
        F.col("origin").alias("airport"),
        (floor_div(departure_time, window_micros) - side).alias("block"),
        departure_time.alias("time"),
        F.lit(0).alias("sign"),
        apply_delay(departure_time, "dep_delay"),
        F.lit(None).cast("date").alias("month_start"),
    )
    arrivals = exploded.select(
        "flight_id",
        "carrier",
        "dest",
        floor_div(ready_time, window_micros),
        ready_time + side.cast("bigint") * window_micros,
        2 * side - 1,
        apply_delay(ready_time, "arr_delay"),
        F.trunc(to_utc_date("crs_arr_time"), "month"),
    )
    return departures.union(arrivals)


def _count_missed_connections(running_counts: DataFrame) -> DataFrame:
    """Count missed connections from the departures that precede each window boundary and actually leave too early.

    A departure precedes a boundary if its ``flown`` count is smaller, in which case the departure has a 0 in the
    most significant bit where the two counts differ. Rows are grouped by that bit position and the higher bits,
    and each group gets a running count ordered by actual time. A block of n departures expands to about n log n rows.
    """
    sign, bit = F.col("sign"), F.col("bit")
    high_bits = F.call_function("shiftright", F.col("flown"), bit)
    bit_events = (
        running_counts.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.length(F.bin("all_flown")) - 1))
        )
        .filter((high_bits % 2 == 0) == (sign == 0))
        .select(
            *_REPORT_KEYS,
            "block",
            bit,
            F.shiftright(high_bits, 1).alias("above"),
            "actual",
            sign,
            "flight_id"
        )
    )
    groups = OrderedGroups(
        bit_events,
        ["carrier", "airport", "block", "bit", "above"],
        ["actual", sign == 0, "flight_id"],
    )
    departed_counts = groups.scan(
        bit_events, gone=before(total((sign == 0).cast("int")))
    ).filter(sign != 0)
    return departed_counts.groupBy(*_REPORT_KEYS).agg(
        F.sum(sign * F.col("gone")).alias("missed")
    )
