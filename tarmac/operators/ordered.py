"""Skew-resistant window calculations over ordered groups.

A hot group is range-partitioned into slices so that no single task processes all of it. Each slice
runs an ordinary window, whose result is merged with the other slices' partial aggregates from a small
broadcast table. Row numbers, running sums, lag/lead and as-of joins are all such running aggregates.
"""

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.functions.values import ColumnOrName, as_column, floor_div, zero_if_null
from tarmac.operators.skew import HotGroups, SliceCount
from tarmac.workspace import materialize


class Measure(NamedTuple):
    """An aggregate of ``value`` whose partial results can be re-aggregated or merged pairwise."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> Measure:
    """Return a sum measure, which is 0 for empty input."""
    return Measure(
        as_column(value),
        F.sum,
        lambda left, right: zero_if_null(left) + zero_if_null(right),
    )


def row_count() -> Measure:
    return total(F.lit(1))


def greatest(value: ColumnOrName) -> Measure:
    """Return a max measure, null for empty input. For a struct led by the sort key, it selects the last row."""
    return Measure(as_column(value), F.max, F.greatest)


def least(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.min, F.least)


class RunningMeasure(NamedTuple):
    """A measure evaluated over a window frame within a row's group."""

    measure: Measure
    part: Literal["before", "after", "overall"]

    def window(self, keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
        # Spark evaluates a frame that ends at the last row in quadratic time, so "after" reverses the sort.
        order_by = (
            [column.desc() for column in order_by] if self.part == "after" else order_by
        )
        frame_end = Window.unboundedFollowing if self.part == "overall" else -1
        return (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )


def before(measure: Measure) -> RunningMeasure:
    """Apply the measure to the preceding rows of the group."""
    return RunningMeasure(measure, "before")


def after(measure: Measure) -> RunningMeasure:
    """Apply the measure to the following rows of the group."""
    return RunningMeasure(measure, "after")


def overall(measure: Measure) -> RunningMeasure:
    """Apply the measure to the entire group."""
    return RunningMeasure(measure, "overall")


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order_by`` (ascending, nulls first), with hot groups sliced.

    ``df`` is read twice to compute slice boundaries, so it should be a table scan or materialized. The
    methods accept ``df`` or any DataFrame derived from it.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        slices_fn: SliceCount | None = None,
    ) -> None:
        self._rows = df
        self._keys = list(keys)
        self._order = [as_column(column) for column in order_by]
        self._position = F.struct(
            *(column.alias(f"by_{i}") for i, column in enumerate(self._order))
        )
        self._hot = HotGroups.find(df, keys, self._position, slices_fn)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, which is non-decreasing in each group's sort order. Tied rows share a slice."""
        if self._hot is None:
            return df.withColumn("_slice", F.lit(0))
        return self._hot.with_slice(df, self._position)

    def scan(self, df: DataFrame, **measures: RunningMeasure) -> DataFrame:
        """Add one column per running measure."""
        sliced_df, partition_keys = df, self._keys
        if self._hot is not None:
            # Per-slice aggregates need a separate pass, so materialize derived input to avoid recomputing it.
            source_df = df if df is self._rows else materialize(df)
            sliced_df = self._with_carry(self.sliced(source_df), measures)
            partition_keys = [*self._keys, "_slice"]
        result_cols = []
        for name, running_measure in measures.items():
            value, aggregate, merge = running_measure.measure
            slice_agg = aggregate(value).over(
                running_measure.window(partition_keys, self._order)
            )
            carry_agg = F.lit(None) if self._hot is None else F.col("_carry")[name]
            if running_measure.part == "overall":
                # The group-wide carry already includes this slice, so avoid counting it twice.
                slice_agg = F.when(carry_agg.isNull(), slice_agg)
            result_cols.append(merge(slice_agg, carry_agg).alias(name))
        return sliced_df.select(*df.columns, *result_cols)

    def collect(self, df: DataFrame, item: ColumnOrName, name: str) -> DataFrame:
        """Collect each group's items into an ascending array. Item order must match the group's sort order.

        Slices are sorted in parallel and then concatenated. The resulting array is a single value, so it
        must fit in one row.
        """
        slices_df = (
            self.sliced(df)
            .groupBy(*self._keys, "_slice")
            .agg(F.sort_array(F.collect_list(item)).alias(name))
        )
        if self._hot is None:
            return slices_df.drop("_slice")
        sorted_slices = F.sort_array(F.collect_list(F.struct("_slice", name)))
        return slices_df.groupBy(*self._keys).agg(
            F.flatten(sorted_slices[name]).alias(name)
        )

    def _with_carry(
        self, sliced_df: DataFrame, measures: dict[str, RunningMeasure]
    ) -> DataFrame:
        """Add ``_carry``, which holds each measure aggregated over the complete slices in its frame.

        Only hot groups have per-slice aggregates, about one per slice boundary, so they are safe to broadcast.
        """
        slice_id = F.struct(*self._keys, "_slice")
        slice_aggs, carry_cols = [], []
        for name, running_measure in measures.items():
            value, aggregate, _ = running_measure.measure
            slice_aggs.append(aggregate(value).alias(name))
            carry_cols.append(
                aggregate(name)
                .over(running_measure.window(self._keys, [F.col("_slice")]))
                .alias(name)
            )
        carry_df = (
            sliced_df.filter(F.col("_slice") > 0)
            .groupBy(*self._keys, "_slice")
            .agg(*slice_aggs)
            .select(slice_id.alias("_slice_id"), F.struct(*carry_cols).alias("_carry"))
        )
        return sliced_df.withColumn("_slice_id", slice_id).join(
            F.broadcast(carry_df), "_slice_id", "left"
        )


def with_next_event(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, event_col: str
) -> DataFrame:
    """Forward as-of join: add ``event_col`` from the key's first event at or after each row's ``time_col``.

    Ties resolve to the smallest event value. Events must have non-null keys and times; a row with a null
    key or time gets no event. Rows and events are unioned into one timeline to avoid a range join.
    """
    is_event = F.col(event_col).isNotNull()
    timeline_df = df.unionByName(
        events.select(*keys, time_col, event_col), allowMissingColumns=True
    )
    order_by = [time_col, is_event, _tie_breaker(timeline_df)]
    next_event = after(least(F.when(is_event, F.struct(time_col, event_col))))
    asof_df = (
        OrderedGroups(timeline_df, keys, order_by)
        .scan(timeline_df, _next=next_event)
        .filter(~is_event)
    )
    return asof_df.select(
        *df.columns,
        F.when(F.col(time_col).isNotNull(), F.col("_next")[event_col]).alias(event_col),
    )


def aggregate_over_periods(
    periods: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    period_end: Column,
    event_time: Column,
    length: int,
    **measures: Measure,
) -> DataFrame:
    """Add measures to each row of ``periods``, aggregated over its key's events in ``[end - length, end)``.

    Times must be non-null integers and event keys must be non-null. To avoid a range join, time is
    bucketed into blocks of ``length``, so a period covers the tail of one block and the head of the next.
    Each event is replicated to its own block and the next, making the head a forward running aggregate
    and the tail a backward one. No subtraction is involved, so no precision is lost.
    """

    def get_block_cols(time: Column) -> list[Column]:
        return [
            floor_div(time, length).alias("_block"),
            F.pmod(time, F.lit(length)).alias("_offset"),
        ]

    values = F.struct(
        *(measure.value.alias(name) for name, measure in measures.items())
    )
    replicated_df = events.select(
        *keys,
        *get_block_cols(event_time),
        values.alias("_event"),
        F.explode(F.lit([0, 1])).alias("_blocks_ago"),
    ).withColumn("_block", F.col("_block") + F.col("_blocks_ago"))
    timeline_df = periods.select("*", *get_block_cols(period_end)).unionByName(
        replicated_df, allowMissingColumns=True
    )

    running_measures = {}
    for name, measure in measures.items():
        value = F.col("_event")[name]
        blocks_ago = F.col("_blocks_ago")
        running_measures[f"_head_{name}"] = before(
            measure._replace(value=F.when(blocks_ago == 0, value))
        )
        running_measures[f"_tail_{name}"] = after(
            measure._replace(value=F.when(blocks_ago == 1, value))
        )
    # Period rows have a null "_blocks_ago", so they sort before events at the same offset.
    order_by = ["_offset", "_blocks_ago", _tie_breaker(timeline_df)]
    windowed_df = OrderedGroups(timeline_df, [*keys, "_block"], order_by).scan(
        timeline_df, **running_measures
    )
    return windowed_df.filter(F.col("_blocks_ago").isNull()).select(
        *periods.columns,
        *(
            measure.merge(F.col(f"_head_{name}"), F.col(f"_tail_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def _tie_breaker(df: DataFrame) -> Column:
    """Return an arbitrary but deterministic sort key, so many rows with the same time can span several slices."""
    return F.hash(*df.columns)
