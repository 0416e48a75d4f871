"""Skew-handling operators split hot keys and match brute-force reference results."""

import random

import pytest
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.operators.joins import (
    fits_broadcast,
    join_many_to_many,
    join_lookup,
    measure_table_bytes,
)
from tarmac.operators.ordered import (
    OrderedGroups,
    after,
    before,
    greatest,
    least,
    aggregate_over_periods,
    overall,
    total,
)
from tarmac.plans import search, search_sql
from tests.comparison import assert_matches_sql, assert_rows_equal, get_physical_plan

SCHEMA = "key string, time bigint, id bigint, value bigint"


def make_skewed_rows(num_rows, seed):
    """Generate rows where about half share a hot key, many of them with the same time value."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "hot", None, "", f"cold-{rng.randrange(40)}"]),
            rng.choice([7, rng.randrange(-40, 40)]),
            row_id,
            rng.choice([None, *range(9)]),
        )
        for row_id in range(num_rows)
    ]


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def test_running_aggregates_match_brute_force(session):
    data = make_skewed_rows(600, seed=1)
    df = session.createDataFrame(data, SCHEMA)
    frames = {"before": before, "after": after, "overall": overall}
    aggregates = {"total": total, "greatest": greatest, "least": least}
    columns = {
        f"{f}_{a}": frame(agg("value"))
        for f, frame in frames.items()
        for a, agg in aggregates.items()
    }

    def compute_expected(row):
        group = [other for other in data if other[0] == row[0] and other[3] is not None]
        for frame_rows in (
            [o for o in group if o[1:3] < row[1:3]],
            [o for o in group if o[1:3] > row[1:3]],
            group,
        ):
            values = [other[3] for other in frame_rows]
            yield from (
                sum(values),
                max(values, default=None),
                min(values, default=None),
            )

    result_df = OrderedGroups(df, ["key"], ["time", "id"]).scan(df, **columns)
    assert_rows_equal(result_df, [(*row, *compute_expected(row)) for row in data])


def test_period_aggregates_match_brute_force(session):
    periods = make_skewed_rows(300, seed=2)
    events = [row for row in make_skewed_rows(500, seed=3) if row[0] is not None]

    def compute_expected(key, end):
        in_period = [
            event for event in events if event[0] == key and end - 10 <= event[1] < end
        ]
        return sum(event[3] or 0 for event in in_period), max(
            (event[2] for event in in_period), default=None
        )

    result_df = aggregate_over_periods(
        periods=session.createDataFrame(periods, SCHEMA),
        events=session.createDataFrame(events, SCHEMA),
        keys=["key"],
        period_end=F.col("time"),
        event_time=F.col("time"),
        length=10,
        value_sum=total("value"),
        last_id=greatest("id"),
    )
    assert_rows_equal(
        result_df, [(*period, *compute_expected(*period[:2])) for period in periods]
    )


def test_large_value_outside_period_does_not_affect_sum_precision(spark):
    events = spark.createDataFrame(
        [("k", 0, 1e300), ("k", 5, 0.25), ("k", 12, 0.5)], ["key", "time", "value"]
    )
    periods = spark.createDataFrame([("k", 13)], "key string, time bigint")
    result_df = aggregate_over_periods(
        periods,
        events,
        ["key"],
        F.col("time"),
        F.col("time"),
        10,
        value_sum=total("value"),
    )
    assert result_df.first()["value_sum"] == 0.75


def test_slicing_bounds_slice_size_and_splits_only_hot_keys(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(300_000).select(key.alias("key"), "id")
    slice_sizes = (
        OrderedGroups(df, ["key"], ["id"]).sliced(df).groupBy("key", "_slice").count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 300_000 / 8
    assert slice_sizes.filter("key <> -1 and _slice <> 0").isEmpty()


def test_plan_stays_small_with_many_shuffle_partitions(strained, monkeypatch):
    monkeypatch.setattr(settings, "shuffle_tasks", lambda _: 8000)
    df = strained.range(60_000).select(F.lit("hot").alias("key"), "id")
    numbered_df = OrderedGroups(df, ["key"], ["id"]).scan(
        df, number=before(total(F.lit(1)))
    )
    assert len(get_physical_plan(numbered_df)) < 50_000
    assert numbered_df.filter("number <> id").isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(strained, how):
    df = strained.createDataFrame(make_skewed_rows(600, seed=4), SCHEMA)
    lookup_df = strained.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold-3", 3), (None, 4), ("unused", 5)], ["key", "n"]
    )
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df, [tuple(row) for row in df.join(lookup_df, "key", how).collect()]
    )


def test_join_with_hot_keys_on_both_sides_matches_plain_join(strained):
    larger_df = strained.createDataFrame(make_skewed_rows(300, seed=5), SCHEMA)
    smaller_df = strained.createDataFrame(make_skewed_rows(100, seed=6), SCHEMA).select(
        "key", F.col("id").alias("other_id")
    )
    joined_df = join_many_to_many(larger_df, smaller_df, ["key"])
    assert "_larger_salt" in get_physical_plan(
        joined_df
    ) and "_smaller_salt" in get_physical_plan(joined_df)
    assert_rows_equal(
        joined_df, [tuple(row) for row in larger_df.join(smaller_df, "key").collect()]
    )


def test_search_matches_sql_with_mixed_broadcast_and_shuffle_joins(
    strained, awkward_dir
):
    strained.conf.set(settings.BROADCAST_BYTES, "4000")
    assert_matches_sql(
        search.search_flights(strained, awkward_dir),
        search_sql.SEARCH_FLIGHTS,
        awkward_dir,
    )


def test_long_strings_count_toward_broadcast_limit(spark):
    long_text_df = spark.range(80).select(F.repeat(F.lit("x"), 2**20).alias("text"))
    assert measure_table_bytes(long_text_df) > 80 * 2**20
    assert not fits_broadcast(long_text_df)
    assert fits_broadcast(spark.range(80))
