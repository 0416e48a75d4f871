"""Tests that sketches and samples stay within their error bounds."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansSummary
from pyspark.sql import functions as F

from tarmac.ml.clustering import with_clusters
from tarmac.operators.inspection import sample_by_hash
from tarmac.operators.ranking import find_frequent_items
from tarmac.plans import airports, history, punctuality, requests, training_steps
from tarmac.plans.shared_sql import ACCEPTED_MESSAGES, DELAY_CLASS, HISTORY
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import NOON, read_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write flights for one airport with enough distinct delays and tail numbers to make the sketches approximate."""
    rng = random.Random(11)
    base_row = {"origin": "HUB", "flight_date": NOON.date()}
    flights = [
        base_row
        | {"arr_delay": rng.gauss(0, 30), "tail_num": f"N{rng.getrandbits(17)}"}
        for _ in range(150_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), flights=flights)


@pytest.mark.parametrize("folder", ["awkward_dir", "crowded_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    delays = defaultdict(list)
    for row in read_rows(data_dir, "flights"):
        if (
            row["origin"] is not None
            and row["arr_delay"] is not None
            and math.isfinite(row["arr_delay"])
        ):
            delays[row["origin"]].append(row["arr_delay"])
    result = collect_sorted_rows(airports.approx_delay_quantiles(spark, data_dir))
    assert len(result) == 6 * len(delays)
    for origin, pct, flight_count, delay in result:
        values = np.array(delays[origin])
        assert flight_count == len(values)
        assert delay in values
        assert (values < delay).sum() <= (pct / 100 + 0.001) * flight_count + 1
        assert (values <= delay).sum() >= (pct / 100 - 0.001) * flight_count - 1


@pytest.mark.parametrize("folder", ["awkward_dir", "crowded_dir"])
def test_approx_distinct_airplane_counts_are_within_five_percent(
    strained, request, folder
):
    data_dir = request.getfixturevalue(folder)
    tail_numbers = defaultdict(list)
    for row in read_rows(data_dir, "flights"):
        if row["origin"] is not None and row["flight_date"] and row["tail_num"]:
            for period in (f"{row['flight_date']:%Y-%m}", "all"):
                tail_numbers[row["origin"], period].append(row["tail_num"])
    result = collect_sorted_rows(airports.approx_active_airplanes(strained, data_dir))
    assert len(result) == len(tail_numbers)
    for origin, period, flight_count, estimate in result:
        assert flight_count == len(tail_numbers[origin, period])
        assert estimate == pytest.approx(
            len(set(tail_numbers[origin, period])), rel=0.05
        )


def assert_frequency_estimates(result, exact_counts):
    total = exact_counts.total()
    estimates = {
        (origin, dest): estimate
        for origin, dest, estimate in collect_sorted_rows(result)
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= 0.004 * total
        assert abs(estimate - exact_counts[pair]) <= 0.001 * total


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_popular_route_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    routes = run_sql(
        f"SELECT origin, dest FROM {ACCEPTED_MESSAGES} WHERE origin || dest IS NOT NULL",
        data_dir,
    )
    assert_frequency_estimates(
        requests.approx_popular_request_routes(spark, data_dir),
        Counter(collect_sorted_rows(routes)),
    )


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    origin = (
        F.when(bucket < 333, "hot")
        .when(bucket < 338, "just enough")
        .when(bucket < 341, "too few")
    )
    df = (
        spark.range(1_000_000)
        .select(F.coalesce(origin, F.col("id").cast("string")), F.lit(""))
        .toDF("a", "b")
    )
    exact_counts = Counter(
        {("hot", ""): 333_000, ("just enough", ""): 5000, ("too few", ""): 3000}
    )
    exact_counts |= Counter((i, "") for i in range(659_000))
    assert_frequency_estimates(find_frequent_items(df, ["a", "b"], 0.005), exact_counts)


def test_hash_sample_is_unbiased_and_independent_of_partitioning(spark):
    df = spark.range(0, 200_000_000, 100)
    sample = collect_sorted_rows(sample_by_hash(df, ["id"]))
    assert sample == collect_sorted_rows(sample_by_hash(df.repartition(5), ["id"]))
    assert sample != collect_sorted_rows(sample_by_hash(df, ["id"], seed=19))
    for count in Counter(row_id // 50_000_000 for (row_id,) in sample).values():
        assert abs(count - 500) < 5 * math.sqrt(500)


def test_sampled_rows_match_source_rows(spark, sample_dir):
    for sample_query, source in (
        (history.sample_flights, "flights"),
        (training_steps.sample_rows, HISTORY),
    ):
        result = sample_query(spark, sample_dir)
        ids = [row[0] for row in collect_sorted_rows(result)]
        assert 0 < len(ids) < 45
        statement = f"SELECT {', '.join(result.columns)} FROM {source} WHERE {result.columns[0]} IN {ids}"
        assert_matches_sql(result, statement, sample_dir)


def test_routes_are_assigned_to_nearest_centroid(spark, sample_dir):
    result = punctuality.cluster_routes_by_delay(spark, sample_dir)
    share_exprs = ", ".join(
        f"avg(({DELAY_CLASS} = {class_id})::INT) AS share_{class_id}"
        for class_id in range(4)
    )
    statement = f"""SELECT origin, dest, count(*) AS flight_count, {share_exprs} FROM flights
        WHERE origin || dest IS NOT NULL AND isfinite(arr_delay) GROUP BY ALL HAVING count(*) >= 10"""
    assert_matches_sql(result.drop("cluster_id"), statement, sample_dir)

    matrix = np.array([row[3:] for row in collect_sorted_rows(result)])
    points, cluster_ids = matrix[:, :4], matrix[:, 4]
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == cluster_ids
    ).mean() >= 0.95


@pytest.mark.parametrize("distinct", range(6))
def test_cluster_count_is_min_of_k_and_distinct_points(spark, distinct):
    points = [(i / 10,) for i in range(distinct) for _ in range(1 if i else 500)]
    clustered_df = with_clusters(spark.createDataFrame(points, "x double"), ["x"], 4)
    assert_rows_equal(
        clustered_df.select("cluster_id").distinct(),
        [(i,) for i in range(min(distinct, 4))],
    )


def test_clustering_raises_on_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [9, 0, 0, 0])
    with pytest.raises(RuntimeError, match="all 4 clusters"):
        with_clusters(
            spark.range(9, numPartitions=1).selectExpr("double(id) AS x"), ["x"], 4
        )
