import pytest
from pyspark.sql import functions as F

from tarmac.llm.groups import aggregate_groups, with_group_row_number, salted_join
from tarmac.llm.scratch import stored_briefly
from tarmac.sources.versions import HadoopFileSystem
from tests.comparison import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(9000).withColumn("key", F.expr("if(id % 3 = 0, -1, id % 500)"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(skewed, how):
    groups = aggregate_groups(skewed, ["key"]).filter("key % 7 != 0")
    joined = salted_join(skewed, groups, ["key"], how)
    assert_rows_equal(joined, collect_sorted_rows(skewed.join(groups, "key", how)))
    assert (
        max(
            count
            for _, count in joined.filter("key = -1")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 1200
    )


def test_row_numbers_are_contiguous_per_key(skewed):
    ranks = (
        with_group_row_number(skewed, "key", ["id"], "rank")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("rank")))
    )
    assert all(
        row_numbers == list(range(len(row_numbers)))
        for _, row_numbers in ranks.collect()
    )


def test_temporary_table_is_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), stored_briefly(spark.range(3)) as table:
        file = table.inputFiles()[0]
        table.count() / 0
    assert not HadoopFileSystem(spark, file).exists(file)
