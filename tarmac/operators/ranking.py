"""Top-N rows per group and approximate frequent items."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.values import ColumnOrName

_NUM_SKETCHES = 32
_SKETCH_CAPACITY_FACTOR = 40


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies a small rank limit before the shuffle, so even a hot group shuffles at most ``n``
    rows from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def find_frequent_items(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return combinations of ``columns`` in at least a ``min_support`` fraction of rows, with a count ``estimate``.

    A single pass builds a fixed number of fixed-size frequent-items sketches, regardless of
    cardinality. The estimation error is less than a tenth of ``min_support`` times the row count, and
    the threshold is lowered by that margin to avoid false negatives.
    """
    capacity = math.ceil(_SKETCH_CAPACITY_FACTOR / min_support)
    top_k = math.ceil(2 / min_support)
    item = F.struct(*columns)
    sketches_df = df.groupBy(F.pmod(F.xxhash64(item), F.lit(_NUM_SKETCHES))).agg(
        F.call_function(
            "approx_top_k", F.to_json(item), F.lit(top_k), F.lit(capacity)
        ).alias("top"),
        F.count("*").alias("rows"),
    )
    item_schema = df.select(*columns).schema
    return (
        sketches_df.agg(
            F.flatten(F.collect_list("top")).alias("top"), F.sum("rows").alias("rows")
        )
        .select("rows", F.inline("top"))
        .filter(F.col("count") >= 0.9 * min_support * F.col("rows"))
        .select(
            F.from_json("item", item_schema).alias("value"),
            F.col("count").alias("estimate"),
        )
        .select("value.*", "estimate")
    )
