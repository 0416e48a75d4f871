"""Detect skewed (hot) groups that are too large for a single task.

A bounded random sample identifies the hot groups and their slice boundaries. Sampling only affects
how work is distributed; every row is processed and results do not depend on the sample.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import settings

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 25

# Maps a row count to the target number of slices.
SliceCount = Callable[[int], int]


@dataclass(frozen=True)
class HotGroups:
    """Groups that fill at least two slices, where a slice is an eighth of the average rows per task.

    ``table`` holds each group's hash and its sorted slice boundaries. There are about eight boundaries
    per task in total, regardless of data size, so the table is safe to broadcast. Hash collisions are
    harmless: the colliding groups share the same boundaries.
    """

    keys: Sequence[str]
    table: DataFrame
    most_cuts: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        sort_key: Column | None = None,
        slices_fn: SliceCount | None = None,
    ) -> "HotGroups | None":
        """Count and sample ``df`` to find hot groups, or return None. ``slices_fn`` overrides the slice count."""
        spark = df.sparkSession
        total_rows = df.count()
        slice_count = (
            slices_fn(total_rows)
            if slices_fn
            else _SLICES_PER_TASK * settings.shuffle_tasks(spark)
        )
        rows_per_slice = max(
            total_rows // slice_count, settings.get_min_slice_rows(spark)
        )
        if total_rows < 2 * rows_per_slice:
            return None
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
        boundaries_df = (
            df.select(
                _group_hash(keys),
                (F.lit(0) if sort_key is None else sort_key).alias("position"),
            )
            .sample(samples_per_slice / rows_per_slice, seed=0)
            .groupBy("_group")
            .agg(F.sort_array(F.collect_list("position")).alias("seen"))
            .filter(F.size("seen") >= 2 * samples_per_slice)
            .select(
                "_group",
                F.filter(
                    "seen", lambda _, index: (index + 1) % samples_per_slice == 0
                ).alias("_cuts"),
            )
        )
        arrow_table = boundaries_df.toArrow()
        if arrow_table.num_rows == 0:
            return None
        max_boundaries = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
        return cls(
            keys,
            spark.createDataFrame(arrow_table, boundaries_df.schema),
            max_boundaries,
        )

    def with_slice_count(self, df: DataFrame) -> DataFrame:
        """Add ``_slices``, the approximate number of slices in the row's group (1 if the group is not hot)."""
        counts_df = self.table.select("_group", F.size("_cuts").alias("_slices"))
        return self._joined(df, counts_df).withColumn(
            "_slices", F.coalesce("_slices", F.lit(1))
        )

    def with_slice(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Add ``_slice``: 1 plus the number of boundaries below ``sort_key`` for hot groups, otherwise 0."""
        boundaries = F.col("_cuts")
        num_below = F.col("_passed")
        search_df = self._joined(df, self.table).withColumns(
            {"_position": sort_key, "_passed": F.lit(0)}
        )
        # Binary search with one projection per step. The projections stay in one codegen stage, which reads the
        # boundaries in place; a higher-order function would end the stage and copy them into every row.
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = num_below + 2**bit
            is_below = F.get(boundaries, candidate - 1) < F.col("_position")
            search_df = search_df.withColumn(
                "_passed", F.when(is_below, candidate).otherwise(num_below)
            )
        # The generator blocks predicate pushdown, which would triple a filter's size at each search step.
        slice_index = F.explode(F.array(num_below + boundaries.isNotNull().cast("int")))
        return search_df.select(*df.columns, slice_index.alias("_slice"))

    def _joined(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return (
            df.select("*", _group_hash(self.keys))
            .join(F.broadcast(lookup_df), "_group", "left")
            .drop("_group")
        )


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("_group")
