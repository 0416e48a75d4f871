"""Joins and row numbering for skewed keys. Uses only DataFrame functions."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import settings
from tarmac.llm.scratch import stored

_SLICES_PER_TASK = 4
_MIN_SLICE_ROWS = 32


def aggregate_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, at_least: int = 1
) -> DataFrame:
    """Materialize the row count (``members``) and ``aggregates`` for each key with ``at_least`` rows or more."""
    groups = df.groupBy(*keys).agg(F.count("*").alias("members"), *aggregates)
    return stored(groups.filter(F.col("members") >= at_least))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, salting hot keys to spread their rows across tasks.

    ``sizes`` holds the row count per key in ``members`` and defaults to ``right``. The salt is a hash of the
    row's values, so partitioning is deterministic across task retries. Both sides are shuffled regardless of
    size. ``how`` must not preserve unmatched rows of ``right``.
    """
    n_salts = _salt_count(right if sizes is None else sizes, keys)
    salted_left = left.withColumn(
        "_salt",
        F.when(n_salts > 1, F.pmod(F.hash(*left.columns), n_salts)).otherwise(0),
    )
    replicated_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_left.join(replicated_right.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def with_group_row_number(
    df: DataFrame, key: str, id_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number within each key, ordered by a deterministic hash of the unique ``id_columns``.

    Each key is split into hash ranges, which are numbered independently and offset by the row count of the
    preceding ranges.
    """
    sort_hash = F.shiftrightunsigned(F.xxhash64(*id_columns), 32)
    df = df.withColumn(
        "_range", F.shiftright(sort_hash * settings.shuffle_tasks(df.sparkSession), 32)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("_range")
    ) - F.col("count")
    offsets = (
        df.groupBy(key, "_range")
        .count()
        .select(key, "_range", preceding_count.alias("_before"))
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy(key, "_range").orderBy(sort_hash, *id_columns)
        )
        - 1
    )
    return (
        df.join(offsets, [key, "_range"])
        .withColumn(output_column, F.col("_before") + local_index)
        .drop("_range", "_before")
    )


def _salt_count(sizes: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts for a row's key: a power of two for hot keys, otherwise 1.

    A hot key exceeds a quarter of the average rows per task. There are fewer than four such keys per task at
    any data size, so their hashes are inlined as literals.
    """
    total_rows, max_group_size = sizes.agg(F.sum("members"), F.max("members")).first()
    rows_per_salt = max(
        (total_rows or 0)
        // (_SLICES_PER_TASK * settings.shuffle_tasks(sizes.sparkSession)),
        _MIN_SLICE_ROWS,
    )
    # Salting any key is harmless. A placeholder hash keeps the plan shape the same with or without hot keys.
    hashes_by_salt_count = defaultdict(list, {2: ["0L"]})
    n_salts = F.lit(1)
    if (max_group_size or 0) > rows_per_salt:
        hot_keys = sizes.filter(F.col("members") > rows_per_salt).select(
            F.xxhash64(*keys), "members"
        )
        for key_hash, group_size in hot_keys.collect():
            hashes_by_salt_count[
                1 << ((group_size - 1) // rows_per_salt).bit_length()
            ].append(f"{key_hash}L")
    for count, hashes in hashes_by_salt_count.items():
        n_salts = F.when(
            F.expr(f"xxhash64({', '.join(keys)}) IN ({', '.join(hashes)})"), count
        ).otherwise(n_salts)
    return n_salts
