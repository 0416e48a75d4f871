"""Data profiling helpers: null counts, data quality checks, sampling and pagination."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.values import is_not_null

# Default fraction and seed for the inspection sample.
SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 18


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for each column with nulls, in one pass. NaN does not count as null."""
    null_counts = df.agg(
        *((F.count("*") - F.count(name)).alias(name) for name in df.columns)
    )
    return null_counts.unpivot([], df.columns, "column_name", "null_count").filter(
        F.col("null_count") > 0
    )


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, adding a comma-separated list of their ``null_columns``."""
    null_columns = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in columns)
    )
    return df.filter(~is_not_null(*columns)).withColumn("null_columns", null_columns)


def find_failed_checks(
    df: DataFrame, key: str, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row of ``key`` and ``problem`` for each named failure condition that an input row meets."""
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    return df.select(key, F.explode(failed_checks).alias("problem")).filter(
        is_not_null("problem")
    )


def sample_by_hash(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample rows by key, keeping each key with probability ``fraction``.

    Sampling uses a seeded hash of the key, so unlike ``DataFrame.sample`` it does not depend on
    row order or file partitioning.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / 2**53
    return df.filter(normalized_hash < fraction)


def paginate(
    df: DataFrame, order_by: Sequence[str | Column], limit: int, skip: int = 0
) -> DataFrame:
    """Return up to ``limit`` rows from offset ``skip`` in the given order, using a top-k rather than a full sort."""
    return df.orderBy(*order_by).offset(skip).limit(limit)
