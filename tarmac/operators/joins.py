"""Skew-aware joins that broadcast small tables and salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from tarmac import settings
from tarmac.operators.skew import HotGroups

_ROW_BYTES = 32
_FIELD_BYTES = 8
_MAX_SHRINK_FACTOR = 16


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates the in-memory size of each row of ``df`` in bytes."""
    size = F.lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


def measure_table_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df`` by scanning its rows rather than using the planner's estimate."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast threshold.

    If its source files are many times larger than the threshold, it is assumed to be too large and is not scanned.
    """
    threshold = settings.broadcast_bytes(df.sparkSession)
    return (
        _file_bytes(df) <= _MAX_SHRINK_FACTOR * threshold
        and measure_table_bytes(df) <= threshold
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    small: bool | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    The lookup table is broadcast if it is small enough; pass ``small`` to reuse an earlier size check.
    Otherwise both sides are shuffled and the hot keys of ``df`` are salted. If ``df`` is expensive to
    compute, pass a cheaper DataFrame with the same keys as ``keys_from`` for hot key detection.
    ``how`` must be a join type that drops unmatched lookup rows.
    """
    if small is None:
        small = fits_broadcast(lookup)
    if small:
        return df.join(F.broadcast(lookup), list(keys), how)
    hot_keys = (
        None
        if df.isStreaming
        else HotGroups.find(df if keys_from is None else keys_from, keys)
    )
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    df, lookup = _salt_hot_keys(df, lookup, hot_keys, "_salt")
    return df.join(lookup, [*keys, "_salt"], how).drop("_salt")


def join_many_to_many(
    larger: DataFrame, smaller: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, handling hot keys on either side."""
    if fits_broadcast(smaller):
        return larger.join(F.broadcast(smaller), list(keys))
    larger_hot_keys = HotGroups.find(larger, keys)
    smaller_hot_keys = HotGroups.find(smaller, keys)
    salt_columns = []
    if larger_hot_keys:
        salt_columns.append("_larger_salt")
        larger, smaller = _salt_hot_keys(
            larger, smaller, larger_hot_keys, salt_columns[-1]
        )
    if smaller_hot_keys:
        salt_columns.append("_smaller_salt")
        smaller, larger = _salt_hot_keys(
            smaller, larger, smaller_hot_keys, salt_columns[-1]
        )
    return larger.join(smaller, [*keys, *salt_columns]).drop(*salt_columns)


def _file_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df``, taken from Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


def _salt_hot_keys(
    skewed_side: DataFrame,
    replicated_side: DataFrame,
    hot_keys: HotGroups,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of the skewed side and replicate the other side's rows for every salt of their key.

    The salt is a hash of the row and its input partition ID, so it is deterministic across task retries
    and also distributes identical rows from different partitions.
    """
    salt_count = F.col("_slices")
    row_hash = F.hash(F.spark_partition_id(), *skewed_side.columns)
    return (
        hot_keys.with_slice_count(skewed_side)
        .withColumn(salt_column, F.pmod(row_hash, salt_count))
        .drop("_slices"),
        hot_keys.with_slice_count(replicated_side)
        .withColumn(salt_column, F.explode(F.sequence(F.lit(0), salt_count - 1)))
        .drop("_slices"),
    )
