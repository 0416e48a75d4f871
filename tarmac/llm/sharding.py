"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only DataFrame functions.

A bucket holds the documents whose id hashes share a bit prefix. A bucket over the byte limit is split on
the next bit; one within the limit becomes a shard. A shard id is a 1 bit followed by the prefix, so the children
of shard ``n`` are ``2n`` and ``2n + 1``. As the corpus grows, only documents in shards that exceed the
limit are reassigned.

Every row is assigned a shard, including rows with null or duplicate ids. Rows with the same id share a shard, and
a shard exceeds the limit only if it holds a single id. Null text counts as zero bytes.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.scratch import stored
from tarmac.operators.joins import fits_broadcast

_HASH_BITS = 62


@dataclass(frozen=True)
class ShardDirectory:
    """Hash directory. ``shards`` holds ``shard``, ``depth``, ``shard_bytes`` and ``shard_rows`` per non-empty shard.

    The directory is indexed by the first ``depth`` hash bits (the global depth). Shallower shards span several
    slots. The few deeper shards share a slot, so one deep split does not double the whole directory.
    """

    shards: DataFrame
    depth: int
    max_bytes: int

    @classmethod
    def build(cls, docs: DataFrame, max_bytes: int = 32 * 2**20) -> "ShardDirectory":
        """Split buckets until each shard has at most ``max_bytes`` of UTF-8 text. Empty input produces no shards."""
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive")
        return cls._of(
            _split_into_shards(stored(docs.select(*_hash_and_size())), max_bytes),
            max_bytes,
        )

    def extended(
        self, sharded_docs: DataFrame, new_docs: DataFrame
    ) -> "ShardDirectory":
        """Incrementally compute the directory that ``build`` would return for ``sharded_docs`` plus ``new_docs``.

        ``sharded_docs`` must have a ``shard`` column. Shards within the limit only have their totals updated. Only
        overflowing shards are needed from ``sharded_docs``; if it came from ``write``, other partitions are pruned.
        """
        incoming = stored(
            self.route(new_docs.select("doc_id", *_hash_and_size())).select(
                "shard", "hash", "n_bytes"
            )
        )
        deltas = incoming.groupBy("shard").agg(
            F.sum("n_bytes").alias("new_bytes"), F.count("*").alias("new_rows")
        )
        n_bytes = F.col("shard_bytes") + F.col("new_bytes")
        n_rows = F.col("shard_rows") + F.col("new_rows")
        totals = stored(
            self.shards.join(deltas, "shard", "full")
            .fillna(0)
            .select(
                "shard",
                _depth(),
                n_bytes.alias("shard_bytes"),
                n_rows.alias("shard_rows"),
                "new_rows",
            )
        )
        is_overflowing = (F.col("new_rows") > 0) & (
            F.col("shard_bytes") > self.max_bytes
        )
        overflowing = _broadcast_if_small(totals.filter(is_overflowing).select("shard"))
        old, new = (
            rows.join(overflowing, "shard")
            for rows in (sharded_docs.select("shard", *_hash_and_size()), incoming)
        )
        rows = stored(old.union(new))
        splittable = stored(
            rows.groupBy("shard")
            .agg((F.min("hash") < F.max("hash")).alias("splits"))
            .filter("splits")
        )
        # A splitting shard's rows alone put all of its ancestors over the limit, so no other rows are needed.
        leaves = _split_into_shards(
            rows.join(_broadcast_if_small(splittable), "shard", "left_semi").drop(
                "shard"
            ),
            self.max_bytes,
        )
        return self._of(
            totals.drop("new_rows")
            .join(splittable, "shard", "left_anti")
            .union(leaves),
            self.max_bytes,
        )

    def slots(self) -> DataFrame:
        """Map each directory ``slot`` to its shard or shards, including empty ones."""
        depth_diff = self.depth - F.col("depth")
        shard = F.col("shard")
        slot_range = F.sequence(
            _shift_left(shard, depth_diff), _shift_left(shard + 1, depth_diff) - 1
        )
        slots = F.when(depth_diff >= 0, slot_range).otherwise(
            F.array(_shift_right(shard, -depth_diff))
        )
        shards = self.shards.select("shard").union(self._vacant())
        return shards.select("shard", _depth()).withColumn("slot", F.explode(slots))

    def route(self, docs: DataFrame) -> DataFrame:
        """Add a ``shard`` column to ``docs``, replacing it if present. Only ``doc_id`` is required.

        Every id maps to a shard, including ids the directory has not seen.
        """
        slots = _broadcast_if_small(stored(self.slots()))
        rows = docs.drop("shard").select(
            F.struct("*").alias("row"), _hash().alias("hash")
        )
        in_slot = _bucket(F.col("hash"), F.lit(self.depth)) == F.col("slot")
        in_shard = _bucket(F.col("hash"), F.col("depth")) == F.col("shard")
        return rows.join(slots, in_slot & in_shard, "left").select("row.*", "shard")

    def write(self, docs: DataFrame, output_dir: str) -> DataFrame:
        """Write one Parquet file per shard to ``output_dir``, which must not exist, and return the reloaded rows."""
        routed = self.route(docs)
        routed.repartition("shard").write.partitionBy("shard").parquet(output_dir)
        return docs.sparkSession.read.schema(routed.schema).parquet(output_dir)

    @classmethod
    def _of(cls, shards: DataFrame, max_bytes: int) -> "ShardDirectory":
        n_bytes, n_rows = shards.agg(F.sum("shard_bytes"), F.sum("shard_rows")).first()
        return cls(shards, _bits_needed(n_bytes, n_rows, max_bytes), max_bytes)

    def _vacant(self) -> DataFrame:
        """Return the empty child buckets created by splits, or the root bucket if there are no rows."""
        ancestor_steps = self.shards.withColumn(
            "steps", F.explode(F.sequence(F.lit(0), "depth"))
        )
        non_empty = ancestor_steps.select(
            _shift_right(F.col("shard"), F.col("steps")).alias("shard")
        )
        siblings = non_empty.filter("shard > 1").select(
            F.col("shard").bitwiseXOR(1).alias("shard")
        )
        return siblings.union(
            non_empty.sparkSession.range(1, 2, numPartitions=1)
        ).subtract(non_empty)


def text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def _split_into_shards(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Compute shards from rows of ``hash`` and ``n_bytes``. Each pass splits oversized buckets on several more bits."""
    max_bucket_bytes, max_bucket_rows = rows.agg(F.sum("n_bytes"), F.count("*")).first()
    shard_dfs, prev_depth = [], 0
    while not shard_dfs or max_bucket_rows:
        depth = min(
            prev_depth + _bits_needed(max_bucket_bytes, max_bucket_rows, max_bytes),
            _HASH_BITS,
        )
        buckets = stored(
            _compute_buckets(rows, prev_depth + bool(shard_dfs), depth, max_bytes)
        )
        shard_dfs.append(buckets.filter(~F.col("splits")).drop("splits"))
        oversized = buckets.filter(F.col("splits") & (F.col("depth") == depth))
        max_bucket_bytes, max_bucket_rows = oversized.agg(
            F.max("shard_bytes"), F.max("shard_rows")
        ).first()
        rows = rows.join(
            oversized,
            _bucket(F.col("hash"), F.lit(depth)) == F.col("shard"),
            "left_semi",
        )
        prev_depth = depth
    return reduce(DataFrame.union, shard_dfs)


def _bits_needed(n_bytes: int | None, n_rows: int | None, max_bytes: int) -> int:
    """Return the number of hash bits needed to bring an evenly split bucket within ``max_bytes``, plus one."""
    return min(math.ceil((n_bytes or 0) / max_bytes), n_rows or 0).bit_length() + 1


def _compute_buckets(
    rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets created from ``min_depth`` to ``max_depth``, with ``splits`` flagging those that split further.

    Rows are aggregated once, at ``max_depth``. Shallower buckets are rolled up from those totals.
    """
    leaf_totals = rows.groupBy(
        _bucket(F.col("hash"), F.lit(max_depth)).alias("cell")
    ).agg(
        F.sum("n_bytes").alias("shard_bytes"),
        F.count("*").alias("shard_rows"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    n_bytes = F.sum("shard_bytes")
    min_hash = F.min("low")
    max_hash = F.max("high")
    buckets = (
        leaf_totals.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(
            _shift_right(F.col("cell"), max_depth - F.col("depth")).alias("shard"),
            "depth",
        )
        .agg(
            n_bytes.alias("shard_bytes"),
            F.sum("shard_rows").alias("shard_rows"),
            min_hash.alias("low"),
            max_hash.alias("high"),
        )
    )
    by_parent = Window.partitionBy(F.shiftright("shard", 1))
    parent_needs_split = (n_bytes.over(by_parent) > max_bytes) & (
        min_hash.over(by_parent) < max_hash.over(by_parent)
    )
    needs_split = (F.col("shard_bytes") > max_bytes) & (F.col("low") < F.col("high"))
    return (
        buckets.withColumn("exists", (F.col("depth") == 0) | parent_needs_split)
        .filter(F.col("exists"))
        .select(
            "shard", "depth", "shard_bytes", "shard_rows", needs_split.alias("splits")
        )
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def _hash_and_size() -> tuple[Column, Column]:
    return _hash().alias("hash"), text_bytes().alias("n_bytes")


def _depth() -> Column:
    return (F.length(F.bin("shard")) - 1).alias("depth")


def _hash() -> Column:
    """Return the hash of ``doc_id``, prefixed with a sentinel 1 bit."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("bigint")), 64 - _HASH_BITS
    )
    return bits + 2**_HASH_BITS


def _bucket(hash_col: Column, depth: Column) -> Column:
    return _shift_right(hash_col, _HASH_BITS - depth)


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)
