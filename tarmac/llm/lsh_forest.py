"""Generate candidate pairs with an LSH forest (Bawa et al., 2005).

Each tree assigns every document a label, a sequence of MinHash values, and sorts the documents by label.
Similar documents have long common prefixes and therefore sort close together. A region is the set of documents
that share a prefix. Regions start at the root depth, where similar documents collide in at least one tree with
high probability. A hot region, one larger than ``region_size``, is split by extending its prefix one value at a
time, until it is small enough or a longer prefix would isolate the document.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.arrays import HashLists, combine_hashes, mix64
from tarmac.llm.groups import aggregate_groups, salted_join
from tarmac.llm.minhash import compute_signatures
from tarmac.llm.scratch import stored

# A label is stored as a root, which hashes its leading values, and a tail, which packs a few bits of each other value.
_TAIL_DEPTH, _TAIL_BITS = 5, 12
_MAX_ROOT_DEPTH = 12


class Forest(NamedTuple):
    trees: int
    root_depth: int
    region_size: int

    @classmethod
    def for_similarity(
        cls,
        threshold: float,
        trees: int = 32,
        region_size: int = 16,
        max_miss_rate: float = 1e-5,
    ) -> "Forest":
        """Create a forest with the deepest root whose false negative rate at ``threshold`` is within ``max_miss_rate``."""
        depths = [
            depth
            for depth in range(1, _MAX_ROOT_DEPTH + 1)
            if (1 - threshold**depth) ** trees <= max_miss_rate
        ]
        if not depths:
            raise ValueError(
                f"{trees} trees are too few for a similarity of {threshold}"
            )
        return cls(trees, depths[-1], region_size)


def labels(shingle_sets: HashLists, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Compute the root and tail of each set in each tree, ordered by set. Roots differ between trees."""
    depth = forest.root_depth + _TAIL_DEPTH
    signatures = (
        compute_signatures(shingle_sets, forest.trees * depth).reshape(-1, depth).T
    )
    roots = np.tile(
        mix64(np.arange(forest.trees, dtype=np.uint64)), len(shingle_sets.counts)
    )
    tails = np.zeros_like(roots)
    for level in signatures[: forest.root_depth]:
        roots = combine_hashes(roots, level)
    for level in signatures[forest.root_depth :]:
        tails = (tails << _TAIL_BITS) | (mix64(level) >> (64 - _TAIL_BITS))
    return roots.view(np.int64), tails.view(np.int64)


def find_shared_roots(labelled_docs: DataFrame, forest: Forest) -> DataFrame:
    """Return ``doc_id``, ``root``, ``tail`` and the hot-root flag ``crowded`` for each label with a shared root."""
    entries = labelled_docs.select(
        "doc_id", F.inline(F.arrays_zip("roots", "tails")).alias("root", "tail")
    )
    shared = salted_join(
        entries, aggregate_groups(entries, ["root"], at_least=2), ["root"]
    )
    return stored(
        shared.select(
            "doc_id",
            "root",
            "tail",
            (F.col("members") > forest.region_size).alias("crowded"),
        )
    )


def find_candidate_pairs(entries: DataFrame, forest: Forest) -> DataFrame:
    """Return candidate pairs (``one``, ``other``) with their ``common_prefix`` length summed across trees.

    Under a hot root, each document is paired only with its immediate predecessor in its subregion. Under any
    other root, it is paired with all preceding documents, of which there are fewer than ``region_size``.
    """
    small_regions = entries.filter(~F.col("crowded")).select(
        "doc_id", "tail", "crowded", F.col("root").alias("region")
    )
    regions = small_regions.unionByName(
        _split_hot_regions(entries.filter("crowded"), forest.region_size)
    )
    preceding_rows = (
        Window.partitionBy("region")
        .orderBy("tail", "doc_id")
        .rowsBetween(1 - forest.region_size, -1)
    )
    candidates = (
        regions.withColumn(
            "earlier",
            F.reverse(F.collect_list(F.struct("doc_id", "tail")).over(preceding_rows)),
        )
        .withColumn(
            "earlier",
            F.when(F.col("crowded"), F.slice("earlier", 1, 1)).otherwise(
                F.col("earlier")
            ),
        )
        .select("doc_id", "tail", F.inline("earlier").alias("other_id", "other_tail"))
    )
    tail_xor = F.col("tail").bitwiseXOR(F.col("other_tail"))
    tail_prefix_length = sum(
        (_prefix(tail_xor, F.lit(depth + 1)) == 0).cast("int")
        for depth in range(_TAIL_DEPTH)
    )
    pair_key = F.greatest("doc_id", "other_id").alias("one"), F.least(
        "doc_id", "other_id"
    ).alias("other")
    return stored(
        candidates.groupBy(*pair_key).agg(
            F.sum(forest.root_depth + tail_prefix_length).alias("common_prefix")
        )
    )


def select_nearest_pairs(pairs: DataFrame) -> DataFrame:
    """For each document, select the pair from ``find_candidate_pairs`` with the longest common prefix."""
    best_pair = F.max(F.struct("common_prefix", "one", "other")).alias("best")
    pairs_by_doc = pairs.withColumn("doc_id", F.explode(F.array("one", "other")))
    return (
        pairs_by_doc.groupBy("doc_id").agg(best_pair).select("best.one", "best.other")
    )


def _prefix(tail: Column, depth: Column) -> Column:
    return F.call_function("shiftright", tail, _TAIL_BITS * (_TAIL_DEPTH - depth))


def _split_hot_regions(hot_entries: DataFrame, region_size: int) -> DataFrame:
    """Assign each entry to its shallowest non-hot region, or else to a hash bucket of its smallest shared region.

    The depth is chosen once per distinct label, since many entries share a label in a near-duplicate cluster.
    """
    label_counts = aggregate_groups(hot_entries, ["root", "tail"])
    region = F.xxhash64("root", "depth", _prefix(F.col("tail"), F.col("depth")))
    prefixes = label_counts.withColumn(
        "depth", F.explode(F.lit([*range(_TAIL_DEPTH + 1)]))
    ).withColumn("region", region)
    sizes = stored(
        prefixes.groupBy("region")
        .agg(F.sum("members").alias("members"))
        .filter("members > 1")
    )
    sort_key = F.struct(
        F.greatest("members", F.lit(region_size)).alias("size"), "depth", "region"
    )
    label_regions = (
        salted_join(prefixes.drop("members"), sizes, ["region"])
        .groupBy("root", "tail")
        .agg(F.min(sort_key).alias("chosen"))
    )
    bucket = F.pmod(
        F.xxhash64("doc_id", "root"), F.ceil(F.col("chosen.size") / region_size)
    )
    assigned = salted_join(
        hot_entries, label_regions, ["root", "tail"], sizes=label_counts
    )
    return assigned.select(
        "doc_id", "tail", "crowded", F.xxhash64("chosen.region", bucket).alias("region")
    )
