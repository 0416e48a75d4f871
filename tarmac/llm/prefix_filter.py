"""Exact candidate generation by prefix filtering for dense regions of the LSH forest (Xiao et al., 2008).

Each shingle set is sorted by ascending document frequency. Two sets have no overlap before their first shared
shingle, so their suffix lengths from that position bound their intersection. This gives each shingle a ``reach``
within a document: the size of the largest set that could meet the threshold if this were the first shared shingle.
Documents that only share boilerplate have too little reach and are pruned. Among the rest, the document whose reach
most exceeds its size is the shingle's hub. Linking to hubs first merges a large near-duplicate cluster in one step,
after which only documents outside the hub's connected component need to be compared with the others.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.arrays import rebatch_by_size, counts_to_indices
from tarmac.llm.groups import aggregate_groups, salted_join
from tarmac.llm.minhash import hash_shingles
from tarmac.llm.scratch import stored, stored_briefly


def build_prefix_index(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shingle`` and ``reach`` for each shingle that could be a similar pair's first match."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            sets = hash_shingles(batch["text"], width)
            row_idx, _ = counts_to_indices(sets.counts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "size": sets.counts[row_idx],
                    "shingle": sets.values.view(np.int64),
                }
            )

    numer, denom = threshold.as_integer_ratio()
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(
        F.desc("members"), "shingle"
    )
    with stored_briefly(
        texts.mapInArrow(explode_shingles, "doc_id bigint, size bigint, shingle bigint")
    ) as shingles:
        return stored(
            salted_join(
                shingles,
                aggregate_groups(shingles, ["shingle"], at_least=2),
                ["shingle"],
            )
            .withColumn(
                "remaining", F.row_number().over(by_frequency_desc).cast("bigint")
            )
            .filter(denom * F.col("remaining") >= numer * F.col("size"))
            .select(
                "doc_id",
                "size",
                "shingle",
                F.expr(f"remaining * {denom + numer} div {numer} - size").alias(
                    "reach"
                ),
            )
        )


def find_hub_pairs(prefix_index: DataFrame) -> DataFrame:
    """Pair each document (``one``) with the hub of its most frequent prefix shingle (``other``)."""
    candidates, _ = _with_hubs(prefix_index.withColumn("component_id", F.col("doc_id")))
    hub = F.max(F.struct("members", "hub"))["hub"].alias("other")
    return (
        candidates.filter("doc_id != hub")
        .groupBy(F.col("doc_id").alias("one"))
        .agg(hub)
    )


def find_cross_component_pairs(prefix_index: DataFrame) -> DataFrame:
    """Return all pairs that differ in ``component_id`` and pass the prefix filter. May contain duplicates."""
    candidates, hubs = _with_hubs(prefix_index)
    candidates = stored(candidates.drop("members"))
    non_hub_entries = candidates.filter("component_id != hub").select(
        "shingle", F.struct("*").alias("outsider")
    )
    return (
        salted_join(candidates, non_hub_entries, ["shingle"], sizes=hubs)
        .filter(
            "component_id != outsider.component_id AND reach >= outsider.size AND outsider.reach >= size"
        )
        .select(F.col("outsider.doc_id").alias("one"), F.col("doc_id").alias("other"))
    )


def _with_hubs(prefix_index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entries that pass the size filter, with their shingle's ``hub`` component, and per-shingle aggregates.

    In a matching pair, the ``reach`` of both sets must be at least the size of the smaller set.
    """
    slack = F.col("reach") - F.col("size")
    hub = F.max(F.struct(slack, "component_id"))["component_id"].alias("hub")
    min_size = F.min(F.when(slack >= 0, F.col("size"))).alias("least_size")
    hubs = aggregate_groups(prefix_index, ["shingle"], hub, min_size, at_least=2)
    return (
        salted_join(prefix_index, hubs, ["shingle"])
        .filter("reach >= least_size")
        .drop("least_size"),
        hubs,
    )
