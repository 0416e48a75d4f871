"""Connected components of an edge list, using per-partition union-find and recursive graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrays import mix64
from tarmac.llm.groups import aggregate_groups, salted_join
from tarmac.llm.scratch import stored


def find_connected_components(
    edges: DataFrame, links_per_task: int = 250_000
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the component's minimum id) for each vertex in ``one`` or ``other``."""
    roots = _roots(edges, links_per_task, 0)
    component_ids = aggregate_groups(
        roots, ["root"], F.min("doc_id").alias("component_id")
    )
    return stored(
        salted_join(roots, component_ids, ["root"]).select("doc_id", "component_id")
    )


def _roots(edges: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    """Map each ``doc_id`` to a ``root`` shared by all vertices in its component.

    Range partitioning co-locates a vertex's edges while spreading those of high-degree vertices across partitions.
    Each task runs union-find locally. Vertices assigned different roots in different partitions connect those
    roots, forming a smaller graph that is solved recursively. Roots are chosen pseudorandomly, so even a long
    chain shrinks by a constant factor at each level.
    """

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.column_stack([batch["one"], batch["other"]]) for batch in batches
        ]
        if edge_arrays:
            ids, roots = _union_find(np.concatenate(edge_arrays), depth)
            yield pa.record_batch({"doc_id": ids, "root": roots})

    num_partitions = -(-2 * edges.count() // links_per_task)
    symmetric_edges = edges.select("one", "other").union(edges.select("other", "one"))
    partitioned_edges = (
        symmetric_edges.repartitionByRange(num_partitions, "one", "other")
        if num_partitions > 1
        else symmetric_edges.coalesce(1)
    )
    local_roots = stored(
        partitioned_edges.mapInArrow(find_local_roots, "doc_id bigint, root bigint")
    )
    if num_partitions <= 1:
        return local_roots
    min_roots = aggregate_groups(local_roots, ["doc_id"], F.min("root").alias("one"))
    contracted_edges = (
        salted_join(local_roots, min_roots, ["doc_id"])
        .filter("root != one")
        .select("one", F.col("root").alias("other"))
    )
    contracted_roots = _roots(
        stored(contracted_edges.distinct()), links_per_task, depth + 1
    ).withColumnRenamed("doc_id", "one")
    resolved_roots = salted_join(
        min_roots.drop("members"),
        contracted_roots,
        ["one"],
        "left",
        sizes=aggregate_groups(min_roots, ["one"]),
    )
    return stored(
        resolved_roots.select("doc_id", F.coalesce("root", "one").alias("root"))
    )


def _union_find(edges: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return vertex ids and their roots, hooking each root to its lowest-hash neighbouring root until convergence."""
    _, first_indices, endpoints = np.unique(
        mix64(mix64(edges.view(np.uint64)) + seed),
        return_index=True,
        return_inverse=True,
    )
    ids = edges.ravel()[first_indices]
    parent = np.arange(len(first_indices))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return ids, ids[parent]
