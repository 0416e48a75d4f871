"""Iterative graph algorithms on DataFrames.

Each algorithm runs to convergence with no iteration limit, and checkpoints its state to the
shared folder so that losing an executor requires recomputing at most one pass.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import fits_broadcast, join_lookup
from tarmac.workspace import materialize, materialize_table

_RESTART_NODE = ""
_STEPS_PER_CHECK = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return ``node``, ``out_weight`` and PageRank ``score`` from distinct (``source``, ``target``, ``weight``) edges.

    Node IDs must be non-empty strings. Random jumps and all transitions from dangling nodes go through a
    virtual restart node, so each step is a single join and sum with no global aggregate to compute first.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.select(F.col("source").alias("node"), "weight")
        .union(edges.select("target", F.lit(0)))
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"))
    )
    node_count = max(nodes.count(), 1)
    restart_id = F.lit(_RESTART_NODE)
    out_weight = F.col("out_weight")
    restart_node = nodes.sparkSession.range(1).select(restart_id.alias("node"))
    transitions = materialize(
        join_lookup(edges.withColumnRenamed("source", "node"), nodes, ["node"])
        .select(
            "node", "target", (damping * F.col("weight") / out_weight).alias("share")
        )
        .union(
            nodes.select(
                "node", restart_id, F.when(out_weight > 0, 1 - damping).otherwise(1.0)
            )
        )
        .union(nodes.select(restart_id, "node", F.lit(damping / node_count)))
        .union(restart_node.select("node", restart_id, F.lit(1 - damping)))
    )
    hinted_transitions = (
        F.broadcast(transitions) if fits_broadcast(transitions) else transitions
    )

    # "change" is the delta from the previous step and propagates along the edges in the same way as the mass.
    incoming_sums = [
        F.sum(F.col(name) * F.col("share")).alias(name) for name in ("mass", "change")
    ]
    target_node = F.col("target").alias("node")

    def propagate(state: DataFrame) -> DataFrame:
        return (
            state.join(hinted_transitions, "node")
            .groupBy(target_node)
            .agg(*incoming_sums)
        )

    initial_state = (
        transitions.filter(F.col("node") == _RESTART_NODE)
        .select("target", "share", "share")
        .toDF("node", "mass", "change")
    )
    state = propagate(initial_state).union(
        initial_state.select("node", F.lit(0.0), -F.col("change"))
    )
    while True:
        for _ in range(_STEPS_PER_CHECK):
            state = propagate(state)
        state = materialize(state)
        real_node_mass = F.sum(F.when(F.col("node") != _RESTART_NODE, F.col("mass")))
        total_change, total_mass = state.agg(
            F.sum(F.abs("change")), real_node_mass
        ).first()
        if total_mass is None or total_change < tolerance:
            return nodes.join(state, "node").select(
                "node", "out_weight", (F.col("mass") / F.lit(total_mass)).alias("score")
            )


def shortest_paths(
    first_legs: DataFrame,
    keys: Sequence[str],
    extend_paths: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the minimum ``cost`` and the ``fewest_legs`` needed to reach each key (Bellman-Ford).

    ``first_legs`` holds the keys and ``cost`` of the one-leg paths. ``extend_paths`` extends paths by
    one leg; it receives only those that improved in the previous iteration.
    """
    best_paths, candidates = None, first_legs
    for leg_count in itertools.count(1):
        paths = candidates.select(*keys, "cost", F.lit(leg_count).alias("fewest_legs"))
        if best_paths is not None:
            paths = paths.unionByName(best_paths.drop("improved"))
        previous_cost = F.min(F.when(F.col("fewest_legs") < leg_count, F.col("cost")))
        best_paths = materialize(
            paths.groupBy(*keys).agg(
                F.min("cost").alias("cost"),
                F.min("fewest_legs").alias("fewest_legs"),
                (~F.min("cost").eqNullSafe(previous_cost)).alias("improved"),
            )
        )
        frontier = best_paths.filter("improved").select(*keys, "cost")
        if frontier.count() == 0:
            break
        candidates = extend_paths(frontier)
    return best_paths.drop("improved")


def connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node ID in it) and ``component_size``, per graph.

    ``edges`` has the ``graph_keys`` columns and undirected (``node``, ``other``) pairs. Each iteration contracts
    every node into the highest-degree node in its neighbourhood, breaking ties at random. A star collapses in
    one iteration and a long chain shrinks by a constant factor, so few iterations are needed.
    """

    def symmetrize(pairs: DataFrame) -> DataFrame:
        both_directions = F.array(
            F.struct("node", "other"),
            F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
        )
        return materialize_table(
            pairs.select(*graph_keys, F.inline(both_directions)).distinct()
        )

    def replace_with_leader(
        df: DataFrame, column: str, leaders: DataFrame
    ) -> DataFrame:
        joined = df.join(
            leaders.withColumnRenamed("node", column), [*graph_keys, column], "left"
        )
        return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")

    is_not_self_loop = F.col("node") != F.col("other")
    edges = symmetrize(edges)
    members = (
        edges.select(*graph_keys, "node").distinct().withColumn("root", F.col("node"))
    )
    edges = edges.filter(is_not_self_loop)
    for seed in itertools.count():
        if edges.isEmpty():
            break
        priority = F.struct(
            F.count("*"), F.xxhash64(F.lit(seed), "other"), "other"
        ).alias("standing")
        node_priorities = edges.groupBy(*graph_keys, "other").agg(priority)
        leaders = materialize(
            edges.join(node_priorities, [*graph_keys, "other"])
            .select(*graph_keys, "node", "standing")
            .union(node_priorities)
            .groupBy(*graph_keys, "node")
            .agg(F.max("standing")["other"].alias("leader"))
        )
        members = replace_with_leader(members, "root", leaders)
        edges = symmetrize(
            replace_with_leader(
                replace_with_leader(edges, "node", leaders), "other", leaders
            ).filter(is_not_self_loop)
        )

    members = materialize(members)
    components = members.groupBy(*graph_keys, "root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(members, components, [*graph_keys, "root"]).drop("root")
