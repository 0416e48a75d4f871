"""Scoring with a random forest stored as a flat table of tree nodes.

A numeric value goes left if it is at most the threshold, and a categorical value if it is in ``left_values``.
Everything else goes right, including null and NaN. A forest trained by this package receives numerically encoded
categories and stores no category lists, so its size depends only on the number of trees and their depth.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.values import ColumnOrName
from tarmac.ml.features import CATEGORICAL_FEATURES, FEATURES, Features
from tarmac.operators.joins import measure_table_bytes
from tarmac.schemas import TABLE_SCHEMAS

NUMBER = "number"
CATEGORY = "category"
LEAF = "leaf"

# Every scoring task holds the whole forest in memory. Only imported forests with category lists approach this limit.
MAX_FOREST_BYTES = 512 * 2**20


class Node(NamedTuple):
    tree_id: int
    node_id: int
    node_kind: str
    feature: str
    threshold: float
    left_values: list[str]
    left_child: int
    right_child: int
    class_counts: list[float]

    def weighted_gini(self) -> float:
        n_samples = sum(self.class_counts)
        return n_samples - sum(count**2 for count in self.class_counts) / n_samples


class Forest:
    def __init__(self, nodes: list[Node]) -> None:
        if not nodes:
            raise ValueError("A forest needs at least one tree.")
        self.nodes = sorted(nodes)
        self._places = {
            (node.tree_id, node.node_id): idx for idx, node in enumerate(self.nodes)
        }
        self._roots = sorted(
            {
                tree_id: idx for (tree_id, _), idx in reversed(self._places.items())
            }.values()
        )
        self._listed = set(CATEGORICAL_FEATURES).difference(
            node.feature for node in nodes if node.node_kind == NUMBER
        )

    @classmethod
    def from_table(cls, nodes: DataFrame) -> "Forest":
        _check_size(measure_table_bytes(nodes))
        return cls(
            [Node(**row) for row in nodes.select(*Node._fields).toArrow().to_pylist()]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        arrow_table = pa.Table.from_pylist([node._asdict() for node in self.nodes])
        return spark.createDataFrame(arrow_table, TABLE_SCHEMAS["forest_nodes"])

    def trees(self) -> list[list[Node]]:
        """Return the nodes of each tree in breadth-first order."""
        trees = {}
        for level in self._levels():
            for idx in level:
                trees.setdefault(self.nodes[idx].tree_id, []).append(self.nodes[idx])
        return list(trees.values())

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized Gini importance, or uniform importances if there are no splits."""
        decrease = Counter()
        for idx, node in enumerate(self.nodes):
            if node.node_kind != LEAF:
                child_impurity = sum(
                    self.nodes[child].weighted_gini() for child in self._children(idx)
                )
                decrease[node.feature] += max(
                    node.weighted_gini() - child_impurity, 0.0
                )
        total = decrease.total()
        return {
            name: decrease[name] / total if total else 1 / len(FEATURES)
            for name in FEATURES
        }

    def probabilities(self, features: Features) -> Column:
        """Return an array of class probabilities: the leaf class distributions averaged over the trees."""
        find_leaves = self._walk()
        node_probs = self._shares()

        @F.arrow_udf("array<double>")
        def class_probabilities(*columns: pa.Array) -> pa.Array:
            leaves = find_leaves(columns)
            probs = sum(node_probs.take(leaf, axis=0) for leaf in leaves) / len(leaves)
            return pa.ListArray.from_arrays(
                np.arange(0, probs.size + 1, probs.shape[1], np.int32), probs.ravel()
            )

        return class_probabilities(*self._inputs(features))

    def predict(self, features: Features) -> Column:
        return most_probable_class(self.probabilities(features))

    def raw_scores(self, probabilities: ColumnOrName) -> Column:
        """Return the class probabilities summed over the trees instead of averaged."""
        return F.transform(
            probabilities, lambda probability: probability * len(self._roots)
        )

    def explanation(self, features: Features) -> Column:
        """Return a struct of the ``prediction``, its ``probability``, the ``baseline`` and feature contributions.

        The baseline is the predicted class's mean probability at the root nodes. Each split on the decision path
        changes that probability, and the change is attributed to the split feature. ``<feature>_effect`` is the
        feature's contribution averaged over the trees. The baseline and contributions sum to the probability.
        """
        find_leaves = self._walk()
        node_probs = self._shares()
        baselines = node_probs[self._roots].mean(axis=0)
        contribs = np.zeros((*node_probs.shape, len(FEATURES)))
        for level in self._levels():
            for idx in level:
                for child in set(self._children(idx)) - {idx}:
                    contribs[child] = contribs[idx]
                    contribs[child, :, FEATURES.index(self.nodes[idx].feature)] += (
                        node_probs[child] - node_probs[idx]
                    )
        double_fields = [
            "probability",
            "baseline",
            *(f"{name}_effect" for name in FEATURES),
        ]

        @F.arrow_udf(
            ", ".join(["prediction int", *(f"{name} double" for name in double_fields)])
        )
        def explain_batch(*columns: pa.Array) -> pa.Array:
            leaves = find_leaves(columns)
            probs = sum(node_probs.take(leaf, axis=0) for leaf in leaves) / len(leaves)
            predictions = probs.argmax(axis=1).astype(np.int32)
            effects = sum(contribs[leaf, predictions] for leaf in leaves) / len(leaves)
            values = [
                predictions,
                probs.max(axis=1),
                baselines[predictions],
                *effects.T,
            ]
            return pa.StructArray.from_arrays(values, ["prediction", *double_fields])

        return explain_batch(*self._inputs(features))

    def _inputs(self, features: Features) -> list[Column]:
        return [
            features[name].cast("string" if name in self._listed else "double")
            for name in FEATURES
        ]

    def _shares(self) -> np.ndarray:
        counts = np.array([node.class_counts for node in self.nodes])
        return counts / counts.sum(axis=1, keepdims=True)

    def _walk(self) -> Callable[[Sequence[pa.Array]], list[np.ndarray]]:
        """Build a function that maps a batch's feature columns to each row's leaf index in every tree.

        Trees are traversed level by level in NumPy. Expressed in SQL, a forest becomes one generated method that
        is too large for the JVM to compile and runs several times slower.
        """
        split_values, feature_indexes, offsets, goes_right = self._decision_table()
        children = np.array(
            [self._children(idx) for idx in range(len(self.nodes))]
        ).ravel()
        roots = self._roots
        depth = len(list(self._levels())) - 1

        # The closure captures only the values above, so executors do not need this package installed.
        def find_leaves(columns: Sequence[pa.Array]) -> list[np.ndarray]:
            codes = np.column_stack(
                [
                    (
                        np.searchsorted(values, column.to_numpy(zero_copy_only=False))
                        if isinstance(values, np.ndarray)
                        else pc.index_in(column, values)
                        .fill_null(len(values))
                        .to_numpy()
                    )
                    for column, values in zip(columns, split_values)
                ]
            ).ravel()
            row_starts = np.arange(0, len(codes), len(columns))
            leaves = []
            for root in roots:
                current_nodes = np.full(len(row_starts), root)
                for _ in range(depth):
                    code = codes.take(row_starts + feature_indexes.take(current_nodes))
                    current_nodes = children.take(
                        2 * current_nodes
                        + goes_right.take(offsets.take(current_nodes) + code)
                    )
                leaves.append(current_nodes)
            return leaves

        return find_leaves

    def _children(self, idx: int) -> tuple[int, int]:
        """Return the indexes of a node's left and right children. A leaf returns its own index for both."""
        node = self.nodes[idx]
        if node.node_kind == LEAF:
            return idx, idx
        return (
            self._places[node.tree_id, node.left_child],
            self._places[node.tree_id, node.right_child],
        )

    def _levels(self) -> Iterator[list[int]]:
        level = self._roots
        while level:
            yield level
            level = [
                child for idx in level for child in self._children(idx) if child != idx
            ]

    def _decision_table(self) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        """Build a flat lookup table of each node's split direction for every encoded value of its feature.

        A numeric value is encoded as the number of the feature's thresholds below it, and a categorical value as
        its index among the categories used in splits. Null, NaN and unknown categories get the next code after those.
        Return the thresholds or categories per feature, each node's feature index and offset, and the table.
        """
        splits = {name: set() for name in FEATURES}
        for node in self.nodes:
            if node.node_kind != LEAF:
                splits[node.feature].update(
                    node.left_values if node.node_kind == CATEGORY else [node.threshold]
                )
        codes = {
            name: {value: code for code, value in enumerate(sorted(values))}
            for name, values in splits.items()
        }

        _check_size(sum(len(codes.get(node.feature, ())) for node in self.nodes))
        decisions, feature_indexes = [], []
        for node in self.nodes:
            name = FEATURES[0] if node.node_kind == LEAF else node.feature
            goes_right = np.ones(len(codes[name]) + 1, dtype=np.int8)
            if node.node_kind == NUMBER:
                goes_right[: codes[name][node.threshold] + 1] = 0
            elif node.node_kind == CATEGORY:
                goes_right[[codes[name][value] for value in node.left_values]] = 0
            decisions.append(goes_right)
            feature_indexes.append(FEATURES.index(name))

        split_values = [
            (
                pa.array(codes[name], pa.string())
                if name in self._listed
                else np.array(list(codes[name]), dtype=float)
            )
            for name in FEATURES
        ]
        offsets = np.cumsum([0, *map(len, decisions[:-1])])
        return (
            split_values,
            np.array(feature_indexes),
            offsets,
            np.concatenate(decisions),
        )


def most_probable_class(probabilities: ColumnOrName) -> Column:
    """Return the class with the highest probability, breaking ties by the lowest class index."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def _check_size(size_bytes: int) -> None:
    if size_bytes > MAX_FOREST_BYTES:
        raise ValueError(
            f"A forest whose lists take {size_bytes} bytes is too large to send to every task."
        )
