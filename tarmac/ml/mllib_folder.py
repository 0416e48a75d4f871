"""Import and export delay classifiers in the seven-artifact directory layout used by plain MLlib jobs.

The artifacts are a Bucketizer with the class splits, one StringIndexerModel per categorical feature, a
VectorAssembler with the feature order, and a random forest that splits on the category indexes.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.ml.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    categorical_features,
    request_features,
)
from tarmac.ml.forest import CATEGORY, LEAF, NUMBER, Forest, Node, most_probable_class
from tarmac.operators.responses import DOCUMENT_NAMES
from tarmac.sources.versions import HadoopFileSystem

# Artifact names used by the MLlib jobs.
_BUCKETIZER_ARTIFACT = "arrival_bucketizer_2.0.bin"
_STRING_INDEXER_ARTIFACTS = {
    name: f"string_indexer_model_{DOCUMENT_NAMES[name]}.bin"
    for name in CATEGORICAL_FEATURES
}
_VECTOR_ASSEMBLER_ARTIFACT = "numeric_vector_assembler.bin"
_FOREST_ARTIFACT = "spark_random_forest_classifier.flight_delays.5.0.bin"
ARTIFACTS = (
    _BUCKETIZER_ARTIFACT,
    *_STRING_INDEXER_ARTIFACTS.values(),
    _VECTOR_ASSEMBLER_ARTIFACT,
    _FOREST_ARTIFACT,
)

_MLLIB_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def find_missing_artifacts(spark: SparkSession, path: str) -> list[str]:
    fs = HadoopFileSystem(spark, path)
    return [name for name in ARTIFACTS if not fs.exists(f"{path}/{name}/metadata")]


@dataclass(frozen=True)
class MllibModel:
    """A loaded MLlib model. Its forest is converted to a node table so null or unseen values always branch right."""

    forest: Forest
    splits: tuple[float, ...]
    indexers: dict[str, StringIndexerModel]
    version: int = 0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MllibModel":
        if missing := find_missing_artifacts(spark, path):
            raise FileNotFoundError(f"The model in {path} lacks {', '.join(missing)}.")
        indexers = {
            name: StringIndexerModel.load(f"{path}/{artifact}")
            for name, artifact in _STRING_INDEXER_ARTIFACTS.items()
        }
        feature_by_column = {DOCUMENT_NAMES[name]: name for name in NUMERIC_FEATURES}
        feature_by_column |= {
            indexer.getOutputCol(): name for name, indexer in indexers.items()
        }
        feature_order = [
            feature_by_column[column]
            for column in VectorAssembler.load(
                f"{path}/{_VECTOR_ASSEMBLER_ARTIFACT}"
            ).getInputCols()
        ]
        vocabularies = {name: indexer.labels for name, indexer in indexers.items()}
        forest = read_mllib_forest(
            spark, f"{path}/{_FOREST_ARTIFACT}", feature_order, vocabularies
        )
        for name, indexer in indexers.items():
            indexer.setInputCol(f"_{name}").setOutputCol(
                f"_{name}_index"
            ).setHandleInvalid("keep")
        return cls(
            forest,
            tuple(Bucketizer.load(f"{path}/{_BUCKETIZER_ARTIFACT}").getSplits()[1:-1]),
            indexers,
        )

    def score_requests(self, requests: DataFrame) -> DataFrame:
        """Add ``prediction``, per-class ``raw_scores`` summed over the trees, and the four category ``indexes``.

        The index of a null or unseen value is the size of the feature's vocabulary.
        """
        indexed = requests.withColumns(
            {f"_{name}": value for name, value in categorical_features().items()}
        )
        for indexer in self.indexers.values():
            indexed = indexer.transform(indexed)
        return indexed.withColumn(
            "_probabilities", self.forest.probabilities(request_features())
        ).select(
            *requests.drop("prediction").columns,
            most_probable_class("_probabilities").alias("prediction"),
            self.forest.raw_scores("_probabilities").alias("raw_scores"),
            F.struct(
                *(
                    F.col(f"_{name}_index").cast("int").alias(name)
                    for name in CATEGORICAL_FEATURES
                )
            ).alias("indexes"),
        )


def read_mllib_forest(
    spark: SparkSession,
    path: str,
    feature_order: Sequence[str],
    vocabularies: dict[str, list[str]],
) -> Forest:
    """Read an MLlib forest, resolving feature indexes with ``feature_order`` and categories with ``vocabularies``."""
    node_rows = (
        spark.read.schema(_MLLIB_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .toArrow()
        .to_pylist()
    )
    return Forest(
        [
            _from_mllib_node(
                row["treeID"], row["nodeData"], feature_order, vocabularies
            )
            for row in node_rows
        ]
    )


def save_for_mllib(
    spark: SparkSession, forest: Forest, splits: tuple[float, ...], path: str
) -> None:
    """Write a forest with explicit category lists in its splits to a new directory that MLlib can load.

    Each vocabulary contains the values listed in the splits, sorted by descending frequency, then by code point.
    """
    category_counts = {name: Counter() for name in CATEGORICAL_FEATURES}
    for node in forest.nodes:
        if node.feature in CATEGORICAL_FEATURES:
            if node.node_kind != CATEGORY:
                raise ValueError(
                    "Only a forest that lists its categories can be saved for MLlib."
                )
            category_counts[node.feature].update(node.left_values)
    columns = {
        name: DOCUMENT_NAMES[name] + ("_index" if name in CATEGORICAL_FEATURES else "")
        for name in FEATURES
    }
    category_indexes = {}
    for name, counts in category_counts.items():
        labels = sorted(sorted(counts), key=counts.get, reverse=True)
        category_indexes[name] = {
            label: float(index) for index, label in enumerate(labels)
        }
        indexer = StringIndexerModel.from_labels(
            labels, DOCUMENT_NAMES[name], columns[name]
        )
        indexer.save(f"{path}/{_STRING_INDEXER_ARTIFACTS[name]}")
    Bucketizer(
        splits=[-inf, *splits, inf], inputCol="ArrDelay", outputCol="ArrDelayBucket"
    ).save(f"{path}/{_BUCKETIZER_ARTIFACT}")
    VectorAssembler(inputCols=list(columns.values()), outputCol="Features_vec").save(
        f"{path}/{_VECTOR_ASSEMBLER_ARTIFACT}"
    )

    trees = forest.trees()
    node_rows = [
        (tree_id, node_data)
        for tree_id, tree in enumerate(trees)
        for node_data in _to_mllib_nodes(tree, category_indexes)
    ]
    spark.createDataFrame(node_rows, _MLLIB_NODE_SCHEMA).write.parquet(
        f"{path}/{_FOREST_ARTIFACT}/data"
    )

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        params = {
            "featuresCol": "Features_vec",
            "predictionCol": "Prediction",
            "impurity": "gini",
        } | params
        return json.dumps(
            header
            | {"timestamp": 0, "paramMap": params, "defaultParamMap": {}}
            | extra_fields
        )

    tree_metadata_rows = [
        (tree_id, build_metadata("DecisionTreeClassificationModel", {}), 1.0)
        for tree_id in range(len(trees))
    ]
    tree_metadata = spark.createDataFrame(
        tree_metadata_rows, "treeID int, metadata string, weights double"
    )
    tree_metadata.write.parquet(f"{path}/{_FOREST_ARTIFACT}/treesMetadata")
    dimensions = {
        "numFeatures": len(FEATURES),
        "numClasses": len(splits) + 1,
        "numTrees": len(trees),
    }
    forest_metadata = build_metadata(
        "RandomForestClassificationModel", {"numTrees": len(trees)}, **dimensions
    )
    spark.range(1, numPartitions=1).select(F.lit(forest_metadata)).write.text(
        f"{path}/{_FOREST_ARTIFACT}/metadata"
    )


def _from_mllib_node(
    tree_id: int,
    node_data: dict,
    feature_order: Sequence[str],
    vocabularies: dict[str, list[str]],
) -> Node:
    # Use uniform class counts for a tree whose bootstrap sample was empty.
    class_counts = (
        node_data["impurityStats"]
        if sum(node_data["impurityStats"]) > 0
        else [1.0] * len(node_data["impurityStats"])
    )
    node = Node(
        tree_id,
        node_data["id"],
        LEAF,
        "",
        0.0,
        [],
        node_data["leftChild"],
        node_data["rightChild"],
        class_counts,
    )
    if node.left_child < 0:
        return node
    feature = feature_order[node_data["split"]["featureIndex"]]
    split_values = node_data["split"]["leftCategoriesOrThreshold"]
    if feature not in vocabularies:
        return node._replace(
            node_kind=NUMBER, feature=feature, threshold=split_values[0]
        )
    # A forest trained without categorical metadata splits on category indexes as continuous values.
    left_indexes = (
        map(int, split_values)
        if node_data["split"]["numCategories"] >= 0
        else range(int(split_values[0] + 1))
    )
    left_values = [
        vocabularies[feature][index]
        for index in left_indexes
        if index < len(vocabularies[feature])
    ]
    return node._replace(node_kind=CATEGORY, feature=feature, left_values=left_values)


def _to_mllib_nodes(
    tree: list[Node], category_indexes: dict[str, dict[str, float]]
) -> list[tuple]:
    """Convert a tree to MLlib nodes numbered from 0, parents first, reserving one extra category for unseen values."""
    mllib_ids = {node.node_id: position for position, node in enumerate(tree)}
    mllib_nodes = []
    for node in tree:
        class_counts, row_count, gain, children, split = (
            node.class_counts,
            sum(node.class_counts),
            -1.0,
            (-1, -1),
            (-1, [], -1),
        )
        if node.node_kind != LEAF:
            children = mllib_ids[node.left_child], mllib_ids[node.right_child]
            gain = (
                node.weighted_gini()
                - sum(tree[child].weighted_gini() for child in children)
            ) / row_count
            split = (FEATURES.index(node.feature), [node.threshold], -1)
        if node.node_kind == CATEGORY:
            index_by_label = category_indexes[node.feature]
            split = (
                split[0],
                sorted({index_by_label[label] for label in node.left_values}),
                len(index_by_label) + 1,
            )
        majority_class = float(class_counts.index(max(class_counts)))
        impurity = node.weighted_gini() / row_count
        mllib_nodes.append(
            (
                mllib_ids[node.node_id],
                majority_class,
                impurity,
                class_counts,
                round(row_count),
                gain,
                *children,
                split,
            )
        )
    return mllib_nodes
