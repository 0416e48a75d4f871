"""Persistence and scoring for the delay classifier."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.delay_classes import FOUR_CLASSES, DelayClasses
from tarmac.functions.values import zero_if_null
from tarmac.ml.categories import look_up_categories
from tarmac.ml.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    Features,
    flight_features,
    request_features,
)
from tarmac.ml.forest import Forest, most_probable_class
from tarmac.ml.model_folder import ModelFolder
from tarmac.operators.joins import fits_broadcast
from tarmac.schemas import TABLE_SCHEMAS

_VOCABULARY_SCHEMA = "feature string, category string, flight_count bigint, lateness double, category_index int"


@dataclass(frozen=True)
class DelayClassifier:
    """A random forest and the delay classes it predicts.

    A forest trained by this package splits on each category's target encoding (``lateness``), which is joined from
    ``vocabularies``. That table stays distributed, so it can be any size. An imported forest stores category lists
    in its nodes and needs no vocabularies.
    """

    forest: Forest
    classes: DelayClasses = FOUR_CLASSES
    vocabularies: DataFrame | None = None
    version: int = 0

    def encoded(self, df: DataFrame, features: Features) -> tuple[DataFrame, Features]:
        """Return the DataFrame and features encoded for the forest. Unseen categories get average lateness."""
        if self.vocabularies is None:
            return df, features
        categorical = {name: features[name] for name in CATEGORICAL_FEATURES}
        encoded_df = look_up_categories(
            df, categorical, self.vocabularies, "lateness", self._has_small_vocabularies
        )
        return encoded_df, features | {
            name: zero_if_null(f"{name}_lateness") for name in CATEGORICAL_FEATURES
        }

    def with_prediction(
        self, df: DataFrame, features: Features, name: str = "prediction"
    ) -> DataFrame:
        encoded_df, features = self.encoded(df, features)
        return encoded_df.withColumn(name, self.forest.predict(features)).select(
            *dict.fromkeys([*df.columns, name])
        )

    def score_flights(self, flights: DataFrame) -> DataFrame:
        """Add ``actual_class``, the class ``probabilities`` and the ``prediction``."""
        encoded_df, features = self.encoded(flights, flight_features())
        return (
            encoded_df.withColumns(
                {
                    "actual_class": self.classes.classify(),
                    "probabilities": self.forest.probabilities(features),
                }
            )
            .withColumn("prediction", most_probable_class("probabilities"))
            .drop(*set(encoded_df.columns).difference(flights.columns))
        )

    def score_requests(self, requests: DataFrame) -> DataFrame:
        """Set ``prediction`` on a batch or streaming DataFrame of typed requests."""
        return self.with_prediction(requests, request_features())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this model as the current version under ``path``."""
        tables = {"forest_nodes": self.forest.to_table(spark)}
        if self.vocabularies is not None:
            tables["vocabularies"] = self.vocabularies
        settings = {
            "splits": self.classes.splits,
            "labels": self.classes.labels,
            "features": FEATURES,
        }
        ModelFolder(spark, path).save(settings | {"tables": list(tables)}, **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayClassifier":
        """Load the current version from a model folder, or a four-class model from a plain Parquet node table."""
        saved = ModelFolder(spark, path).current()
        nodes_path = f"{saved.path}/forest_nodes" if saved else path
        forest = Forest.from_table(
            spark.read.schema(TABLE_SCHEMAS["forest_nodes"]).parquet(nodes_path)
        )
        if saved is None:
            return cls(forest)
        classes = DelayClasses(
            tuple(saved.settings["splits"]), tuple(saved.settings["labels"])
        )
        vocabularies = None
        if "vocabularies" in saved.settings["tables"]:
            vocabularies = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
                f"{saved.path}/vocabularies"
            )
        return cls(forest, classes, vocabularies, saved.version)

    @cached_property
    def _has_small_vocabularies(self) -> bool:
        return fits_broadcast(
            self.vocabularies.select("feature", "category", "lateness")
        )
