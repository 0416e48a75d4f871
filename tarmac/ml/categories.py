"""Vocabularies and other lookup tables keyed by ``feature`` and ``category``.

The tables stay distributed, so there is no limit on feature cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.values import ColumnOrName, is_not_null, unpivot_values
from tarmac.ml.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    Features,
    categorical_features,
)
from tarmac.operators.joins import fits_broadcast, join_lookup
from tarmac.operators.ordered import OrderedGroups, before, row_count
from tarmac.workspace import materialize


def unpivot_categories(
    df: DataFrame, features: Features, keep_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Unpivot each non-null feature value into a row of ``feature``, ``category`` and ``keep_cols``."""
    return df.select(
        unpivot_values(features).alias("feature", "category"), *keep_cols
    ).filter(is_not_null("category"))


def look_up_categories(
    df: DataFrame,
    features: Features,
    table: DataFrame,
    column: str,
    small: bool | None = None,
) -> DataFrame:
    """Add ``<feature>_<column>`` for each feature by looking up its value in ``table``, or null if unmatched.

    Pass ``small`` to reuse an earlier check of whether the table is small enough to broadcast.
    """
    # If the whole table is too large to broadcast, check each feature's subset separately.
    small = (fits_broadcast(table) if small is None else small) or None
    joined = df
    for name, value in features.items():
        lookup = table.filter(F.col("feature") == name).select(
            "category", F.col(column).alias(f"{name}_{column}")
        )
        keys = df.select(value.alias("category"))
        joined = join_lookup(
            joined.withColumn("category", value),
            lookup,
            ["category"],
            small=small,
            keys_from=keys,
        )
    return joined.drop("category")


def with_frequency_index(counts: DataFrame) -> DataFrame:
    """Add a zero-based ``category_index`` to materialized counts.

    Each feature's categories are ranked by descending ``flight_count``, with ties broken by code point.
    """
    by_frequency = OrderedGroups(
        counts, ["feature"], [-F.col("flight_count"), "category"]
    )
    ranked = by_frequency.scan(counts, category_index=before(row_count()))
    return ranked.withColumn("category_index", F.col("category_index").cast("int"))


@dataclass(frozen=True)
class Vocabularies:
    """Value-to-index mappings for the four categorical features.

    ``table`` has the columns ``feature``, ``category``, ``flight_count`` and ``category_index``.
    """

    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(cls, flights: DataFrame) -> "Vocabularies":
        values = unpivot_categories(flights, categorical_features())
        counts = materialize(
            values.groupBy("feature", "category").agg(
                F.count("*").alias("flight_count")
            )
        )
        table = materialize(with_frequency_index(counts))
        sizes = table.agg(
            *(
                F.count_if(F.col("feature") == name).alias(name)
                for name in CATEGORICAL_FEATURES
            )
        )
        return cls(table, sizes.first().asDict())

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_index`` for each categorical feature, and an ``unseen_features`` count.

        A null or out-of-vocabulary value counts as unseen and gets the vocabulary size as its index.
        """
        table = self.table.select(
            "feature", "category", F.col("category_index").alias("index")
        )
        indexes = {name: F.col(f"{name}_index") for name in CATEGORICAL_FEATURES}
        return look_up_categories(df, categorical_features(), table, "index").select(
            *df.columns,
            *(
                F.coalesce(index, F.lit(self.sizes[name])).alias(f"{name}_index")
                for name, index in indexes.items()
            ),
            sum(index.isNull().cast("int") for index in indexes.values()).alias(
                "unseen_features"
            ),
        )

    def assemble(self, df: DataFrame, features: Features) -> DataFrame:
        """Index the categories and add ``features``: the five numeric values (NaN if null), then the four indexes."""
        numeric_cols = [
            F.coalesce(features[name].cast("double"), F.lit(float("nan")))
            for name in NUMERIC_FEATURES
        ]
        index_cols = [
            F.col(f"{name}_index").cast("double") for name in CATEGORICAL_FEATURES
        ]
        return self.index(df).withColumn(
            "features", F.array(*numeric_cols, *index_cols)
        )
