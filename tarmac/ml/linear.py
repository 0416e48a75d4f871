"""Linear and logistic regression on numeric features and categorical features of any cardinality.

Each category is target-encoded as its *effect*: the difference between a signal's mean for that category
and its global mean, shrunk toward zero for rare categories. The model therefore has one coefficient per
feature, training scans the input twice, and the effects stay in a distributed table.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.values import null_if_not_finite, zero_if_null
from tarmac.ml.categories import unpivot_categories, look_up_categories
from tarmac.ml.features import Features
from tarmac.ml.model_folder import ModelFolder
from tarmac.workspace import cached, materialize

# Smoothing strength: each category is encoded as if it had this many extra rows at the global mean.
_PRIOR_ROWS = 50
# Terms are scaled down by this power of two so that the largest finite inputs cannot overflow intermediate sums.
_UNIT = 2.0**64
_EFFECTS_SCHEMA = (
    "feature string, category string, seen struct<excess: double, weight: double>"
)


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. Features in ``means`` are numeric; the remaining features in ``weights`` are categorical."""

    intercept: float
    weights: dict[str, float]
    means: dict[str, float]
    logistic: bool
    training_rows: int
    effects: DataFrame

    def predict(self, df: DataFrame, features: Features, output_col: str) -> DataFrame:
        """Add the prediction, which is always finite. Missing and unseen values are imputed with the mean."""
        categorical = {
            name: features[name] for name in self.weights if name not in self.means
        }
        inputs = {
            name: F.coalesce(null_if_not_finite(features[name]), F.lit(mean))
            for name, mean in self.means.items()
        }
        inputs |= {name: _effect(name) for name in categorical}
        scaled_sum = sum(
            inputs[name] * (weight / _UNIT) for name, weight in self.weights.items()
        )
        max_float = F.lit(sys.float_info.max)
        estimate = F.greatest(
            F.least(self.intercept + scaled_sum * _UNIT, max_float), -max_float
        )
        if self.logistic:
            estimate = 1 / (1 + F.exp(-estimate))
        return look_up_categories(df, categorical, self.effects, "seen").select(
            *df.columns, estimate.alias(output_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        settings = {
            name: value for name, value in vars(self).items() if name != "effects"
        }
        ModelFolder(spark, path).save(settings, effects=self.effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        saved = ModelFolder(spark, path).current()
        if saved is None:
            raise FileNotFoundError(f"No model has been saved to {path}.")
        return cls(
            **saved.settings,
            effects=spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{saved.path}/effects"),
        )


def fit_linear(
    df: DataFrame,
    features: Features,
    categorical_names: Sequence[str],
    target: Column,
    signal: Column | None = None,
    weight: Column | float = 1.0,
    logistic: bool = False,
) -> LinearModel:
    """Fit a regression of ``target`` on the features of all rows, using ``weight`` as the sample weight.

    The string features in ``categorical_names`` are target-encoded using ``signal``, which defaults to the target.
    Training is deterministic.
    """
    numeric = [name for name in features if name not in categorical_names]
    categorical = {name: F.col(name) for name in categorical_names}
    signal = (target if signal is None else signal).cast("double")
    df = df.select(
        *(value.alias(name) for name, value in features.items()),
        target.cast("double").alias("label"),
        F.lit(weight).alias("weight"),
        zero_if_null(null_if_not_finite(signal * weight)).alias("signal"),
    )
    weight, signal = F.col("weight"), F.col("signal")
    category_sums = materialize(
        unpivot_categories(df, categorical, [signal, weight])
        .groupBy("feature", "category")
        .agg(F.sum(signal).alias("signal"), F.sum(weight).alias("weight"))
    )
    feature_sums = category_sums.groupBy("feature").agg(
        F.sum(signal).alias("signal"), F.sum(weight).alias("weight")
    )
    total_weight, mean_signal = feature_sums.agg(
        F.max(weight), F.max_by(F.try_divide(signal, weight), weight)
    ).first()
    if mean_signal is None:
        raise ValueError("There are no rows to learn from.")
    signal_stats = F.struct((signal - mean_signal * weight).alias("excess"), weight)
    effects = category_sums.select("feature", "category", signal_stats.alias("seen"))

    # Use leave-one-out encoding. Otherwise a rare category would leak the row's target.
    train_df = look_up_categories(df, categorical, effects, "seen").select(
        "label",
        weight,
        *numeric,
        *(
            _effect(name, signal_stats, total_weight).alias(name)
            for name in categorical
        ),
    )
    estimator = (
        LogisticRegression(family="binomial")
        if logistic
        else LinearRegression(solver="normal")
    )
    with cached(train_df):
        count, *means = train_df.agg(
            F.count("*"), *(F.sum(weight * F.col(x)) / F.sum(weight) for x in numeric)
        ).first()
        vectors = train_df.withColumn(
            "features", array_to_vector(F.array(*numeric, *categorical))
        )
        model = estimator.setRegParam(1e-4).setWeightCol("weight").fit(vectors)
    weights = dict(zip((*numeric, *categorical), model.coefficients.toArray().tolist()))
    return LinearModel(
        model.intercept, weights, dict(zip(numeric, means)), logistic, count, effects
    )


def _effect(
    feature: str, held_out: Column | None = None, total_weight: float = 0.0
) -> Column:
    category_stats = F.col(f"{feature}_seen")
    residual_sum = category_stats["excess"]
    weight = category_stats["weight"]
    if held_out is not None:
        # Also exclude the row from the global mean, so a category shared by all rows keeps an effect of zero.
        mean_correction = F.when(
            weight < total_weight * (1 - 1e-9), 1 - weight / total_weight
        )
        residual_sum = residual_sum - held_out["excess"] * mean_correction
        weight = weight - held_out["weight"]
    return zero_if_null(residual_sum / (weight + _PRIOR_ROWS))
