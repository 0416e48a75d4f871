"""Regression models for the arrival delay in minutes and the probability of a very late arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import MICROS_PER_HOUR, time_diff, to_utc_midnight
from tarmac.functions.delay_classes import is_very_late
from tarmac.ml.features import CATEGORICAL_FEATURES, Features, flight_features
from tarmac.ml.linear import LinearModel, fit_linear
from tarmac.operators.joins import join_lookup
from tarmac.workspace import materialize

# Two regressors are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12
# Magnitudes at which a value is likely a recording error, in minutes, miles and days.
_ADDED_DELAY_OUTLIER_MINUTES = 360
_FEATURE_OUTLIER_THRESHOLDS = {
    "dep_delay": 2880,
    "distance": 25_000,
    "day_of_month": 300,
    "day_of_week": 70,
    "day_of_year": 3660,
}


def fit_delay_regression(flights: DataFrame) -> LinearModel:
    """Regress arrival delay on the nine features over all complete flights, using robust weighted least squares.

    Categories are target-encoded by the delay added or recovered after departure, which is the part
    of the arrival delay that the departure delay does not already explain.

    A single recording error could distort an unweighted fit, and a Huber loss does not protect against feature
    outliers. A flight's weight therefore decays smoothly as its values get more extreme, as in the Geman-McClure loss.
    """
    added_delay = F.col("arr_delay") - F.col("dep_delay")
    scaled_values = [
        added_delay / _ADDED_DELAY_OUTLIER_MINUTES,
        *(
            F.col(name) / threshold
            for name, threshold in _FEATURE_OUTLIER_THRESHOLDS.items()
        ),
    ]
    weight = F.pow(1 + sum(value * value for value in scaled_values), -2)
    return fit_linear(
        flights,
        flight_features(),
        CATEGORICAL_FEATURES,
        F.col("arr_delay"),
        signal=added_delay,
        weight=weight,
    )


def schedule_features() -> Features:
    """Return the features available as soon as a flight is scheduled."""
    hours_since_midnight = time_diff(
        to_utc_midnight("flight_date"), "crs_dep_time", MICROS_PER_HOUR
    )
    return {
        "log_distance": F.signum("distance") * F.log1p(F.abs("distance")),
        "departure_hour": F.floor(hours_since_midnight).cast("string"),
        "weekday": F.col("day_of_week").cast("string"),
        "carrier": F.col("carrier"),
        "origin": F.col("origin"),
        "dest": F.col("dest"),
    }


def fit_very_late_risk(flights: DataFrame) -> LinearModel:
    """Fit a logistic regression on ``schedule_features`` for the probability of a very late arrival."""
    features = schedule_features()
    categorical_names = [name for name in features if name != "log_distance"]
    return fit_linear(
        flights, features, categorical_names, is_very_late(), logistic=True
    )


def fit_least_squares_by_group(
    df: DataFrame, group_key: str, y: str, x: str, z: str
) -> DataFrame:
    """Fit an ordinary least squares regression of ``y`` on ``x`` and ``z`` for each group.

    Returns ``row_count``, ``intercept``, ``<x>_slope``, ``<z>_slope`` and ``rmse``; the last four are null
    if there is no unique solution. Slopes are computed from each group's covariances. Residuals need a
    second pass, since deriving them from the covariances loses all precision for a near-perfect fit.
    """
    var_x = F.var_pop(x)
    var_z = F.var_pop(z)
    cov_xz = F.covar_pop(x, z)
    cov_xy = F.covar_pop(x, y)
    cov_zy = F.covar_pop(z, y)
    determinant = var_x * var_z - cov_xz * cov_xz
    has_unique_solution = (
        (F.min(x) < F.max(x))
        & (F.min(z) < F.max(z))
        & (determinant > _COLLINEARITY_TOLERANCE * var_x * var_z)
    )
    x_slope = F.when(
        has_unique_solution, F.try_divide(cov_xy * var_z - cov_zy * cov_xz, determinant)
    )
    z_slope = F.when(
        has_unique_solution, F.try_divide(cov_zy * var_x - cov_xy * cov_xz, determinant)
    )
    coefficients = materialize(
        df.groupBy(group_key).agg(
            F.count("*").alias("row_count"),
            (F.avg(y) - x_slope * F.avg(x) - z_slope * F.avg(z)).alias("intercept"),
            x_slope.alias(f"{x}_slope"),
            z_slope.alias(f"{z}_slope"),
        )
    )
    residual = (
        F.col(y)
        - F.col("intercept")
        - F.col(f"{x}_slope") * F.col(x)
        - F.col(f"{z}_slope") * F.col(z)
    )
    rmse_by_group = (
        join_lookup(df, coefficients, [group_key])
        .groupBy(group_key)
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
    )
    return coefficients.join(rmse_by_group, group_key)
