"""Model feature definitions shared by training and serving."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.calendar import to_model_weekday
from tarmac.functions.values import is_finite, is_not_null, route

# The nine features, in feature vector order.
NUMERIC_FEATURES = (
    "dep_delay",
    "distance",
    "day_of_month",
    "day_of_week",
    "day_of_year",
)
CATEGORICAL_FEATURES = ("carrier", "origin", "dest", "route")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# The flight columns required for training.
TRAINING_COLUMNS = ("arr_delay", *NUMERIC_FEATURES, "carrier", "origin", "dest")

# Maps each feature name to the column expression that computes it for a given input schema.
Features = dict[str, Column]


def flight_features() -> Features:
    """Return feature expressions for flight or history records, using the stored values as is."""
    return {name: F.col(name) for name in FEATURES} | {"route": route()}


def request_features() -> Features:
    """Return feature expressions for requests or stored responses, converting to the model's weekday numbering."""
    return flight_features() | {"day_of_week": to_model_weekday()}


def categorical_features() -> Features:
    """Return the four categorical feature expressions, which are the same for flights, forms and requests."""
    features = flight_features()
    return {name: features[name] for name in CATEGORICAL_FEATURES}


def is_complete() -> Column:
    """Return whether a flight has the arrival delay and all nine features required for training."""
    return F.coalesce(
        is_finite("arr_delay", *NUMERIC_FEATURES)
        & is_not_null("carrier", "origin", "dest"),
        F.lit(False),
    )
