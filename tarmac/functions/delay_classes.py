"""Arrival delay classes and their labels."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.values import (
    ColumnOrName,
    as_column,
    bin_index,
    null_if_not_finite,
)


@dataclass(frozen=True)
class DelayClasses:
    """Ascending splits in minutes with one label per class. Each split is an inclusive lower bound."""

    splits: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if (
            list(self.splits) != sorted(set(self.splits))
            or len(self.labels) != len(self.splits) + 1
        ):
            raise ValueError(
                "Delay classes need ascending splits and one more label than splits."
            )

    def __len__(self) -> int:
        return len(self.labels)

    def classify(self, delay: ColumnOrName = "arr_delay") -> Column:
        """Return the zero-based class index of a delay, or null if the delay is null or NaN."""
        return bin_index(delay, self.splits)

    def label(self, delay_class: ColumnOrName) -> Column:
        """Return the label for a class index, or null if the index is out of range."""
        return F.get(F.lit(list(self.labels)), as_column(delay_class).cast("int"))


# Splits and labels shown on the live prediction page.
FOUR_CLASSES = DelayClasses(
    splits=(-15.0, 0.0, 30.0),
    labels=(
        "Early (15+ Minutes Early)",
        "Slightly Early (0-15 Minute Early)",
        "Slightly Late (0-30 Minute Delay)",
        "Very Late (30+ Minutes Late)",
    ),
)

# Splits and labels shown on the batch results page.
THREE_CLASSES = DelayClasses(
    splits=(15.0, 60.0),
    labels=(
        "On Time (0-15 Minute Delay)",
        "Slightly Late (15-60 Minute Delay)",
        "Very Late (60+ Minute Delay)",
    ),
)

VERY_LATE_CLASS = len(FOUR_CLASSES) - 1


def is_very_late(delay: ColumnOrName = "arr_delay") -> Column:
    """Check whether a delay is in the highest of the four classes. Returns null for a null or non-finite delay."""
    return null_if_not_finite(delay) >= FOUR_CLASSES.splits[-1]
