"""Column predicates and scalar helpers. Nulls propagate unless a function handles them explicitly."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def is_not_null(*values: ColumnOrName) -> Column:
    """Check that all values are non-null. Unlike ``dropna``, this does not treat NaN as missing."""
    return all_of(as_column(value).isNotNull() for value in values)


def is_non_empty(*texts: ColumnOrName) -> Column:
    """Check that all strings are non-empty."""
    return all_of(as_column(text) != "" for text in texts)


def is_finite(*numbers: ColumnOrName) -> Column:
    """Check that all numbers are finite. NaN fails the check because Spark orders it above infinity."""
    return all_of(
        (number > -math.inf) & (number < math.inf) for number in map(as_column, numbers)
    )


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(is_non_empty(text), as_column(text))


def null_if_not_finite(number: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(is_finite(number), as_column(number))


def zero_if_null(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def floor_div(number: ColumnOrName, divisor: int) -> Column:
    """Compute integer floor division, exact over the full 64-bit range."""
    return F.call_function(
        "div", as_column(number) - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def bin_index(number: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the bin index: the count of ascending ``edges`` at or below the number, or null for NaN."""
    number = as_column(number)
    bin_expr = F.when(number.isNull() | F.isnan(number), None)
    for index, edge in enumerate(edges):
        bin_expr = bin_expr.when(number < edge, index)
    return bin_expr.otherwise(len(edges))


def nulls_last_sort_keys(*names: str) -> list[Column]:
    """Build ascending, nulls-last sort keys for operators that do not accept a sort order."""
    return [key for name in names for key in (F.col(name).isNull(), F.col(name))]


def unpivot_values(columns: Mapping[str, Column]) -> Column:
    """Return a generator expression that unpivots columns into (name, value) rows, casting values to string."""
    names = F.lit(list(columns))
    string_values = F.array(*(value.cast("string") for value in columns.values()))
    return F.inline(F.arrays_zip(names, string_values))


def route(origin: ColumnOrName = "origin", dest: ColumnOrName = "dest") -> Column:
    """Concatenate the origin and destination airport codes with a hyphen."""
    return F.concat(origin, F.lit("-"), dest)
