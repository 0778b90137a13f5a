"""Validation expressions for numeric columns.

Spark sorts NaN above infinity and ``greatest`` skips nulls, so a cost must be validated before
it is clamped at zero. Otherwise a missing cost becomes a zero-cost edge.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def is_missing(value: ColumnOrName) -> Column:
    """Return true if the value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def is_present(*values: ColumnOrName) -> Column:
    """Return true if all values are non-null."""
    return all_of(as_column(value).isNotNull() for value in values)


def is_finite(*values: ColumnOrName) -> Column:
    """Return true if no value is null, NaN or infinite. Never null; supports Parquet pushdown."""
    return all_of(
        value.isNotNull() & (value > -math.inf) & (value < math.inf)
        for value in map(as_column, values)
    )


def is_positive(value: ColumnOrName) -> Column:
    """Return true for finite values greater than zero. Never null."""
    return is_finite(value) & (as_column(value) > 0)


def is_non_negative(value: ColumnOrName) -> Column:
    """Return true for finite values greater than or equal to zero. Never null."""
    return is_finite(value) & (as_column(value) >= 0)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def floored(value: ColumnOrName) -> Column:
    """Clamp a finite value to a minimum of zero."""
    return F.greatest(F.lit(0.0), value)
