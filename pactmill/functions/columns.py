"""General helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Predicate pushdown inlines an aliased expression at every reference in a downstream filter,
    but never inlines generator output. Use this at the top level of a projection.
    """
    return F.explode(F.array(expression))


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, F.lit(True))


def is_finite(number: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return ~F.isnan(number) & (F.abs(number) != float("inf"))


def size_or_zero(array: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(array), F.lit(0))


def sum_or_zero(number: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(number), F.lit(0))
