"""Expressions over embedding columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSION = 64
DISTANCE_DECIMALS = 6


def vector_validation_error(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Return the first validation error code, or null if the vector is valid for search."""
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # array_contains returns null, not false, if the array has a null element and no NaN.
    has_nan_or_null = F.coalesce(
        F.array_contains(vector, F.expr("float('NaN')")), F.lit(True)
    )
    return (
        F.when(F.isnull(vector), "no_vector")
        .when(F.size(vector) != dimension, "wrong_size")
        .when(
            has_nan_or_null
            | (min_value == float("-inf"))
            | (max_value == float("inf")),
            "not_finite",
        )
        .when((min_value == 0) & (max_value == 0), "zero_vector")
    )


def is_valid_vector(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Return whether the vector consists of exactly ``dimension`` finite values, not all zero."""
    return F.isnull(vector_validation_error(vector, dimension))


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def vector_sum(
    column: str, dimension: int = DIMENSION, divisor: str | None = None
) -> Column:
    """Sum vectors element-wise across rows, first dividing by the ``divisor`` column if given.

    One scalar sum per dimension keeps the aggregation buffer fixed in size and allows partial
    aggregation before the shuffle.
    """
    scaling = f" / `{divisor}`" if divisor else ""
    sums = ", ".join(f"sum(`{column}`[{index}]{scaling})" for index in range(dimension))
    return F.expr(f"array({sums})")
