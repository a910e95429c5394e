"""Array expressions that Spark lacks, composed from built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Spark otherwise re-evaluates an expression inside a lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes. ``combine`` must be associative."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda bound: F.aggregate(_powers_of_two(F.size(bound)), bound, scan_step),
    )


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search.

    Both arguments are evaluated at every step, so bind expensive ones with ``let``.
    """

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.reverse(_powers_of_two(F.size(sorted_values))), F.lit(0), advance
    )


def _powers_of_two(limit: Column) -> Column:
    """Return an array of the powers of two from 1 up to ``limit``."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.transform(
        exponents, lambda bit: F.call_function("shiftleft", F.lit(1), bit)
    )
