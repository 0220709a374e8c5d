"""Array column expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark otherwise re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indexes(length: Column) -> Column:
    """Return an array of integers from 0 (inclusive) to ``length`` (exclusive)."""
    return F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine`` in O(log n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            indexes(F.ceil(F.log2(F.size(arr))).cast("int")), arr, scan_step
        ),
    )
