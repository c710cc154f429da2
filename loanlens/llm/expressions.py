"""Column expression helpers for text processing with Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    greatest,
    length,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how it is referenced.

    Spark does not eliminate common subexpressions inside higher-order functions, so it would
    otherwise recompute a value referenced by a lambda for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def trim_array(items: Column, first: int = 0, last: int = 0) -> Column:
    """Drop ``first`` leading and ``last`` trailing elements from an array."""
    return F.slice(items, first + 1, greatest(size(items) - first - last, lit(0)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Uses a Hillis-Steele scan: each pass combines an element with an earlier one, doubling the
    offset. This is O(n log n), whereas appending to an array one element at a time is O(n^2).
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        shifted = F.slice(concat(array_repeat(lit(0), offset), acc), 1, size(acc))
        return zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(items: Column) -> Column:
        max_level = length(F.bin(size(items))) - 1
        return aggregate(sequence(lit(0), max_level), items, scan_step)

    return let(values, scan)
