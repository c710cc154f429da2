"""Aggregate expressions with the null handling required by credit features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from loanlens.functions.numeric import safe_ratio


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce_zero(F.sum(value))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of all rows that meet a condition, treating a null condition as false."""
    return safe_ratio(count_if(condition), count("*"))


def alias_with_prefix(prefix: str = "", **expressions: Column) -> list[Column]:
    """Alias each expression as ``prefix`` plus its keyword, preserving argument order."""
    return [expression.alias(prefix + name) for name, expression in expressions.items()]
