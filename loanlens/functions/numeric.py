"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, exp, log, try_divide, when

_LOGIT_CLIP = 1e-6
_BYTES_PER_MEGABYTE = 1024 * 1024


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and NaN (which Spark orders above all numbers), null for null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(col_name), col(col_name))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the denominator is zero."""
    return try_divide(numerator, denominator)


def percent(numerator_col: str, denominator_col: str) -> Column:
    """Compute a percentage, rounded half to even at four decimal places."""
    return bround(safe_ratio(col(numerator_col) * 100.0, denominator_col), 4)


def bytes_to_megabytes(size_in_bytes: Column) -> Column:
    """Convert bytes to MiB, rounded half to even at two decimal places."""
    return bround(size_in_bytes / _BYTES_PER_MEGABYTE, 2)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clipped_logit(probability: Column) -> Column:
    """Compute log odds, clipping the probability so that 0 and 1 give finite results."""
    clipped = clip(probability, _LOGIT_CLIP, 1 - _LOGIT_CLIP)
    return log(clipped / (1 - clipped))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
