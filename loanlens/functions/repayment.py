"""Row-level repayment indicators for monthly status and payment records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, when

from loanlens.functions.aggregates import coalesce_zero

# Minimum arrears levels for a month to count as delinquent or severely delinquent.
DELINQUENT_LEVEL = 1
SEVERE_LEVEL = 3


def delinquency_level(status_col: str = "status") -> Column:
    """Map a monthly status to an arrears level. Codes such as C (closed) and X (unknown) are 0."""
    # Each failed cast throws a JVM exception, so skip strings that sort after the digits.
    may_be_numeric = col(status_col) < ":"
    return coalesce_zero(when(may_be_numeric, col(status_col).try_cast("int")))


def payment_shortfall(
    scheduled_col: str = "amt_instalment", paid_col: str = "amt_payment"
) -> Column:
    """Return the unpaid part of the scheduled amount, or 0 for an overpayment."""
    return greatest(coalesce_zero(scheduled_col) - coalesce_zero(paid_col), lit(0.0))


def days_late(
    due_col: str = "days_instalment", paid_col: str = "days_entry_payment"
) -> Column:
    """Return the days from due date to payment: negative if early, null if unpaid."""
    return col(paid_col) - col(due_col)


def is_late(
    due_col: str = "days_instalment", paid_col: str = "days_entry_payment"
) -> Column:
    """Check whether a payment was made after its due date; false for an unpaid instalment."""
    return (col(paid_col) > col(due_col)).eqNullSafe(True)


def is_underpaid(
    scheduled_col: str = "amt_instalment", paid_col: str = "amt_payment"
) -> Column:
    """Check whether a payment was below the scheduled amount; false if there was no payment."""
    return (col(paid_col) < col(scheduled_col)).eqNullSafe(True)
