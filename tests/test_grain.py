"""Tests for duplicate key and row detection, and its shuffles, on edge cases and hot keys."""

import math
import re

import pytest

from loanlens.operators.lookups import HOT_KEY_ROWS, split_hot_keys

PAYMENTS_SCHEMA = (
    "loan bigint, version double, number bigint, amount double, note string"
)
KEY_COLUMNS = ("loan", "version", "number")


def make_skewed_loan_df(spark, hot_key):
    """Build a DataFrame in which half the rows share ``hot_key`` and the rest have unique loans.

    The hot key has 15 distinct rows across 5 months.
    """
    exprs = [
        f"if(id % 2 = 0, {hot_key}, id) AS loan",
        "id % 5 AS month",
        "id % 3 AS amount",
    ]
    return spark.range(4 * HOT_KEY_ROWS).selectExpr(*exprs)


@pytest.mark.parametrize("loan", ["0", "NULL"])
def test_split_hot_keys_isolates_skewed_key(spark, loan):
    regular_df, hot_df = split_hot_keys(make_skewed_loan_df(spark, loan), "loan")
    assert (
        regular_df.count()
        == hot_df.count()
        == hot_df.where(f"loan <=> {loan}").count()
        > 0
    )
