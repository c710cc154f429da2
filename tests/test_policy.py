"""Tests for policy backtesting on hand-computed cases."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when
from pytest import approx

from loanlens.operators import policy
from loanlens.operators.policy import TARGET_SHARE, Economics
from tests.helpers import collect_by_key, scored


@pytest.fixture
def ramp(spark):
    return scored(spark, [0] * 90 + [1] * 10, np.linspace(0.01, 0.99, 100))


def test_higher_threshold_raises_approval_rate_and_lowers_bad_capture_rate(spark):
    scores_df = scored(spark, [0, 0, 0, 1, 1, 1], [0.01, 0.05, 0.10, 0.20, 0.40, 0.80])
    actual = collect_by_key(
        policy.threshold_policy(scores_df, thresholds=[0.5, 0.1, 0.5]), "threshold"
    )
    assert set(actual) == {0.1, 0.2, 0.5}
    assert (actual[0.1].approval_rate, actual[0.1].bad_capture_rate) == approx(
        (2 / 6, 1)
    )
    assert (actual[0.5].approval_rate, actual[0.5].bad_capture_rate) == approx(
        (5 / 6, 1 / 3)
    )
    assert actual[0.5].normalized_value_per_applicant == approx(
        (3 * 0.08 - 2 * 0.5) / 6
    )


def test_capacity_policy_edge_cases(ramp):
    actual = collect_by_key(
        policy.capacity_policy(ramp, shares=[1, 0.1, 0.07, 0]), TARGET_SHARE
    )
    assert [actual[share].rejection_count for share in (0, 0.07, 0.1, 1)] == [
        0,
        8,
        10,
        100,
    ]
    assert actual[0].threshold == math.inf and actual[0].rejected_bad_rate is None
    assert actual[0.1].bad_capture_rate == 1 and actual[0.1].good_rejection_count == 0
    assert (
        actual[1].approved_bad_rate is actual[1].normalized_value_per_approved is None
    )


def test_best_capacity_breaks_ties_by_smaller_share(spark):
    scores_df = scored(spark, [0] * 4 + [0, 0, 0, 1], np.linspace(0.1, 0.9, 8))
    economics = Economics(margin=0.1, loss_given_default=0.3)
    policy_df = policy.capacity_policy(
        scores_df, shares=[0.5, 0.0], economics=economics
    )
    assert [
        row[TARGET_SHARE]
        for row in policy.best_capacity(policy_df, economics=economics).collect()
    ] == [0]


def test_rule_policy_approves_when_rule_is_null(ramp):
    actual = policy.rule_policy(ramp, when(col("sk_id_curr") >= 95, True)).first()
    assert (actual.rejection_count, actual.approved_bad_count) == (5, 5)
