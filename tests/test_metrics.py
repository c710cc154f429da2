"""Tests for score metrics on hand-computed cases, and for their approximation error bounds."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr
from pytest import approx

from loanlens.operators import metrics, sketches
from loanlens.operators.lookups import create_local_df
from loanlens.queries import evaluation, evaluation_sql, policies
from tests import brute_force
from tests.helpers import SCORED_SCHEMA, collect_by_key, run_sql, scored


def test_perfect_ranking(spark):
    actual = metrics.score_metrics(
        scored(spark, [0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9])
    ).first()
    assert (actual.roc_auc, actual.pr_auc, actual.ks, actual.ks_threshold) == (
        1,
        1,
        1,
        0.8,
    )


def test_average_precision_is_not_interpolated(spark):
    actual = metrics.score_metrics(
        scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ).first()
    assert (actual.roc_auc, actual.pr_auc) == approx((0.75, 5 / 6))
    assert (actual.ks, actual.ks_threshold) == (0.5, 0.8)


def test_constant_scores_have_no_discriminatory_power(spark):
    actual = metrics.score_metrics(scored(spark, [0, 1, 0], [0.3] * 3)).first()
    assert (actual.roc_auc, actual.ks, actual.ks_threshold) == (0.5, 0, math.inf)


def test_log_loss_is_finite_for_confident_wrong_predictions(spark):
    actual = metrics.probability_losses(scored(spark, [1, 0], [0.0, 1.0])).first()
    assert (actual.brier_score, actual.log_loss) == approx((1, 52 * math.log(2)))


LABEL_SCORE_PAIRS = st.tuples(
    st.integers(0, 1), st.sampled_from([0.0, 0.15, 0.5, 1.0]) | st.floats(0, 1)
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(LABEL_SCORE_PAIRS, min_size=1, max_size=20), min_size=15, max_size=25
    )
)
def test_grouped_metrics_match_brute_force(spark, groups):
    rows = [
        (i, y, p, g) for g, group in enumerate(groups) for i, (y, p) in enumerate(group)
    ]
    actual = collect_by_key(
        metrics.score_metrics(
            create_local_df(spark, rows, f"{SCORED_SCHEMA}, g int"), ["g"]
        ),
        "g",
    )
    for g, group in enumerate(groups):
        labels, scores = map(np.array, zip(*group))
        assert actual[g].log_loss == approx(brute_force.log_loss(labels, scores))
        if len(set(labels)) == 1:
            assert actual[g].roc_auc is actual[g].ks is actual[g].ks_threshold is None
        else:
            bad_scores, good_scores = scores[labels == 1], scores[labels == 0]
            tpr_minus_fpr = [
                (bad_scores >= cutoff).mean() - (good_scores >= cutoff).mean()
                for cutoff in scores
            ]
            assert actual[g].roc_auc == approx(brute_force.auc(labels, scores))
            assert actual[g].ks == approx(max(tpr_minus_fpr))


def test_remainder_rows_are_distributed_across_deciles(spark):
    df = spark.range(61_503).selectExpr(
        "id AS sk_id_curr",
        "bigint(id >= 60000) AS target",
        "id / 61503 AS predicted_probability",
    )
    deciles = metrics.risk_deciles(df).orderBy("risk_decile").collect()
    assert [d.applicant_count - 6_150 for d in deciles] == [
        1,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
        1,
    ]
    assert [d.bad_count for d in deciles] == [1_503] + [0] * 9


def test_confusion_metrics(spark):
    cells = [(0, 0.1, 56_356), (0, 0.5, 182), (1, 0.499, 4_716), (1, 0.9, 249)]
    df = create_local_df(
        spark, cells, "target int, predicted_probability double, n int"
    )
    actual = metrics.confusion_metrics(
        df.select("*", expr("explode(sequence(1, n))"))
    ).first()
    assert actual[:4] == (56_356, 182, 4_716, 249)
    assert actual[4:] == approx((0.577726, 0.050151, 0.092291, 0.523466), abs=1e-6)


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_ranking_metrics_are_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_by_key(
        evaluation.approx_ranking_metrics(spark, data_dir), "model_name", "cohort"
    )
    exact_rows = run_sql(evaluation_sql.SCORE_METRICS, data_dir).to_pylist()
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        actual = estimates[expected["model_name"], expected["cohort"]]
        assert (actual.row_count, actual.bad_count) == (
            expected["row_count"],
            expected["bad_count"],
        )
        assert actual[-2:] == approx((expected["roc_auc"], expected["ks"]), abs=0.0014)


def test_approx_ranking_metrics_handle_clustered_scores_and_class_imbalance(spark):
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id AS sk_id_curr",
        "bigint(rand(1) < id / 2e7) AS target",
        "0.3 + 1e-12 * if(id % 3 = 0, 1e5, id) AS predicted_probability",
    )
    expected = metrics.score_metrics(df).first()
    actual = sketches.approx_ranking_metrics(df).first()
    assert actual[-2:] == approx((expected.roc_auc, expected.ks), abs=0.0014)


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_cutoffs_match_target_rejection_share(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    score_sets = run_sql(evaluation_sql.VALID_SCORES, data_dir).to_pandas()
    score_sets = score_sets.groupby(["model_name", "cohort"]).p
    cutoffs = policies.approx_capacity_cutoffs(spark, data_dir).collect()
    assert len(cutoffs) == 7 * score_sets.ngroups
    for row in cutoffs:
        scores = score_sets.get_group(row[:2]).to_numpy()
        share = row.target_rejection_share
        assert row.cutoff in scores and row.applicant_count == len(scores)
        assert (scores > row.cutoff).sum() <= (share + 0.001) * len(scores) + 1
        assert row.rejection_count == (scores >= row.cutoff).sum()
        assert row.rejection_count >= (share - 0.001) * len(scores) - 1
