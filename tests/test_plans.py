"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from loanlens.operators import matrix
from loanlens.queries import (
    calibration,
    evaluation,
    exploration,
    marts,
    policies,
    quality,
)
from loanlens.sources.tables import TableFolder
from loanlens.streaming.installments import aggregate_installment_features


@pytest.fixture(autouse=True)
def as_if_all_tables_were_large(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record checkpointed DataFrames, whose lineage does not appear in the final plan."""
    df_class, recorded_dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: recorded_dfs.append(df) or checkpoint(df)
    )
    return recorded_dfs


@pytest.mark.parametrize(
    "job",
    [
        marts.arrears_timeline_features,
        policies.fairness_review,
        marts.bureau_features,
        marts.installment_features,
        evaluation.risk_ranking,
        evaluation.score_curves,
        evaluation.shared_cohort_check,
        policies.policy_sensitivity,
        policies.risk_band_profile,
        quality.orphan_history_keys,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(
    spark, tiny_dir, plan_of, checkpointed, job
):
    plan = "".join(map(plan_of, [job(spark, tiny_dir), *checkpointed]))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Pandas|Arrow", plan
    )


def test_feature_matrix_joins_reuse_mart_partitioning(spark, tiny_dir, plan_of):
    tables = TableFolder(spark, tiny_dir)
    history_marts = matrix.build_history_marts(tables).values()
    mart_exchanges = sum(plan_of(mart).count("Exchange") for mart in history_marts)
    assert (
        plan_of(matrix.feature_matrix(tables)).count("Exchange") == mart_exchanges + 1
    )


@pytest.mark.parametrize(
    "job", [marts.installment_features, marts.previous_application_features]
)
def test_history_is_scanned_once_and_partially_aggregated_before_shuffle(
    spark, tiny_dir, plan_of, job
):
    plan = plan_of(job(spark, tiny_dir))
    assert plan.count("FileScan") == 1 and not re.search("Expand|collect_", plan)
    first_shuffle, shuffle_input, *_ = plan[plan.rindex("Exchange") :].splitlines()
    assert first_shuffle.count("#") == 3 and "partial_" in shuffle_input


def test_policy_run_ranks_holdout_once(spark, tiny_dir, plan_of, checkpointed):
    holdout_df = calibration.calibration_policy_run(spark, tiny_dir)
    risk_sort_pattern = (
        r"rangepartitioning\(.*predicted_probability#\d+ DESC NULLS LAST, sk_id_curr"
    )
    assert (
        sum(bool(re.search(risk_sort_pattern, plan_of(df))) for df in checkpointed) == 1
    )
    assert (
        holdout_df.where("selected_probability BETWEEN 0 AND 1").count()
        == holdout_df.count()
        > 0
    )


def test_installment_stream_has_no_python_udf(spark, tiny_dir, plan_of):
    state_df = aggregate_installment_features(
        TableFolder(spark, tiny_dir)["installments_payments"]
    )
    assert not re.search("Python|Pandas|Arrow", plan_of(state_df))


def test_key_checks_avoid_joins_and_read_only_key_columns(spark, tiny_dir, plan_of):
    plan = plan_of(quality.key_integrity_checks(spark, tiny_dir))
    assert "Join" not in plan
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        f"sk_id_{suffix}:bigint" for suffix in ("curr", "bureau", "prev")
    }


def test_applicant_lookup_pushes_down_id_filter(spark, tiny_dir, plan_of):
    plan = plan_of(exploration.applicant_lookup(spark, tiny_dir, 100007))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "sk_id_curr" in line
    ]
    assert scans and all("EqualTo(sk_id_curr,100007)" in scan for scan in scans)


def test_report_does_not_scan_unused_marts(spark, tiny_dir, plan_of):
    plan = plan_of(policies.risk_band_profile(spark, tiny_dir))
    assert not re.search("pos_cash_balance|previous_application|bureau_balance", plan)
