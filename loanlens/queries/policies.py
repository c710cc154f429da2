"""Back-tests of approval policies on the stored score sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loanlens.columns import APPLICANT_ID, MODEL, SCORE_SET_KEYS
from loanlens.operators import (
    bands,
    comparison,
    fairness,
    marts,
    matrix,
    policy,
    sketches,
)
from loanlens.operators.policy import TARGET_SHARE, Economics
from loanlens.operators.scores import filter_cohort, filter_valid_scores
from loanlens.queries.inputs import load_all_scores, load_labelled_scores
from loanlens.session import new_scratch_folder
from loanlens.sources.exports import write_csv, write_report
from loanlens.sources.tables import TableFolder, read_table


def threshold_policy(
    spark: SparkSession, data_dir: str, economics: Economics = Economics()
) -> DataFrame:
    """Back-test approvals, bad capture and value at fixed thresholds and write a CSV report."""
    report = policy.threshold_policy(
        load_labelled_scores(spark, data_dir), SCORE_SET_KEYS, economics=economics
    )
    return write_report(
        report, new_scratch_folder(spark, "thresholds"), [*SCORE_SET_KEYS, "threshold"]
    )


def capacity_policy(
    spark: SparkSession, data_dir: str, economics: Economics = Economics()
) -> DataFrame:
    """Back-test bad capture and value at each target rejection share and write a CSV report."""
    report = policy.capacity_policy(
        load_labelled_scores(spark, data_dir), SCORE_SET_KEYS, economics=economics
    )
    return write_report(
        report, new_scratch_folder(spark, "capacities"), [*SCORE_SET_KEYS, TARGET_SHARE]
    )


def best_capacity(
    spark: SparkSession, data_dir: str, economics: Economics = Economics()
) -> DataFrame:
    """Return the rejection share with the highest value per applicant for each score set."""
    capacity_df = policy.capacity_policy(
        load_labelled_scores(spark, data_dir), SCORE_SET_KEYS, economics=economics
    )
    best_df = policy.best_capacity(capacity_df, SCORE_SET_KEYS, economics)
    metric_cols = (
        "approved_bad_rate",
        "bad_capture_rate",
        "normalized_value_per_applicant",
    )
    count_cols = ("applicant_count", "rejection_count")
    return best_df.select(
        *SCORE_SET_KEYS, TARGET_SHARE, "threshold", *count_cols, *metric_cols
    )


def approx_capacity_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the score cut-off for each target rejection share without sorting."""
    return sketches.approx_capacity_cutoffs(
        filter_valid_scores(load_all_scores(spark, data_dir)), SCORE_SET_KEYS
    )


def policy_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's holdout value at 0 to 50% rejection per margin and loss scenario."""
    return policy.policy_sensitivity(
        filter_cohort(load_labelled_scores(spark, data_dir), "holdout"), [MODEL]
    )


def three_band_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and risk of the reject, review and approve bands and write a CSV report."""
    report = bands.three_band_policy(
        load_labelled_scores(spark, data_dir), SCORE_SET_KEYS
    )
    return write_report(
        report, new_scratch_folder(spark, "bands"), [*SCORE_SET_KEYS, "risk_band"]
    )


def risk_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the income, credit and repayment history of the applicants in each risk band."""
    features = matrix.build_labelled_matrix(TableFolder(spark, data_dir))
    features = features.select(APPLICANT_ID, *matrix.HEADLINE_FEATURES)
    return bands.band_profile(
        load_labelled_scores(spark, data_dir), features, SCORE_SET_KEYS
    )


def applicant_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored applicant's threshold and capacity decisions and write them to CSV."""
    decisions = policy.applicant_decisions(
        filter_valid_scores(load_all_scores(spark, data_dir)), SCORE_SET_KEYS
    )
    write_csv(decisions, new_scratch_folder(spark, "decisions"))
    return decisions


def arrears_rule_policy(
    spark: SparkSession,
    data_dir: str,
    reject_if: str = "bureau_severe_delinquent_month_count > 0",
) -> DataFrame:
    """Back-test a reject rule on bureau features; by default, any month of severe arrears."""
    tables = TableFolder(spark, data_dir)
    bureau_features = marts.bureau_features(tables["bureau"], tables["bureau_balance"])
    scores = load_labelled_scores(spark, data_dir).join(
        bureau_features, APPLICANT_ID, "left"
    )
    return policy.rule_policy(scores, expr(reject_if), SCORE_SET_KEYS)


def policy_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each challenger's swap sets against the first model by name, at equal capacity."""
    holdout = filter_cohort(load_labelled_scores(spark, data_dir), "holdout")
    return comparison.compute_swap_sets(
        holdout, baseline=holdout.agg(F.min(MODEL)).first()[0]
    )


def fairness_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval rates, error rates, calibration and AUC by gender and by age group."""
    applications = read_table(spark, data_dir, "application_train")
    return fairness.compute_fairness_metrics(
        load_labelled_scores(spark, data_dir), applications, SCORE_SET_KEYS
    )
