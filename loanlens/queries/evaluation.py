"""Queries that evaluate and compare stored model scores.

A score set is the scores of one model on one cohort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.columns import SCORE_SET_KEYS
from loanlens.operators import comparison, metrics, scores, significance, sketches
from loanlens.queries.inputs import load_all_scores, load_labelled_scores
from loanlens.session import run_in_parallel

COMPARED_MODELS = ("model_a", "model_b", "model_c", "model_d", "model_e")


def risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's unique risk rank, percentile and decile within their score set."""
    return scores.risk_ranking(
        scores.filter_valid_scores(load_all_scores(spark, data_dir)), SCORE_SET_KEYS
    )


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision, KS, Brier score and log loss per score set."""
    return metrics.score_metrics(load_labelled_scores(spark, data_dir), SCORE_SET_KEYS)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and KS per score set in a single scan, for frequent monitoring."""
    return sketches.approx_ranking_metrics(
        load_labelled_scores(spark, data_dir), SCORE_SET_KEYS
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score set's confusion matrix and classification metrics at threshold 0.5."""
    return metrics.confusion_metrics(
        load_labelled_scores(spark, data_dir), SCORE_SET_KEYS
    )


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed bad rate and lift for each risk decile of each score set."""
    return metrics.risk_deciles(load_labelled_scores(spark, data_dir), SCORE_SET_KEYS)


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each score set."""
    return metrics.score_curves(load_labelled_scores(spark, data_dir), SCORE_SET_KEYS)


def shared_cohort_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pair of models has the same holdout applicants and labels."""
    return comparison.compute_cohort_overlap(
        scores.filter_cohort(load_all_scores(spark, data_dir), "holdout")
    )


def aligned_predictions(
    spark: SparkSession, data_dir: str, models: Sequence[str] = COMPARED_MODELS
) -> DataFrame:
    """Align the models' holdout scores by applicant and flag whether their labels agree."""
    holdout_df = scores.filter_cohort(load_all_scores(spark, data_dir), "holdout")
    return comparison.align_predictions(holdout_df, models)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all models on each holdout metric and warn about mismatched holdout cohorts."""
    holdout_df = scores.filter_cohort(load_all_scores(spark, data_dir), "holdout")
    labelled_df = scores.filter_labelled_scores(holdout_df)
    models = comparison.get_model_names(labelled_df)
    leaderboard_df, _ = run_in_parallel(
        spark,
        lambda: comparison.build_leaderboard(labelled_df, models),
        lambda: comparison.report_cohort_mismatches(holdout_df, models),
    )
    return leaderboard_df


def auc_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout AUC gain and its confidence interval for each pair of models."""
    holdout_df = scores.filter_cohort(load_labelled_scores(spark, data_dir), "holdout")
    return significance.auc_gain_intervals(holdout_df)
