"""Queries that store and export model scores and run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.columns import MODEL
from loanlens.operators import comparison
from loanlens.operators.scores import filter_cohort, score_set_summary
from loanlens.plans import score_exports
from loanlens.queries.inputs import load_all_scores
from loanlens.session import new_scratch_folder
from loanlens.sources import set_store
from loanlens.sources.tables import read_table


def prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all score sets, overwrite the first model's as a rerun would, and return a summary."""
    scores_df = load_all_scores(spark, data_dir)
    store = set_store.prediction_store(spark, new_scratch_folder(spark, "predictions"))
    store.write(scores_df)
    for first_model, _ in store.names()[:1]:
        store.write(scores_df.where(col(MODEL) == first_model), overwrite=True)
    return score_set_summary(store.read())


def run_metrics_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's holdout metrics as JSON and read them back as a table of runs."""
    store = set_store.run_store(spark, new_scratch_folder(spark, "runs"))
    store.write(
        score_exports.run_records(load_all_scores(spark, data_dir)), overwrite=True
    )
    dataset_cols = ("validation_rows", "test_rows", "validation_positive_rate")
    metric_cols = ("metrics.roc_auc", "metrics.brier_score", "metrics.log_loss")
    return store.read().select(
        MODEL, *dataset_cols, *metric_cols, "confusion.*", "recorded_at"
    )


def submission_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the test scores of the models that pass validation and return the exported rows."""
    output_dir = new_scratch_folder(spark, "submissions")
    expected_count = read_table(spark, data_dir, "sample_submission").count()
    score_exports.export_submissions(
        load_all_scores(spark, data_dir), expected_count, output_dir
    )
    return score_exports.read_submissions(spark, output_dir)


def reuse_out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each model's stored out-of-fold scores if they cover exactly its development set."""
    scores_df = load_all_scores(spark, data_dir)
    labelled_df = read_table(spark, data_dir, "application_train")
    expected_df = comparison.get_development_applicants(labelled_df, scores_df)
    return comparison.join_stored_scores(
        expected_df, filter_cohort(scores_df, "development")
    )[0]
