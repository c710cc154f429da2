"""Data quality audits, profiles and checks for tables and scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from loanlens.operators import checks, matrix, profiling, sketches
from loanlens.operators.reshape import top_n_rows
from loanlens.plans.audit import audit_sources
from loanlens.plans.warehouse import store_matrix
from loanlens.queries.inputs import load_all_scores, build_feature_matrix
from loanlens.session import new_scratch_folder
from loanlens.sources.dictionary import column_descriptions
from loanlens.sources.exports import write_table
from loanlens.sources.schemas import SOURCE_SCHEMAS
from loanlens.sources.tables import TableFolder, read_table

log = logging.getLogger(__name__)


def raw_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit source table sizes, nulls, key violations and label balance, and write CSV reports."""
    return audit_sources(spark, data_dir, new_scratch_folder(spark, "audit")).findings()


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled applicants and those with repayment difficulties."""
    return profiling.label_balance(read_table(spark, data_dir, "application_train"))


def most_missing_columns(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return the application columns with the most nulls, breaking ties by column order."""
    null_counts = profiling.missingness(
        read_table(spark, data_dir, "application_train")
    )
    most_missing = top_n_rows(
        null_counts, [desc("missing_count"), "column_index"], count, "place"
    )
    return most_missing.drop("column_index").withColumnRenamed("column", "column_name")


def key_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve non-blocking checks for duplicates, train-test overlap and orphan rows."""
    return checks.check_key_integrity(TableFolder(spark, data_dir))


def build_gate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix and write the results of the twelve checks that gate publishing."""
    tables = TableFolder(spark, data_dir)
    folder = new_scratch_folder(spark, "gate")
    features = store_matrix(matrix.feature_matrix(tables), folder)
    results = write_table(
        checks.check_feature_matrix(tables, features), f"{folder}/checks.parquet"
    )
    if failures := checks.collect_failures(results):
        log.error("the feature matrix may not be published: %s", failures)
    return results


def orphan_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account and loan keys with history rows but no parent record, to report upstream."""
    return checks.find_orphan_history_keys(TableFolder(spark, data_dir))


def history_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count natural key violations and exact duplicate rows in each history table."""
    return profiling.history_grain(TableFolder(spark, data_dir))


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct applicants, accounts and loans in each history table."""
    tables = TableFolder(spark, data_dir)
    return sketches.approx_key_profile(
        {name: tables[name] for name in matrix.HISTORY_TABLES}
    )


def matrix_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature, separately for the train and test splits."""
    return profiling.feature_missingness(build_feature_matrix(spark, data_dir))


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw and mart column with its data type and, for model inputs, its role."""
    tables = TableFolder(spark, data_dir)
    raw_tables = {name: tables[name] for name in SOURCE_SCHEMAS}
    raw_tables["column_descriptions"] = column_descriptions(tables["dictionary_lines"])
    applications = matrix.union_applications(
        raw_tables["application_train"], raw_tables["application_test"]
    )
    history_marts = matrix.build_history_marts(raw_tables)
    features = matrix.join_history_features(applications, history_marts.values())
    marts = {"applications": applications, **history_marts, "feature_matrix": features}
    return profiling.column_catalog({"raw": raw_tables, "mart": marts})


def model_frame_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the train and test views for matching features, unique ids and binary labels."""
    features = build_feature_matrix(spark, data_dir)
    return checks.check_model_frames(
        matrix.select_train_split(features), matrix.test_view(features)
    )


def score_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored score set before it is used in metrics, policies or exports."""
    expected_rows = read_table(spark, data_dir, "sample_submission").count()
    return checks.check_scores(load_all_scores(spark, data_dir), expected_rows)
