"""Queries that build the applicant-level feature marts and the feature matrix."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loanlens.columns import APPLICANT_ID, LABEL, SPLIT
from loanlens.operators import marts, matrix, timelines
from loanlens.operators.reshape import pack_by_type
from loanlens.plans.warehouse import (
    bucket_count,
    build_marts,
    report_repeats,
    store_matrix,
)
from loanlens.queries.inputs import build_feature_matrix
from loanlens.session import new_scratch_folder
from loanlens.sources import filesystem
from loanlens.sources.exports import write_table
from loanlens.sources.tables import TableFolder, read_table, table_path

log = logging.getLogger(__name__)

_UNPACKED_COLUMNS = (APPLICANT_ID, LABEL, SPLIT, "emergencystate_mode")


def applications_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of train and test applications and return it with columns packed by type."""
    tables = TableFolder(spark, data_dir)
    applications_df = matrix.union_applications(
        tables["application_train"], tables["application_test"]
    )
    return pack_by_type(
        write_table(applications_df, new_scratch_folder(spark, "applications")),
        _UNPACKED_COLUMNS,
    )


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each bureau account's monthly records into a month range and arrears counts."""
    return marts.bureau_balance_rollup(read_table(spark, data_dir, "bureau_balance"))


def bureau_accounts_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bureau account to its monthly rollup, avoiding fan-out that inflates amounts."""
    tables = TableFolder(spark, data_dir)
    return marts.bureau_accounts_enriched(tables["bureau"], tables["bureau_balance"])


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's exposure and arrears at other lenders."""
    tables = TableFolder(spark, data_dir)
    return marts.bureau_features(tables["bureau"], tables["bureau_balance"])


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's previous applications: decisions, products, amounts and terms."""
    return marts.previous_application_features(
        read_table(spark, data_dir, "previous_application")
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's point-of-sale and cash loans: terms and days past due."""
    return marts.pos_cash_features(read_table(spark, data_dir, "pos_cash_balance"))


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's credit card balances, utilisation, payments and days past due."""
    return marts.credit_card_features(
        read_table(spark, data_dir, "credit_card_balance")
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's scheduled versus actual instalment payments."""
    return marts.installment_features(
        read_table(spark, data_dir, "installments_payments")
    )


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late, underpaid and unpaid instalments underlying the instalment features."""
    return marts.payment_gaps(read_table(spark, data_dir, "installments_payments"))


def arrears_timeline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency, frequency and duration of each applicant's arrears, by product."""
    return timelines.timeline_features(
        timelines.arrears_calendar(TableFolder(spark, data_dir))
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature matrix and register its train and test views.

    Returns the matrix with columns packed by type.
    """
    output_dir = new_scratch_folder(spark, "matrix")
    matrix_df = store_matrix(build_feature_matrix(spark, data_dir), output_dir)
    matrix.register_views(matrix_df)
    if duplicate_report := report_repeats(matrix_df, output_dir):
        log.warning("%s", duplicate_report)
    return pack_by_type(matrix_df, _UNPACKED_COLUMNS)


def bucketed_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts as bucketed tables and join them without a shuffle.

    Returns the feature matrix with columns packed by type.
    """
    source_names = (*matrix.APPLICATION_TABLES, *matrix.HISTORY_TABLES)
    total_bytes = sum(
        filesystem.size_in_bytes(spark, table_path(data_dir, name))
        for name in source_names
    )
    output_dir = new_scratch_folder(spark, "marts")
    num_buckets = bucket_count(spark, total_bytes)
    mart_tables = build_marts(
        spark, TableFolder(spark, data_dir), output_dir, num_buckets
    )
    return pack_by_type(mart_tables["feature_matrix"].rows, _UNPACKED_COLUMNS)
