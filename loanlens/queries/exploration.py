"""Exploratory queries: single-applicant lookups, previews and top-N lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit

from loanlens.columns import APPLICANT_ID, LABEL
from loanlens.operators import case_file, marts, matrix
from loanlens.operators.lookups import lookup_join
from loanlens.operators.ordering import with_rank
from loanlens.operators.reshape import unpivot_fields, top_n_rows
from loanlens.plans.ingest import to_dataframes, write_bucketed_tables
from loanlens.session import new_scratch_folder
from loanlens.sources.tables import TableFolder, read_table

EXAMPLE_APPLICANT = 100002
TOP_N = 50


def worst_pos_arrears(
    spark: SparkSession, data_dir: str, count: int = TOP_N
) -> DataFrame:
    """Return the top applicants by maximum days past due on point-of-sale and cash loans."""
    summary_df = marts.pos_cash_features(
        read_table(spark, data_dir, "pos_cash_balance")
    ).select(
        APPLICANT_ID,
        "pos_contract_count",
        "pos_month_count",
        "pos_oldest_month",
        "pos_latest_month",
        "pos_max_dpd",
        "pos_delinquent_month_share",
    )
    return top_n_rows(
        summary_df,
        [desc_nulls_last("pos_max_dpd"), APPLICANT_ID],
        count,
        "arrears_rank",
    )


def training_preview(
    spark: SparkSession, data_dir: str, count: int = TOP_N
) -> DataFrame:
    """Return the label and headline features of the first ``count`` labelled applicants by ID."""
    tables = TableFolder(spark, data_dir)
    preview_ids_df = (
        tables["application_train"]
        .select(APPLICANT_ID)
        .orderBy(APPLICANT_ID)
        .limit(count)
    )
    max_id = preview_ids_df.agg(F.max(APPLICANT_ID)).first()[0]
    features_df = matrix.build_labelled_matrix(
        matrix.filter_tables_by_applicant(tables, col(APPLICANT_ID) <= lit(max_id))
    )
    return features_df.select(APPLICANT_ID, LABEL, *matrix.HEADLINE_FEATURES)


def applicant_lookup(
    spark: SparkSession, data_dir: str, applicant: int = EXAMPLE_APPLICANT
) -> DataFrame:
    """Unpivot a labelled applicant's modelling fields to one row per field, for case review."""
    tables = matrix.filter_tables_by_applicant(
        TableFolder(spark, data_dir), col(APPLICANT_ID) == applicant
    )
    return unpivot_fields(matrix.build_labelled_matrix(tables), keep=[APPLICANT_ID])


def applicant_pos_history(
    spark: SparkSession, data_dir: str, applicant: int = EXAMPLE_APPLICANT
) -> DataFrame:
    """Return an applicant's raw monthly POS/cash records, oldest first, to cross-check features."""
    history_df = read_table(spark, data_dir, "pos_cash_balance").where(
        col(APPLICANT_ID) == applicant
    )
    month_ranks_df = with_rank(
        history_df.select("months_balance").distinct(), ["months_balance"]
    )
    month_ranks_df = month_ranks_df.selectExpr(
        "months_balance", "int(rank) AS month_rank"
    )
    return lookup_join(history_df, month_ranks_df, ["months_balance"]).orderBy(
        "month_rank", *history_df.columns
    )


def applicant_timeline(
    spark: SparkSession, data_dir: str, applicant: int = EXAMPLE_APPLICANT
) -> DataFrame:
    """Return an applicant's history records, oldest first.

    Writes all history tables first, bucketed and sorted for lookups.
    """
    history_dfs = {
        name: read_table(spark, data_dir, name) for name in case_file.HISTORY_COLUMNS
    }
    bucketed_tables = write_bucketed_tables(
        spark, history_dfs, new_scratch_folder(spark, "raw")
    )
    return case_file.build_timeline(to_dataframes(bucketed_tables), applicant)
