"""Queries that clean, encode and screen model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from loanlens.columns import APPLICANT_ID, SPLIT
from loanlens.operators import (
    correlations,
    matrix,
    model_input,
    profiling,
    sketches,
    stability,
)
from loanlens.operators.encoding import Vocabulary
from loanlens.operators.numeric_preparation import NumericPreparation
from loanlens.queries.inputs import build_feature_matrix, load_labelled_input
from loanlens.session import new_scratch_folder
from loanlens.sources.tables import TableFolder, read_table


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feature matrix: set invalid numeric values to null and mark missing categories."""
    return model_input.clean_features(build_feature_matrix(spark, data_dir)).rows


def numeric_preparation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save imputation medians, missing indicators and scales on the labelled applicants."""
    preparation = NumericPreparation.fit(load_labelled_input(spark, data_dir))
    preparation.save(spark, new_scratch_folder(spark, "preparation"))
    return preparation.table(spark)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric feature's median by rank, without shuffling the values."""
    return sketches.approx_medians(load_labelled_input(spark, data_dir))


def scaled_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale the test split's numeric features with statistics from the train split."""
    cleaned_input = model_input.clean_features(
        build_feature_matrix(spark, data_dir)
    ).checkpointed()
    preparation = NumericPreparation.fit(cleaned_input.where(col(SPLIT) == "train"))
    exploded_values = posexplode(preparation.scaled_values()).alias(
        "feature_index", "scaled_value"
    )
    long_df = cleaned_input.rows.where(col(SPLIT) == "test").select(
        APPLICANT_ID, exploded_values
    )
    return long_df.select(
        APPLICANT_ID,
        model_input.feature_name_from_index(preparation.names),
        "scaled_value",
    )


def _encode_applications(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Vocabulary]:
    tables = TableFolder(spark, data_dir)
    vocabulary = Vocabulary.fit(
        model_input.clean_categories(tables["application_train"])
    )
    vocabulary.save(new_scratch_folder(spark, "vocabulary"))
    applications_df = matrix.union_applications(
        tables["application_train"], tables["application_test"]
    )
    return (
        vocabulary.with_codes(model_input.clean_categories(applications_df)),
        vocabulary,
    )


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary on the train split; return each applicant's one-hot indices."""
    encoded_df, vocabulary = _encode_applications(spark, data_dir)
    slot_columns = {
        "active_slots": vocabulary.active_slots(),
        "slot_count": lit(vocabulary.slot_count),
    }
    return encoded_df.withColumns(slot_columns).select(
        APPLICANT_ID, SPLIT, *slot_columns
    )


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary on the train split; return each applicant's ordinal codes.

    Unseen categories are encoded as -1.
    """
    encoded_df, vocabulary = _encode_applications(spark, data_dir)
    return encoded_df.select(APPLICANT_ID, SPLIT, *vocabulary.features)


def segment_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bad rate for each level of each categorical application feature."""
    labelled_df = read_table(spark, data_dir, "application_train")
    return profiling.segment_bad_rates(model_input.clean_categories(labelled_df))


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate AUC of each numeric feature to measure its predictive power."""
    return profiling.feature_auc_screen(load_labelled_input(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric features to identify redundant ones."""
    return correlations.compute_feature_correlations(
        load_labelled_input(spark, data_dir)
    )


def feature_stability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift from the train split to the test split."""
    cleaned_input = model_input.clean_features(build_feature_matrix(spark, data_dir))
    return stability.feature_stability(cleaned_input.checkpointed())
