"""Input loaders shared by the predefined queries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.columns import LABEL
from loanlens.operators import matrix, splits
from loanlens.operators.model_input import ModelInput, clean_features
from loanlens.operators.scores import filter_labelled_scores
from loanlens.sources.catalog import ViewSchema
from loanlens.sources.tables import TableFolder, read_table


def load_all_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored scores for all models and cohorts, including invalid ones."""
    return read_table(spark, data_dir, "model_scores")


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored scores that are valid probabilities and have a binary label."""
    return filter_labelled_scores(load_all_scores(spark, data_dir))


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature matrix as a lazy query plan over the raw tables."""
    return matrix.feature_matrix(TableFolder(spark, data_dir))


def load_labelled_input(spark: SparkSession, data_dir: str) -> ModelInput:
    """Load the cleaned features of the labelled applicants."""
    return clean_features(matrix.build_labelled_matrix(TableFolder(spark, data_dir)))


def load_split_input(spark: SparkSession, data_dir: str) -> ModelInput:
    """Assign each :func:`load_labelled_input` row to 'fit', 'early_stopping' or 'holdout'."""
    splits_df = splits.early_stopping_split(
        read_table(spark, data_dir, "application_train")
    )
    return (
        load_labelled_input(spark, data_dir)
        .joined(splits_df.drop(LABEL))
        .checkpointed()
    )


def create_view_schema(spark: SparkSession) -> ViewSchema:
    """Return a catalog schema with a unique, randomly generated name."""
    return ViewSchema(spark, f"lending_{uuid.uuid4().hex[:12]}")
