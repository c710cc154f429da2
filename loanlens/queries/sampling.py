"""Data splits of the labelled applicants, shared by all models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.columns import APPLICANT_ID, ROLE
from loanlens.models import importance
from loanlens.operators import splits
from loanlens.session import new_scratch_folder
from loanlens.sources.exports import write_table
from loanlens.sources.tables import read_table


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 80/20 development/holdout split, with exact class proportions."""
    split_df = splits.holdout_split(read_table(spark, data_dir, "application_train"))
    return write_table(split_df, new_scratch_folder(spark, "holdout"))


def early_stopping_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout split with 10% of the development rows reserved for early stopping."""
    return splits.early_stopping_split(read_table(spark, data_dir, "application_train"))


def tuning_sample_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout split with folds assigned to the development rows sampled for tuning."""
    split_df = splits.holdout_split(read_table(spark, data_dir, "application_train"))
    folds_df = splits.tuning_folds(split_df.where(col(ROLE) == "development"))
    return split_df.join(folds_df, APPLICANT_ID, "left")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5,000 holdout applicants (all of them if fewer) for measuring feature importance."""
    split_df = splits.holdout_split(read_table(spark, data_dir, "application_train"))
    return importance.importance_sample(split_df.where(col(ROLE) == "holdout")).drop(
        ROLE
    )
