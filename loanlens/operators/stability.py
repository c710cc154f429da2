"""Feature drift between the training population and new applicants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, log, when

from loanlens.columns import SPLIT
from loanlens.functions.aggregates import alias_with_prefix, sum_or_zero
from loanlens.operators.model_input import ModelInput, reindex_by_feature
from loanlens.operators.ordering import with_running_totals

NUMERIC_BINS = 10
_MIN_BIN_SHARE = 1e-4  # keeps the PSI finite when a bin is empty in one split


def _split_count_aggregates() -> list[Column]:
    return [count_if(col(SPLIT) == split).alias(split) for split in ("train", "test")]


def _build_numeric_bins(data: ModelInput, num_bins: int) -> DataFrame:
    """Count rows per exact training quantile bin (by mid-rank), with a separate bin for nulls."""
    counts_df = (
        data.numbers(SPLIT)
        .groupBy("feature_index", "value")
        .agg(*_split_count_aggregates())
    )
    counts_df = counts_df.withColumn("known", expr("if(value IS NULL, 0, train)"))
    cumulative_df = with_running_totals(
        counts_df, ["known"], ["value"], by=["feature_index"]
    )
    bin_index = (
        f"{num_bins} * (2 * running_known - known) DIV greatest(2 * total_known, 1)"
    )
    bin_index = expr(f"if(value IS NULL, -1, least({bin_index}, {num_bins - 1}))")
    by_bin = cumulative_df.groupBy("feature_index", bin_index)
    return by_bin.agg(*alias_with_prefix(train=F.sum("train"), test=F.sum("test")))


def feature_stability(data: ModelInput, num_bins: int = NUMERIC_BINS) -> DataFrame:
    """Compute each feature's population stability index (PSI) between 'train' and 'test' rows.

    Each categorical level is its own bin. ``unseen_count`` counts test rows in bins with no
    training rows. The PSI is null if either split is empty. ``data`` is scanned several times.
    """
    train_count, test_count = data.rows.agg(*_split_count_aggregates()).first()

    def bin_share(split: str, total: int) -> Column:
        return greatest(col(split) / total, lit(_MIN_BIN_SHARE)) if total else lit(None)

    expected = bin_share("train", train_count)
    actual = bin_share("test", test_count)
    agg_exprs = alias_with_prefix(
        bin_count=count("*"),
        unseen_count=sum_or_zero(when(col("train") == 0, col("test"))),
        stability_index=F.sum((actual - expected) * log(actual / expected)),
    )

    def summarize(bin_counts: DataFrame, features: list[str]) -> DataFrame:
        return reindex_by_feature(
            bin_counts.groupBy("feature_index").agg(*agg_exprs), features
        )

    level_counts = (
        data.levels(SPLIT)
        .groupBy("feature_index", "level")
        .agg(*_split_count_aggregates())
    )
    return (
        summarize(_build_numeric_bins(data, num_bins), data.roles.numeric)
        .unionByName(summarize(level_counts, data.roles.categorical))
        .fillna(0, ["bin_count", "unseen_count"])
        .drop("feature_index")
    )
