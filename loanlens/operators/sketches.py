"""Approximate statistics with known error, using mergeable sketches to avoid sorts and shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_merge_agg_float,
    kll_sketch_get_n_float,
    kll_sketch_get_quantile_float,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from loanlens.columns import ACCOUNT_ID, APPLICANT_ID, LABEL, LOAN_ID, SCORE
from loanlens.functions.aggregates import alias_with_prefix, coalesce_zero
from loanlens.functions.literals import array_literal, typed_array
from loanlens.operators.lookups import lookup_join
from loanlens.operators.metrics import roc_auc_aggregate, class_counts, ks_aggregates
from loanlens.operators.model_input import NUMERIC, ModelInput, reindex_by_feature
from loanlens.operators.policy import REJECTION_SHARES, TARGET_SHARE
from loanlens.operators.reshape import union_all

QUANTILE_ACCURACY = 5_000  # rank error of at most 1 / 5,000 of the row count
_QUANTILES_PER_CLASS = 1_000
_MEDIAN_SKETCH_SIZE = 8_000  # rank error of at most 0.04%, with 99% confidence
_DISTINCT_SKETCH_BITS = 14  # standard error of 0.8%


def approx_medians(
    data: ModelInput, sketch_size: int = _MEDIAN_SKETCH_SIZE
) -> DataFrame:
    """Return the value count, missing count and approximate median of each numeric feature.

    The median is an observed value, or 0 if the feature has no values. KLL sketches are merged in
    two stages, across adjacent partitions and then by feature, so no single task merges them all.
    """
    features = data.roles.numeric
    sketches = [
        f"kll_sketch_agg_float({NUMERIC}[{i}], {sketch_size})"
        for i in range(len(features))
    ]
    merged_df = (
        data.rows.withColumn("neighbours", expr("spark_partition_id() DIV 16"))
        .groupBy("neighbours")
        .agg(
            *alias_with_prefix(
                rows=count("*"), sketches=typed_array(sketches, "binary")
            )
        )
        .select("rows", posexplode("sketches").alias("feature_index", "sketch"))
        .groupBy("feature_index")
        .agg(
            *alias_with_prefix(
                rows=F.sum("rows"), sketch=kll_merge_agg_float("sketch", sketch_size)
            )
        )
    )
    value_count = coalesce_zero(kll_sketch_get_n_float("sketch"))
    median = when(value_count > 0, kll_sketch_get_quantile_float("sketch", lit(0.5)))
    return reindex_by_feature(merged_df, features).select(
        "feature",
        *alias_with_prefix(
            value_count=value_count, missing_count=coalesce_zero("rows") - value_count
        ),
        median.otherwise(0).cast("double").alias("approx_median"),
    )


def approx_key_profile(
    tables: Mapping[str, DataFrame],
    keys: Sequence[str] = (APPLICANT_ID, ACCOUNT_ID, LOAN_ID),
) -> DataFrame:
    """Return the min, max and approximate distinct count of the key columns in each table."""

    def profile_key(key: str):
        distinct_count = hll_sketch_estimate(hll_sketch_agg(key, _DISTINCT_SKETCH_BITS))
        return struct(
            *alias_with_prefix(column_name=lit(key), row_count=count("*")),
            *alias_with_prefix(
                min_id=F.min(key), max_id=F.max(key), approx_distinct=distinct_count
            ),
        )

    profiles = []
    for name, table in tables.items():
        key_stats = array(*[profile_key(key) for key in keys if key in table.columns])
        stats_df = table.agg(key_stats.alias("columns"))
        profiles.append(
            stats_df.select(lit(name).alias("table_name"), inline("columns"))
        )
    return union_all(profiles)


def approx_capacity_cutoffs(
    scores: DataFrame,
    by: Sequence[str] = (),
    shares: Sequence[float] = REJECTION_SHARES[1:],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Return the approximate score cutoff and its exact rejection count for each target share."""
    quantiles = percentile_approx(SCORE, [1 - share for share in shares], accuracy)
    cutoffs = scores.groupBy(*by).agg(quantiles.alias("cutoff"))
    cutoffs = cutoffs.selectExpr(
        *by, *[f"cutoff[{i}] AS cutoff_{i}" for i in range(len(shares))]
    )
    cutoff_cols = cutoffs.columns[len(by) :]
    counts = lookup_join(scores, cutoffs, by).groupBy(*by)
    counts = counts.agg(
        count("*").alias("applicant_count"),
        typed_array([f"max({name})" for name in cutoff_cols], "double").alias("cutoff"),
        typed_array(
            [f"count_if({SCORE} >= {name})" for name in cutoff_cols], "bigint"
        ).alias("rejected"),
    )
    grid = arrays_zip(
        array_literal(shares, "double").alias(TARGET_SHARE), "cutoff", "rejected"
    )
    return counts.select(*by, "applicant_count", inline(grid)).selectExpr(
        *by, TARGET_SHARE, "applicant_count", "cutoff", "rejected AS rejection_count"
    )


def approx_ranking_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate ROC AUC and KS in a single scan, each within 0.0014 of the exact value.

    Each class is approximated by 1,000 quantiles. This shifts its CDF by at most 0.0005 plus the
    sketch error of 0.0002, regardless of ties or skew in the scores.
    """
    midpoints = [(i + 0.5) / _QUANTILES_PER_CLASS for i in range(_QUANTILES_PER_CLASS)]
    quantiles = [
        percentile_approx(
            when(col(LABEL) == label, col(SCORE)),
            typed_array([f"{midpoint}D" for midpoint in midpoints], "double"),
            QUANTILE_ACCURACY,
        )
        for label in (0, 1)
    ]
    group_cols = [*by, "_rows", "_bads"]
    quantiles_df = (
        scores.groupBy(*by)
        .agg(
            *alias_with_prefix(
                _rows=count("*"), _bads=F.sum(LABEL), classes=array(*quantiles)
            )
        )
        .select(*group_cols, posexplode("classes").alias(LABEL, "quantiles"))
        .withColumn(SCORE, explode("quantiles"))
    )
    window = Window.partitionBy(*group_cols)  # at most 2,000 rows per window partition
    totals = {}
    for count_col in ("bad_count", "good_count"):
        totals[f"running_{count_col}"] = F.sum(count_col).over(
            window.orderBy(desc(SCORE))
        )
        totals[f"total_{count_col}"] = F.sum(count_col).over(window)
    return (
        class_counts(quantiles_df, group_cols)
        .withColumns(totals)
        .groupBy(*group_cols)
        .agg(
            *alias_with_prefix(
                approx_roc_auc=roc_auc_aggregate(), approx_ks=ks_aggregates()[0]
            )
        )
        .withColumnsRenamed({"_rows": "row_count", "_bads": "bad_count"})
    )
