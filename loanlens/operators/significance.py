"""Significance testing for the AUC difference between two models (DeLong et al., 1988)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    expr,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    try_element_at,
    var_samp,
    when,
)

from loanlens.columns import APPLICANT_ID, LABEL, MODEL, SCORE
from loanlens.functions.aggregates import alias_with_prefix, coalesce_zero
from loanlens.functions.literals import array_literal
from loanlens.functions.numeric import safe_ratio
from loanlens.operators.comparison import get_model_names
from loanlens.operators.lookups import lookup_join, create_local_df
from loanlens.operators.metrics import cumulative_counts
from loanlens.session import checkpoint, checkpoint_to_parquet

Z_SCORE_95 = 1.96  # two-sided 95% confidence interval


def _build_paired_scores(
    scores: DataFrame, pairs: Sequence[Sequence[str]]
) -> DataFrame:
    """Return two rows (``side`` 0 and 1) per ``pair`` and applicant scored by both models."""
    by_model = map_from_entries(collect_list(struct(MODEL, struct(LABEL, SCORE))))
    exploded_pairs = posexplode(array_literal(pairs, "array<string>")).alias(
        "pair", "models"
    )
    first, second = (try_element_at("by_model", col("models")[side]) for side in (0, 1))
    exploded_scores = posexplode(array(first[SCORE], second[SCORE])).alias(
        "side", SCORE
    )
    return (
        scores.groupBy(APPLICANT_ID)
        .agg(by_model.alias("by_model"))
        .select("*", exploded_pairs)
        .where(first[LABEL] == second[LABEL])
        .select("pair", APPLICANT_ID, first[LABEL].alias(LABEL), exploded_scores)
    )


def _compute_placement_values(paired_df: DataFrame) -> DataFrame:
    """Compute each model's DeLong placement value per pair and applicant.

    This is the fraction of the opposite class ranked correctly relative to the applicant.
    """
    goods_below = expr("total_good_count - running_good_count + good_count / 2")
    bads_above = expr("running_bad_count - bad_count / 2")
    placement_cols = alias_with_prefix(
        of_bad=safe_ratio(goods_below, "total_good_count"),
        of_good=safe_ratio(bads_above, "total_bad_count"),
    )
    keys = ["pair", "side", SCORE]
    by_score = checkpoint(
        cumulative_counts(paired_df, keys[:2]).select(*keys, *placement_cols)
    )
    placement = expr(f"if({LABEL} = 1, of_bad, of_good)")
    first, second = (F.max(when(col("side") == side, placement)) for side in (0, 1))
    by_applicant = lookup_join(paired_df, by_score, keys).groupBy(
        "pair", APPLICANT_ID, LABEL
    )
    return by_applicant.agg(*alias_with_prefix(first=first, second=second))


def auc_gain_intervals(
    scores: DataFrame, pairs: Sequence[Sequence[str]] | None = None
) -> DataFrame:
    """Return both AUCs, the AUC gain and its 95% confidence interval for each pair of models.

    ``pairs`` defaults to all model pairs. ``scores`` must have at most one labelled row per model
    and applicant. Each comparison uses the applicants that both models scored with the same label;
    pairing cancels the sampling noise the models share. AUCs are null unless both classes are
    present, and the interval is null unless each class has at least two applicants.
    """
    if pairs is None:
        pairs = list(combinations(get_model_names(scores), 2))
    is_bad = col(LABEL) == 1
    difference = col("second") - col("first")

    def variance_of_mean(condition):
        return safe_ratio(var_samp(when(condition, difference)), count_if(condition))

    agg_exprs = alias_with_prefix(
        bad_count=count_if(is_bad),
        good_count=count_if(~is_bad),
        first_auc=avg(when(is_bad, col("first"))),
        second_auc=avg(when(is_bad, col("second"))),
        auc_gain=avg(when(is_bad, difference)),
        standard_error=sqrt(variance_of_mean(is_bad) + variance_of_mean(~is_bad)),
    )
    paired_df = checkpoint_to_parquet(
        _build_paired_scores(scores, pairs), "paired-scores"
    )
    pair_rows = [(pair_index, *models) for pair_index, models in enumerate(pairs)]
    schema = "pair int, first_model string, second_model string"
    gain = col("auc_gain")
    margin = Z_SCORE_95 * col("standard_error")
    return (
        create_local_df(scores.sparkSession, pair_rows, schema)
        .join(
            _compute_placement_values(paired_df).groupBy("pair").agg(*agg_exprs),
            "pair",
            "left",
        )
        .withColumns(
            {name: coalesce_zero(name) for name in ("bad_count", "good_count")}
        )
        .withColumns({"gain_low": gain - margin, "gain_high": gain + margin})
        .drop("pair")
    )
