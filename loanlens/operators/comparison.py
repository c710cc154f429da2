"""Compare models that scored the same cohort. Rows are always matched on applicant id."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from loanlens.columns import APPLICANT_ID, COHORT, LABEL, MODEL, SCORE
from loanlens.errors import DataQualityError
from loanlens.functions.aggregates import alias_with_prefix, sum_or_zero
from loanlens.functions.literals import array_literal
from loanlens.operators.lookups import collect_bounded
from loanlens.operators.metrics import validation_metrics
from loanlens.operators.policy import DECISION_SHARE, decision_label, within_capacity
from loanlens.operators.scores import POPULATION, RANK, is_probability, with_risk_rank
from loanlens.session import checkpoint

log = logging.getLogger(__name__)

MAX_MODELS = 500
HIGHER_IS_BETTER = ("roc_auc", "pr_auc", "ks", "top_decile_bad_rate", "top_decile_lift")
LOWER_IS_BETTER = ("brier_score", "log_loss", "decile_calibration_error")
_TIE_DECIMALS = 13  # Round so that floating-point summation order cannot break a tie


def get_model_names(scores: DataFrame) -> list[str]:
    """Return the distinct model names, sorted by code point. The first is the baseline."""
    rows = collect_bounded(scores.select(MODEL).distinct(), MAX_MODELS, "models")
    return sorted(row[MODEL] for row in rows)


def count_cohort_differences(first_df: DataFrame, second_df: DataFrame) -> int:
    """Count the (id, label) rows in the symmetric difference of two tables, including duplicates."""
    signed_df = first_df.select(APPLICANT_ID, LABEL, lit(1).alias("side")).unionByName(
        second_df.select(APPLICANT_ID, LABEL, lit(-1).alias("side"))
    )
    diff_df = signed_df.groupBy(APPLICANT_ID, LABEL).agg(
        F.abs(F.sum("side")).alias("surplus")
    )
    return diff_df.agg(sum_or_zero("surplus")).first()[0]


def compute_cohort_overlap(
    scores: DataFrame, pairs: Sequence[Sequence[str]] | None = None
) -> DataFrame:
    """Compare applicant ids and labels for each pair of models (all pairs by default).

    ``scores`` has one row per model and applicant. Applicants are pre-aggregated by their label
    pattern across models, so only the few distinct patterns are exploded by model pair.
    """
    if pairs is None:
        pairs = list(combinations(get_model_names(scores), 2))
    patterns_df = (
        scores.groupBy(APPLICANT_ID)
        .agg(sort_array(collect_set(struct(MODEL, LABEL))).alias("pattern"))
        .groupBy("pattern")
        .count()
        .select(map_from_entries("pattern").alias("labels"), "count")
    )
    first = col("first_model")
    second = col("second_model")
    in_first, in_second = (
        array_contains(map_keys("labels"), m) for m in (first, second)
    )
    labels_match = try_element_at("labels", first).eqNullSafe(
        try_element_at("labels", second)
    )
    conditions = {
        "shared_ids": in_first & in_second,
        "only_first": in_first & ~in_second,
        "only_second": ~in_first & in_second,
        "label_mismatches": in_first & in_second & ~labels_match,
    }
    return (
        patterns_df.withColumn("pair", explode(array_literal(pairs, "array<string>")))
        .withColumns({"first_model": col("pair")[0], "second_model": col("pair")[1]})
        .groupBy(first, second)
        .agg(
            *[
                sum_or_zero(when(cond, col("count"))).alias(name)
                for name, cond in conditions.items()
            ]
        )
        .withColumn(
            "comparable", expr("only_first + only_second + label_mismatches = 0")
        )
    )


def report_cohort_mismatches(scores: DataFrame, models: Sequence[str]) -> list[str]:
    """Log and return the models whose ids or labels differ from those of the first model."""
    overlap_df = compute_cohort_overlap(
        scores, [(models[0], other) for other in models[1:]]
    )
    mismatches = collect_bounded(
        overlap_df.where("NOT comparable"), MAX_MODELS, "models"
    )
    for row in mismatches:
        log.warning("cohort differs from the baseline's: %s", row.asDict())
    return sorted(row.second_model for row in mismatches)


def align_predictions(
    scores: DataFrame, models: Sequence[str], strict: bool = False
) -> DataFrame:
    """Pivot to one row per applicant scored by all ``models``, with a probability column per model.

    Labels come from the first model. Duplicate ids within a model always raise ``DataQualityError``.
    Applicants missing from a model and label mismatches are logged, or raise if ``strict``.
    """
    model_filters = [col(MODEL) == model for model in models]
    rows_per_model = array(*[count_if(cond) for cond in model_filters])
    probabilities = {
        m: F.max(when(cond, col(SCORE))) for m, cond in zip(models, model_filters)
    }
    wide_df = checkpoint(
        scores.where(col(MODEL).isin(*models))
        .groupBy(APPLICANT_ID)
        .agg(
            F.max(when(model_filters[0], col(LABEL))).alias(LABEL),
            *alias_with_prefix("probability_", **probabilities),
            *alias_with_prefix(
                labels_agree=(count(LABEL) == len(models))
                & (F.min(LABEL) == F.max(LABEL)),
                _complete=array_min(rows_per_model) > 0,
                _repeated=array_max(rows_per_model) > 1,
            ),
        )
    )
    duplicate_count, incomplete_count, mismatch_count = wide_df.selectExpr(
        "count_if(_repeated)",
        "count_if(NOT _complete)",
        "count_if(_complete AND NOT labels_agree)",
    ).first()
    if duplicate_count:
        raise DataQualityError(
            f"{duplicate_count} applicants have several scores from one model"
        )
    if incomplete_count or mismatch_count:
        message = f"{incomplete_count} applicants left out, {mismatch_count} with disagreeing labels"
        if strict:
            raise DataQualityError(message)
        log.warning(message)
    return wide_df.where("_complete").drop("_complete", "_repeated")


def build_leaderboard(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return eight metrics per model, each with its change from the baseline and a winner flag.

    The order of ``models`` matters: the first is the baseline, and ties go to the earlier model.
    """
    metrics_df = validation_metrics(scores, [MODEL]).unpivot(
        MODEL, [*HIGHER_IS_BETTER, *LOWER_IS_BETTER], "metric", "metric_value"
    )
    value = col("metric_value")
    model_order = array_position(array_literal(models, "string"), col(MODEL))
    sort_key = when(col("metric").isin(*LOWER_IS_BETTER), -value).otherwise(value)
    metric_window = Window.partitionBy("metric")
    rank_window = metric_window.orderBy(
        F.round(sort_key, _TIE_DECIMALS).desc_nulls_last(), model_order
    )
    return metrics_df.select(
        "*",
        *alias_with_prefix(
            change_vs_baseline=value
            - F.first(value).over(metric_window.orderBy(model_order)),
            is_winner=value.isNotNull() & (row_number().over(rank_window) == 1),
        ),
    )


def compute_swap_sets(
    scores: DataFrame, baseline: str | None, share: float = DECISION_SHARE
) -> DataFrame:
    """Cross-tabulate ``baseline`` and challenger decisions at the same rejection share.

    Each challenger is compared on the applicants both models scored, using the baseline's labels.
    """
    baseline_df = scores.where(col(MODEL) == lit(baseline)).select(
        APPLICANT_ID, LABEL, col(SCORE).alias("baseline")
    )
    challengers_df = scores.where(col(MODEL) != lit(baseline)).select(
        MODEL, APPLICANT_ID, col(SCORE).alias("challenger")
    )
    joined_df = challengers_df.join(baseline_df, APPLICANT_ID)
    for score_col in ("baseline", "challenger"):
        joined_df = (
            with_risk_rank(joined_df, [MODEL], score=score_col)
            .withColumn(f"{score_col}_decision", decision_label(within_capacity(share)))
            .drop(score_col, RANK, POPULATION)
        )
    return joined_df.groupBy(MODEL, "baseline_decision", "challenger_decision").agg(
        *alias_with_prefix(
            applicant_count=count("*"),
            bad_count=F.sum(LABEL),
            observed_bad_rate=avg(LABEL),
        )
    )


def get_development_applicants(labelled_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the labelled applicants outside the holdout set of each model in ``scores``."""
    model_col = explode(array_literal(get_model_names(scores), "string")).alias(MODEL)
    holdout_df = scores.where(col(COHORT) == "holdout")
    return labelled_df.select(model_col, APPLICANT_ID, LABEL).join(
        holdout_df, [MODEL, APPLICANT_ID], "left_anti"
    )


def join_stored_scores(
    expected_df: DataFrame, stored_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Join the stored score to each expected (model, applicant) row as ``oof_probability``.

    A model's scores are ``reusable`` only if they are all valid and cover exactly its expected
    applicants; otherwise they are all null. Also returns the rejected models and logs the reasons.
    """
    stored_scores_df = stored_df.select(
        MODEL, APPLICANT_ID, SCORE, lit(True).alias("_stored")
    )
    joined_df = checkpoint(
        expected_df.withColumn("_expected", lit(True)).join(
            stored_scores_df, [MODEL, APPLICANT_ID], "full"
        )
    )
    error_counts_df = joined_df.groupBy(MODEL).agg(
        *alias_with_prefix(
            missing=count_if(isnull("_stored")),
            extra=count_if(isnull("_expected")),
            invalid=count_if(col("_stored") & ~is_probability()),
        )
    )
    failures = collect_bounded(
        error_counts_df.where("missing + extra + invalid > 0"), MAX_MODELS, "models"
    )
    for row in failures:
        log.warning(
            "stored scores of %s refused: %d missing, %d extra, %d invalid", *row
        )
    rejected_models = sorted(row[MODEL] for row in failures)
    is_reusable = ~col(MODEL).isin(rejected_models)
    result_cols = alias_with_prefix(
        reusable=is_reusable, oof_probability=when(is_reusable, col(SCORE))
    )
    return (
        joined_df.where("_expected").select(*expected_df.columns, *result_cols),
        rejected_models,
    )
