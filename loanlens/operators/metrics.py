"""Exact measures of how well scores rank applicants and how far they can be believed.

Every operator takes labelled scores and the columns ``by`` which they are grouped, so that any
number of models, cohorts or calibration methods is measured in one job. A measure that is
undefined for a group, such as the AUC of a single class, is null.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    log,
    struct,
    when,
)

from loanlens.columns import LABEL, SCORE
from loanlens.functions.aggregates import alias_with_prefix, coalesce_zero
from loanlens.functions.numeric import clip, safe_ratio
from loanlens.operators.ordering import with_running_totals
from loanlens.operators.scores import RankedScores, ranked_outcomes, risk_decile
from loanlens.session import run_in_parallel


def _pair_count(first: Column, second: Column) -> Column:
    """A product of two counts that cannot overflow, so equal products compare as equal."""
    return first.cast("decimal(14,0)") * second.cast("decimal(14,0)")


def _share_of_all_pairs(pairs: Column) -> Column:
    everyone = _pair_count(F.sum("bad_count"), F.sum("good_count"))
    return safe_ratio(pairs.cast("double"), everyone.cast("double"))


def class_counts(
    scores: DataFrame, by: Sequence[str] = (), score: str = SCORE
) -> DataFrame:
    """``bad_count`` and ``good_count`` at each distinct score."""
    return scores.groupBy(*by, score).agg(
        *alias_with_prefix(
            bad_count=count_if(col(LABEL) == 1), good_count=count_if(col(LABEL) == 0)
        )
    )


def cumulative_counts(
    scores: DataFrame,
    by: Sequence[str] = (),
    score: str = SCORE,
    at_most: float = math.inf,
) -> DataFrame:
    """:func:`class_counts` with running totals from the highest score down, and group totals."""
    counts = class_counts(scores, by, score)
    return with_running_totals(
        counts, ["bad_count", "good_count"], [desc(score)], by, at_most
    )


def roc_auc_aggregate() -> Column:
    """Aggregates :func:`cumulative_counts` to the share of bad-good pairs in the right order."""
    twice_bads_above = 2 * col("running_bad_count") - col(
        "bad_count"
    )  # a tie counts half
    return (
        _share_of_all_pairs(F.sum(_pair_count(col("good_count"), twice_bads_above))) / 2
    )


def ks_aggregates() -> tuple[Column, Column]:
    """Aggregates :func:`cumulative_counts` to the KS statistic and the highest score reaching it.

    Rejecting nobody is a gap of 0 at an infinite threshold, which wins if no gap is positive.
    """
    gap = _pair_count(col("running_bad_count"), col("total_good_count")) - _pair_count(
        col("running_good_count"), col("total_bad_count")
    )
    widest = F.max(struct(gap.alias("gap"), SCORE))
    ks = _share_of_all_pairs(widest["gap"])
    return ks, when(ks > 0, widest[SCORE]).when(ks == 0, math.inf)


def _loss_aggregates(bads: Column, goods: Column) -> list[Column]:
    chance = col(SCORE)
    rows = F.sum(bads + goods)

    def surprise(probability: Column) -> Column:
        return -log(
            clip(probability, sys.float_info.epsilon, 1 - sys.float_info.epsilon)
        )

    squared_error = bads * (1 - chance) * (1 - chance) + goods * chance * chance
    return alias_with_prefix(
        brier_score=safe_ratio(F.sum(squared_error), rows),
        log_loss=safe_ratio(
            F.sum(bads * surprise(chance) + goods * surprise(1 - chance)), rows
        ),
    )


def _class_count_aggregates() -> list[Column]:
    bads = F.sum("bad_count")
    return alias_with_prefix(row_count=bads + F.sum("good_count"), bad_count=bads)


def roc_auc(
    scores: DataFrame,
    by: Sequence[str] = (),
    score: str = SCORE,
    at_most: float = math.inf,
) -> DataFrame:
    """The exact ROC AUC of any numeric column, with ``row_count`` and ``bad_count``.

    ``at_most`` is a bound on the rows of a group, if one is known. A small one saves jobs.
    """
    counts = cumulative_counts(scores, by, score, at_most)
    return counts.groupBy(*by).agg(
        *_class_count_aggregates(), roc_auc_aggregate().alias("roc_auc")
    )


def banded_roc_auc(
    bands: DataFrame, by: Sequence[str] = (), at_most: float = math.inf
) -> DataFrame:
    """:func:`roc_auc`, just as exact, from one row for each ``band`` of neighbouring scores.

    A band has a ``bad_count``, a ``good_count`` and ``net_pairs``: its own bad-good pairs in the
    right order, less those in the wrong order. Higher bands hold higher scores.
    """
    counts = with_running_totals(
        bands, ["bad_count", "good_count"], [desc("band")], by, at_most
    )
    twice_bads_above = 2 * col("running_bad_count") - col("bad_count")
    twice_in_order = _pair_count(col("good_count"), twice_bads_above) + col("net_pairs")
    area = _share_of_all_pairs(F.sum(twice_in_order)) / 2
    return counts.groupBy(*by).agg(*_class_count_aggregates(), area.alias("roc_auc"))


def probability_losses(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Brier score and log loss alone, which need no sorting."""
    losses = _loss_aggregates(col(LABEL), 1 - col(LABEL))
    return scores.groupBy(*by).agg(count("*").alias("row_count"), *losses)


def score_metrics(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC AUC, average precision (``pr_auc``), KS and its threshold, Brier score and log loss."""
    ks, ks_threshold = ks_aggregates()
    precision = expr("running_bad_count / (running_bad_count + running_good_count)")
    ranking = alias_with_prefix(
        roc_auc=roc_auc_aggregate(),
        pr_auc=safe_ratio(F.sum(col("bad_count") * precision), F.sum("bad_count")),
        ks=ks,
        ks_threshold=ks_threshold,
    )
    losses = _loss_aggregates(col("bad_count"), col("good_count"))
    return (
        cumulative_counts(scores, by)
        .groupBy(*by)
        .agg(*_class_count_aggregates(), *ranking, *losses)
    )


def weighted_metrics(
    scores: DataFrame, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """ROC AUC, Brier score and bad rate of weighted rows, and the ``effective_rows`` behind them.

    A pair of a bad and a good counts by the product of their weights.
    """
    own, label = col(weight), col(LABEL)
    masses = scores.groupBy(*by, SCORE).agg(
        *alias_with_prefix(
            bads=F.sum(own * label),
            goods=F.sum(own * (1 - label)),
            squares=F.sum(own * own),
        )
    )
    bads, goods = col("bads"), col("goods")
    rightly_ordered = F.sum(goods * (col("running_bads") - bads / 2))
    measures = alias_with_prefix(
        weighted_roc_auc=safe_ratio(rightly_ordered, F.sum(bads) * F.sum(goods)),
        weighted_brier_score=_loss_aggregates(bads, goods)[0],
        weighted_bad_rate=safe_ratio(F.sum(bads), F.sum(bads + goods)),
        effective_rows=safe_ratio(F.sum(bads + goods) ** 2, F.sum("squares")),
    )
    return (
        with_running_totals(masses, ["bads"], [desc(SCORE)], by)
        .groupBy(*by)
        .agg(*measures)
    )


def score_curves(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every point of the ROC and precision-recall curves, starting at an infinite threshold."""
    counts = {
        "bad_count": col("bad_count"),
        "good_count": col("good_count"),
        "true_positives": col("running_bad_count"),
        "false_positives": col("running_good_count"),
    }
    point = struct(*alias_with_prefix(threshold=col(SCORE), **counts))
    start = struct(
        *alias_with_prefix(threshold=lit(math.inf), **dict.fromkeys(counts, expr("0L")))
    )
    is_highest = expr("running_bad_count + running_good_count = bad_count + good_count")
    points = when(is_highest, array(start, point)).otherwise(array(point))
    flagged = col("true_positives") + col("false_positives")
    rates = alias_with_prefix(
        tpr=safe_ratio("true_positives", "total_bad_count"),
        fpr=safe_ratio("false_positives", "total_good_count"),
        precision=coalesce(safe_ratio("true_positives", flagged), lit(1.0)),
        base_rate=expr("total_bad_count / (total_bad_count + total_good_count)"),
    )
    return (
        cumulative_counts(scores, by)
        .select(*by, "total_bad_count", "total_good_count", inline(points))
        .select(*by, "threshold", *counts, *rates)
    )


def confusion_metrics(
    scores: DataFrame, by: Sequence[str] = (), cutoff: float = 0.5
) -> DataFrame:
    """The confusion matrix and its usual ratios, calling scores from ``cutoff`` up bad."""
    bad = col(LABEL) == 1
    flagged = col(SCORE) >= cutoff
    cleared = count_if(~bad & ~flagged)
    false_alarms = count_if(~bad & flagged)
    missed = count_if(bad & ~flagged)
    caught = count_if(bad & flagged)
    recall = safe_ratio(caught, caught + missed)
    specificity = safe_ratio(cleared, cleared + false_alarms)
    return scores.groupBy(*by).agg(
        *alias_with_prefix(
            true_negative=cleared,
            false_positive=false_alarms,
            false_negative=missed,
            true_positive=caught,
            precision=coalesce_zero(safe_ratio(caught, caught + false_alarms)),
            recall=coalesce_zero(recall),
            f1=coalesce_zero(
                safe_ratio(2 * caught, 2 * caught + false_alarms + missed)
            ),
            balanced_accuracy=coalesce((recall + specificity) / 2, recall, specificity),
        )
    )


def risk_deciles(scores: DataFrame | RankedScores, by: Sequence[str] = ()) -> DataFrame:
    """Predicted and observed risk in ten groups of equal size; decile 1 is the riskiest."""
    deciles = (
        ranked_outcomes(scores, by)
        .groupBy(*by, risk_decile().alias("risk_decile"))
        .agg(
            *alias_with_prefix(
                applicant_count=count("*"),
                bad_count=F.sum(LABEL),
                observed_bad_rate=avg(LABEL),
                average_predicted_probability=avg(SCORE),
                minimum_predicted_probability=F.min(SCORE),
                maximum_predicted_probability=F.max(SCORE),
            )
        )
    )
    ten_rows = Window.partitionBy(*by)
    everyone = F.sum("applicant_count").over(ten_rows)
    overall_bad_rate = F.sum("bad_count").over(ten_rows) / everyone
    return deciles.select(
        "*",
        safe_ratio("observed_bad_rate", overall_bad_rate).alias("bad_rate_lift"),
        (col("applicant_count") / everyone).alias("population_share"),
    )


def decile_summary(deciles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reduce :func:`risk_deciles` to the calibration error and the risk of the top decile."""
    gap = F.abs(col("observed_bad_rate") - col("average_predicted_probability"))
    is_top = col("risk_decile") == 1
    return deciles.groupBy(*by).agg(
        *alias_with_prefix(
            decile_calibration_error=F.sum(gap * col("population_share")),
            top_decile_bad_rate=F.max(when(is_top, col("observed_bad_rate"))),
            top_decile_lift=F.max(when(is_top, col("bad_rate_lift"))),
        )
    )


def validation_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`score_metrics` and :func:`decile_summary` side by side."""
    overall, deciles = run_in_parallel(
        scores.sparkSession,
        lambda: score_metrics(scores, by),
        lambda: risk_deciles(scores, by),
    )
    return overall.join(decile_summary(deciles, by), list(by))
