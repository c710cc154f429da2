"""Back-tests of approval policies on labelled scores.

Thresholds are not evaluated one at a time against individual applicants. Applicants are first
aggregated into buckets between adjacent thresholds, within which every decision is the same, and
only those few buckets are expanded against the threshold grid.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from loanlens.columns import LABEL, SCORE
from loanlens.functions.aggregates import alias_with_prefix, sum_or_zero
from loanlens.functions.literals import array_literal
from loanlens.functions.numeric import safe_ratio
from loanlens.operators.lookups import lookup_join
from loanlens.operators.metrics import score_metrics
from loanlens.operators.scores import POPULATION, RANK, RankedScores, ranked_outcomes

# Default probability thresholds and rejection shares to back-test.
THRESHOLDS = (
    0.02,
    0.03,
    0.04,
    0.05,
    0.06,
    0.07,
    0.08,
    0.10,
    0.12,
    0.15,
    0.20,
    0.25,
    0.30,
    0.50,
)
REJECTION_SHARES = (0.0, 0.05, 0.10, 0.15, 0.20, 0.30, 0.40, 0.50)

# Default threshold and rejection share for applicant decisions.
DECISION_THRESHOLD = 0.15
DECISION_SHARE = 0.15

TARGET_SHARE = "target_rejection_share"


@dataclass(frozen=True)
class Economics:
    """Margin on a performing loan and loss on a defaulted loan, per unit of exposure."""

    margin: float = 0.08
    loss_given_default: float = 0.50

    def __post_init__(self):
        for name, rate in vars(self).items():
            if not 0 <= rate <= 1:
                raise ValueError(f"{name} must lie within [0, 1], not {rate}")

    def value(self, good_count: Column, bad_count: Column) -> Column:
        """Return the net value of approving these loans, as a decimal so that ties are exact."""
        margin = Decimal(str(self.margin))
        lgd = Decimal(str(self.loss_given_default))
        return good_count * lit(margin) - bad_count * lit(lgd)


def decision_label(is_rejected: Column) -> Column:
    """Return 'reject' where the condition is true, otherwise 'approve'."""
    return when(is_rejected, "reject").otherwise("approve")


def within_capacity(share: Column | float) -> Column:
    """Check whether a ranked applicant is in the riskiest ``share``, rounding the count up."""
    return col(RANK) <= ceil(col(POPULATION) * share)


def _aggregate_buckets(
    scores: DataFrame, group_keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    aggs = alias_with_prefix(
        rows=count("*"), bads=F.sum(LABEL), score_sum=F.sum(SCORE), lowest=F.min(SCORE)
    )
    return scores.groupBy(*group_keys).agg(*aggs, *extra_aggs)


def _bucket_index(conditions: Sequence[str]) -> Column:
    """Compute a row's bucket index as the number of nested threshold conditions it satisfies."""
    return expr(" + ".join(["0", *[f"int({c})" for c in conditions]])).alias("stretch")


def _policy_aggregates(is_rejected: Column, economics: Economics) -> list[Column]:
    """Build the sixteen policy metrics as aggregate expressions over buckets."""
    applicants = sum_or_zero("rows")
    bads = sum_or_zero("bads")
    rejected = sum_or_zero(when(is_rejected, col("rows")))
    rejected_bads = sum_or_zero(when(is_rejected, col("bads")))
    approved = applicants - rejected
    approved_bads = bads - rejected_bads
    approved_score_sum = F.sum(when(~is_rejected, col("score_sum")))
    net_value = economics.value(approved - approved_bads, approved_bads).cast("double")
    return alias_with_prefix(
        applicant_count=applicants,
        approval_count=approved,
        approval_rate=safe_ratio(approved, applicants),
        rejection_count=rejected,
        rejection_rate=safe_ratio(rejected, applicants),
        approved_bad_count=approved_bads,
        approved_bad_rate=safe_ratio(approved_bads, approved),
        rejected_bad_count=rejected_bads,
        rejected_bad_rate=safe_ratio(rejected_bads, rejected),
        bad_capture_rate=safe_ratio(rejected_bads, bads),
        good_rejection_count=rejected - rejected_bads,
        good_rejection_rate=safe_ratio(rejected - rejected_bads, applicants - bads),
        rejection_precision=safe_ratio(rejected_bads, rejected),
        average_approved_probability=safe_ratio(approved_score_sum, approved),
        normalized_value_per_applicant=safe_ratio(net_value, applicants),
        normalized_value_per_approved=safe_ratio(net_value, approved),
    )


def rule_policy(
    scores: DataFrame,
    reject_if: Column,
    by: Sequence[str] = (),
    economics: Economics = Economics(),
) -> DataFrame:
    """Back-test an arbitrary rejection rule. Applicants for whom it is null are approved."""
    buckets = _aggregate_buckets(
        scores, [*by, reject_if.eqNullSafe(True).alias("is_rejected")]
    )
    return buckets.groupBy(*by).agg(*_policy_aggregates(col("is_rejected"), economics))


def bucket_by_threshold(
    scores: DataFrame,
    by: Sequence[Column | str] = (),
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Aggregate applicants into buckets between adjacent thresholds. Supports streaming input."""
    return _aggregate_buckets(
        scores, [*by, _bucket_index([f"{SCORE} >= double('{t}')" for t in thresholds])]
    )


def evaluate_thresholds(
    buckets: DataFrame, thresholds: Column, by: Sequence[str], economics: Economics
) -> DataFrame:
    """Compute policy metrics from :func:`bucket_by_threshold` output per distinct threshold."""
    grid_df = buckets.withColumn(
        "threshold", explode(array_distinct(array_compact(thresholds)))
    )
    is_rejected = col("lowest") >= col("threshold")
    return grid_df.groupBy(*by, "threshold").agg(
        *_policy_aggregates(is_rejected, economics)
    )


def threshold_policy(
    scores: DataFrame,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = THRESHOLDS,
    economics: Economics = Economics(),
    add_ks_threshold: bool = True,
    measured: DataFrame | None = None,
) -> DataFrame:
    """Back-test rejecting scores at or above each threshold, by default including the KS threshold.

    Pass precomputed per-group :func:`score_metrics` as ``measured`` to avoid a sort.
    """
    threshold_grid = array_literal(thresholds, "double")
    group_keys = list(by)
    if add_ks_threshold:
        measured = score_metrics(scores, by) if measured is None else measured
        scores = lookup_join(scores, measured.select(*by, "ks_threshold"), by)
        threshold_grid = array_append(threshold_grid, col("ks_threshold"))
        group_keys += [
            "ks_threshold",
            (col(SCORE) >= col("ks_threshold")).alias("reaches_ks"),
        ]
    return evaluate_thresholds(
        bucket_by_threshold(scores, group_keys, thresholds),
        threshold_grid,
        by,
        economics,
    )


def _bucket_by_capacity(
    scores: DataFrame | RankedScores, by: Sequence[str], shares: Sequence[float]
) -> DataFrame:
    if not all(0 <= share <= 1 for share in shares):
        raise ValueError("rejection shares must lie within [0, 1]")
    bucket = _bucket_index(
        [f"{RANK} <= ceil({POPULATION} * double('{share}'))" for share in shares]
    )
    return _aggregate_buckets(
        ranked_outcomes(scores, by), [*by, POPULATION, bucket], F.max(RANK).alias(RANK)
    )


def capacity_policy(
    scores: DataFrame | RankedScores,
    by: Sequence[str] = (),
    shares: Sequence[float] = REJECTION_SHARES,
    economics: Economics = Economics(),
) -> DataFrame:
    """Back-test rejecting the riskiest share of each group, regardless of score calibration.

    ``threshold`` is the lowest rejected score, or infinity if no applicant is rejected.
    """
    shares = sorted(set(shares))
    is_rejected = within_capacity(col(TARGET_SHARE))
    threshold = F.min(when(is_rejected, col("lowest")).otherwise(math.inf))
    return (
        _bucket_by_capacity(scores, by, shares)
        .withColumn(TARGET_SHARE, explode(array_literal(shares, "double")))
        .groupBy(*by, TARGET_SHARE)
        .agg(threshold.alias("threshold"), *_policy_aggregates(is_rejected, economics))
    )


def best_capacity(
    capacity_df: DataFrame, by: Sequence[str] = (), economics: Economics = Economics()
) -> DataFrame:
    """Return each group's highest-value :func:`capacity_policy` row; ties go to the lower share."""
    approved_bads = col("approved_bad_count")
    net_value = economics.value(col("approval_count") - approved_bads, approved_bads)
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(net_value.desc(), TARGET_SHARE)
    )
    return (
        capacity_df.withColumn("_place", row_number).where("_place = 1").drop("_place")
    )


def policy_sensitivity(
    scores: DataFrame,
    by: Sequence[str] = (),
    share_pcts: Sequence[int] = range(0, 51),
    margin_pcts: Sequence[int] = range(1, 21),
    lgd_pcts: Sequence[int] = range(10, 91, 5),
) -> DataFrame:
    """Compute the net value of each rejection share, margin and LGD, given as integer percentages.

    Rejections do not depend on the margin or LGD, so applicants are aggregated only once.
    """
    is_approved = ~within_capacity(col("share_pct") / 100)
    approved_counts = (
        _bucket_by_capacity(scores, by, [pct / 100 for pct in share_pcts])
        .withColumn("share_pct", explode(array_literal(sorted(set(share_pcts)), "int")))
        .groupBy(*by, POPULATION, "share_pct")
        .agg(
            *[
                sum_or_zero(when(is_approved, col(name))).alias(name)
                for name in ("rows", "bads")
            ]
        )
    )
    net_value = expr("margin_pct * (rows - bads) - lgd_pct * bads")
    scenario_window = Window.partitionBy(*by, "margin_pct", "lgd_pct").orderBy(
        net_value.desc(), "share_pct"
    )
    metrics = alias_with_prefix(
        rejection_count=col(POPULATION) - col("rows"),
        approved_bad_count=col("bads"),
        normalized_value_per_applicant=net_value / (100 * col(POPULATION)),
        is_best=F.row_number().over(scenario_window) == 1,
    )
    return (
        approved_counts.withColumn(
            "margin_pct", explode(array_literal(margin_pcts, "int"))
        )
        .withColumn("lgd_pct", explode(array_literal(lgd_pcts, "int")))
        .select(*by, "share_pct", "margin_pct", "lgd_pct", *metrics)
    )


def applicant_decisions(
    scores: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    share: float = DECISION_SHARE,
) -> DataFrame:
    """Return each applicant's decision under both the threshold and the capacity policy."""
    decisions = {
        "threshold_decision": decision_label(col(SCORE) >= threshold),
        "capacity_decision": decision_label(within_capacity(share)),
    }
    return ranked_outcomes(scores, by).withColumns(decisions).drop(RANK, POPULATION)
