"""Group fairness metrics for a rejection threshold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from loanlens.columns import APPLICANT_ID, LABEL, SCORE
from loanlens.functions.aggregates import alias_with_prefix, sum_or_zero
from loanlens.functions.numeric import safe_ratio
from loanlens.operators.metrics import roc_auc_aggregate, cumulative_counts
from loanlens.operators.model_input import MISSING_LEVEL
from loanlens.operators.policy import DECISION_THRESHOLD

# Maps each protected attribute to a SQL expression over the application columns.
PROTECTED_ATTRIBUTES = {
    "gender": "code_gender",
    "age_decade": "10 * floor(-double(days_birth) / 3652.5)",
}


def compute_fairness_metrics(
    scores: DataFrame,
    applications: DataFrame,
    by: Sequence[str] = (),
    attributes: Mapping[str, str] = PROTECTED_ATTRIBUTES,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute approval, error, calibration and AUC metrics per ``attribute`` and ``level``.

    ``approval_ratio`` is a level's approval rate divided by the highest rate for that attribute.
    Labelled scores with no match in ``applications`` are dropped. There is no minimum group size.
    """
    attribute_cols = [
        coalesce(expr(sql).cast("string"), lit(MISSING_LEVEL)).alias(name)
        for name, sql in attributes.items()
    ]
    joined_df = scores.select(*by, APPLICANT_ID, LABEL, SCORE).join(
        applications.select(APPLICANT_ID, *attribute_cols), APPLICANT_ID
    )
    long_df = joined_df.unpivot(
        [*by, LABEL, SCORE], list(attributes), "attribute", "level"
    )
    group_cols = [*by, "attribute", "level"]
    is_rejected = col(SCORE) >= threshold
    bads = col("bad_count")
    goods = col("good_count")
    applicant_count = F.sum(bads + goods)
    approval_rate = sum_or_zero(when(~is_rejected, bads + goods)) / applicant_count
    max_approval_rate = F.max(approval_rate).over(Window.partitionBy(*by, "attribute"))
    metrics = alias_with_prefix(
        applicant_count=applicant_count,
        observed_bad_rate=F.sum(bads) / applicant_count,
        average_predicted_probability=F.sum((bads + goods) * col(SCORE))
        / applicant_count,
        roc_auc=roc_auc_aggregate(),
        approval_rate=approval_rate,
        approval_ratio=safe_ratio(approval_rate, max_approval_rate),
        bad_capture_rate=safe_ratio(sum_or_zero(when(is_rejected, bads)), F.sum(bads)),
        good_rejection_rate=safe_ratio(
            sum_or_zero(when(is_rejected, goods)), F.sum(goods)
        ),
    )
    return cumulative_counts(long_df, group_cols).groupBy(*group_cols).agg(*metrics)
