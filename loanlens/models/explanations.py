"""Decompose logistic regression scores into contributions from each raw feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    zip_with,
)

from loanlens.columns import APPLICANT_ID, SCORE
from loanlens.functions.aggregates import alias_with_prefix
from loanlens.functions.literals import array_literal
from loanlens.functions.numeric import sigmoid
from loanlens.models.logistic import LogisticModel
from loanlens.operators.lookups import collect_bounded
from loanlens.operators.model_input import ModelInput


def explain_scores(
    model: LogisticModel, data: ModelInput, population: ModelInput
) -> DataFrame:
    """Return one row per applicant and feature with its ``contribution`` and ``reason_rank``.

    A contribution is how far the feature shifts the log odds from ``base_log_odds``, their mean
    over ``population``. Rank 1 increases the risk most, and ties are broken by feature name.
    Features are ranked within each applicant's row to avoid a shuffle.
    """
    feature_names = model.roles.names
    terms = model.feature_terms(population).select(posexplode_outer("terms"))
    means = collect_bounded(
        terms.groupBy("pos").avg("col"), len(feature_names), "features"
    )
    mean_terms = [
        {"feature": feature_names[index], "term": term} for index, term in sorted(means)
    ]
    base_log_odds = model.intercept + sum(term for _, term in sorted(means))
    reasons = zip_with(
        "terms",
        array_literal(mean_terms, "struct<feature: string, term: double>"),
        lambda term, mean: struct(
            *alias_with_prefix(relief=mean["term"] - term, feature=mean["feature"])
        ),
    )
    log_odds = aggregate("terms", lit(model.intercept), lambda acc, term: acc + term)
    return (
        model.feature_terms(data)
        .select(
            APPLICANT_ID,
            sigmoid(log_odds).alias(SCORE),
            sort_array(reasons).alias("reasons"),
        )
        .select(
            APPLICANT_ID, SCORE, posexplode_outer("reasons").alias("place", "reason")
        )
        .select(
            APPLICANT_ID,
            "reason.feature",
            (0 - col("reason.relief")).alias("contribution"),
            (col("place") + 1).alias("reason_rank"),
            lit(base_log_odds).alias("base_log_odds"),
            SCORE,
        )
    )
