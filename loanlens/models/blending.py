"""Blend model scores with a logistic regression on their out-of-fold log odds."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
    zip_with,
)

from loanlens.columns import APPLICANT_ID, COHORT, LABEL, MODEL, SCORE
from loanlens.functions.aggregates import alias_with_prefix
from loanlens.functions.literals import array_literal
from loanlens.functions.numeric import clipped_logit, sigmoid
from loanlens.models.ridge import fit_ridge_logistic
from loanlens.operators.comparison import MAX_MODELS
from loanlens.operators.lookups import collect_bounded
from loanlens.operators.scores import (
    filter_cohort,
    is_binary_label,
    filter_labelled_scores,
    filter_valid_scores,
)
from loanlens.session import checkpoint
from loanlens.sources import filesystem

SCORED_COHORTS = ("holdout", "test")


def _group_scores_by_applicant(scores: DataFrame) -> DataFrame:
    """Return each applicant's ``log_odds`` by model and their label (null if labels conflict)."""
    label = when(is_binary_label(), col(LABEL))
    log_odds = collect_list(struct(MODEL, clipped_logit(col(SCORE))))
    return scores.groupBy(COHORT, APPLICANT_ID).agg(
        when(F.min(label) == F.max(label), F.min(label)).alias(LABEL),
        map_from_entries(log_odds).alias("log_odds"),
    )


def _impute_log_odds(fill_values: dict[str, float]) -> Column:
    return zip_with(
        array_literal(fill_values, "string"),
        array_literal(fill_values.values(), "double"),
        lambda model_name, fill_value: coalesce(
            try_element_at("log_odds", model_name), fill_value
        ),
    )


@dataclass(frozen=True)
class BlendModel:
    """A blend with a weight for each base model and the log odds to impute for missing scores."""

    fill_values: dict[str, float]
    weights: list[float]
    intercept: float
    fit_rows: int

    @classmethod
    def fit(cls, scores: DataFrame) -> BlendModel:
        """Fit on development applicants that are not in any model's holdout or test cohort.

        Conflicting labels are excluded. The blend is empty unless both classes are present.
        """
        excluded_ids = scores.where(col(COHORT).isin(*SCORED_COHORTS)).select(
            APPLICANT_ID
        )
        development_df = _group_scores_by_applicant(
            filter_labelled_scores(filter_cohort(scores, "development"))
        )
        train_df = checkpoint(
            development_df.dropna(subset=LABEL).join(
                excluded_ids, APPLICANT_ID, "left_anti"
            )
        )
        row_count, class_count = train_df.agg(count("*"), count_distinct(LABEL)).first()
        if class_count < 2:
            return cls({}, [], 0.0, row_count)
        means = train_df.select(explode("log_odds")).groupBy("key").avg("value")
        fill_values = dict(sorted(collect_bounded(means, MAX_MODELS, "models")))
        inputs = train_df.select(LABEL, _impute_log_odds(fill_values).alias("numbers"))
        return cls(fill_values, *fit_ridge_logistic(inputs), row_count)

    def score(self, scores: DataFrame) -> DataFrame:
        """Return the label, ``member_count`` and blended score per holdout and test applicant."""
        is_blend_input = col(COHORT).isin(*SCORED_COHORTS) & col(MODEL).isin(
            list(self.fill_values)
        )
        weights = array_literal(self.weights, "double")
        terms = zip_with(
            _impute_log_odds(self.fill_values),
            weights,
            lambda value, weight: value * weight,
        )
        log_odds = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        output_columns = alias_with_prefix(
            member_count=size("log_odds"), **{SCORE: sigmoid(log_odds)}
        )
        applicants = _group_scores_by_applicant(
            filter_valid_scores(scores).where(is_blend_input)
        )
        return applicants.select(COHORT, APPLICANT_ID, LABEL, *output_columns)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the base model names, fill values and weights."""
        filesystem.write_json(spark, f"{directory}/blend.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> BlendModel:
        """Load a model written by :meth:`save`."""
        return cls(**filesystem.read_json(spark, f"{directory}/blend.json"))
