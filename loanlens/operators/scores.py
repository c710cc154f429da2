"""Validation, filtering and risk ranking of scored applicants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr, when

from loanlens.columns import APPLICANT_ID, COHORT, LABEL, SCORE, SCORE_SET_KEYS
from loanlens.functions.aggregates import alias_with_prefix
from loanlens.operators.ordering import with_rank

RANK = "risk_rank"
POPULATION = "population"


def is_probability(col_name: str = SCORE) -> Column:
    """Return true for values in [0, 1] and false otherwise, including for null and NaN."""
    return col(col_name).isNotNull() & col(col_name).between(0.0, 1.0)


def is_binary_label() -> Column:
    """Return true for labels 0 and 1 and false otherwise, including for null."""
    return col(LABEL).isNotNull() & col(LABEL).isin(0, 1)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose score is a valid probability, whether or not they are labelled."""
    return scores.where(is_probability())


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid score and label, as metrics, calibrators and back-tests require."""
    return scores.where(is_probability() & is_binary_label())


def filter_cohort(scores: DataFrame, cohort: str) -> DataFrame:
    """Keep rows in the given cohort."""
    return scores.where(col(COHORT) == cohort)


def score_set_summary(scores: DataFrame) -> DataFrame:
    """Summarise each score set: row, label and valid score counts, mean score and id range."""
    return scores.groupBy(*SCORE_SET_KEYS).agg(
        *alias_with_prefix(
            row_count=count("*"),
            labelled_count=count(LABEL),
            bad_count=count_if(col(LABEL) == 1),
            valid_count=count_if(is_probability()),
            mean_probability=avg(when(is_probability(), col(SCORE))),
            min_id=F.min(APPLICANT_ID),
            max_id=F.max(APPLICANT_ID),
        )
    )


def with_risk_rank(
    scores: DataFrame, by: Sequence[str] = (), score: str = SCORE
) -> DataFrame:
    """Add ``risk_rank`` (1 is riskiest, ties go to the lower id) and the group's ``population``."""
    return with_rank(
        scores, [desc(score), APPLICANT_ID], by, rank=RANK, size=POPULATION
    )


@dataclass(frozen=True)
class RankedScores:
    """Complete groups of scores with precomputed ranks, so that reports can reuse one sort."""

    rows: DataFrame


def ranked_outcomes(
    scores: DataFrame | RankedScores, by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`with_risk_rank` to only the id, label and score, to keep the sort narrow."""
    if isinstance(scores, RankedScores):
        return scores.rows.select(*by, APPLICANT_ID, LABEL, SCORE, RANK, POPULATION)
    return with_risk_rank(scores.select(*by, APPLICANT_ID, LABEL, SCORE), by)


def percentile_rank() -> Column:
    """Return the rank as a fraction of the group size, in (0, 1]."""
    return col(RANK) / col(POPULATION)


def risk_decile() -> Column:
    """Bin ranks into right-closed deciles using integer arithmetic; decile 1 is the riskiest.

    ``ntile`` would assign the remainder rows to the first buckets; this distributes them evenly.
    """
    rank_range = f"greatest({POPULATION} - 1, 1)"
    return expr(
        f"CAST(greatest((10 * ({RANK} - 1) + {rank_range} - 1) DIV {rank_range}, 1) AS int)"
    )


def risk_ranking(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each applicant's rank, percentile and decile within their group."""
    ranked_df = with_risk_rank(scores.select(*by, APPLICANT_ID, SCORE), by)
    quantile_cols = {"percentile_rank": percentile_rank(), "risk_decile": risk_decile()}
    return ranked_df.withColumns(quantile_cols).drop(POPULATION)
