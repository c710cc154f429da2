"""Quality rules with thresholds calibrated to bound the false rejection rate of good documents.

Each rule has a fixed grid of candidate cutoffs. Per stratum, an exact binomial test on the
labelled good documents certifies the cutoffs whose false rejection rate is below the rule's
``risk``. Stricter cutoffs reject everything looser ones do, so each grid is a fixed-sequence test
and needs no correction, while a Bonferroni correction covers all strata and rules. At the chosen
confidence level, no stratum's false rejection rate exceeds the sum of the rules' risks.

The labelled documents are a holdout set: neither the signals nor the grids are fitted to them. The
guarantee assumes that they are a random sample of their stratum.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    log1p,
    map_from_entries,
    rank,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from loanlens.functions.literals import array_literal
from loanlens.llm.quality_signals import compute_quality_signals
from loanlens.operators.lookups import lookup_join
from loanlens.session import checkpoint_to_parquet

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document if the SQL expression ``signal`` exceeds the chosen cutoff."""

    name: str
    signal: str
    strictest: float
    loosest: float
    risk: float
    steps: int = 50

    def cutoffs(self) -> list[float]:
        """Return evenly spaced candidate cutoffs, from strictest to loosest."""
        step = (self.loosest - self.strictest) / (self.steps - 1)
        return [self.strictest + i * step for i in range(self.steps)]


RULES = (
    QualityRule("symbols", "n_symbols / n_words", 0.02, 1.0, risk=0.04),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.02, 1.0, risk=0.01),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.01, 0.5, risk=0.01),
    QualityRule("long_words", "word_chars / n_words", 5.0, 29.5, risk=0.01),
    QualityRule("short_words", "n_words / word_chars", 0.2, 1.0, risk=0.01),
)


def binomial_tail(failures: Column, trials: Column, rate: Column) -> Column:
    """Return the exact binomial CDF at ``failures``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + log((trials - k + 1) / k * rate / (1 - rate))
        total = greatest(acc["total"], term) + log1p(exp(-F.abs(acc["total"] - term)))
        return struct(term.alias("term"), total.alias("total"))

    log_p_zero = trials * log1p(-rate)
    failure_counts = array_remove(sequence(lit(0), failures), 0)
    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    return exp(aggregate(failure_counts, initial, add_term)["total"])


def _count_rejections(holdout_df: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Count good, rejected good and rejected bad documents per stratum, rule and cutoff."""
    rule_structs = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.risk).alias("risk"),
            expr(rule.signal).cast("double").alias("value"),
            array_literal(rule.cutoffs(), "double").alias("cutoffs"),
        )
        for rule in rules
    ]
    trials_df = holdout_df.select("stratum", "is_good", inline(array(*rule_structs)))
    trials_df = trials_df.withColumn("cutoff", explode("cutoffs"))
    return trials_df.groupBy("stratum", "rule", "risk", "cutoff").agg(
        expr("count_if(is_good) AS good"),
        expr("count_if(value > cutoff AND is_good) AS good_rejected"),
        expr("count_if(value > cutoff AND NOT is_good) AS bad_rejected"),
    )


def select_cutoffs(
    signals_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Select at most one ``cutoff`` per ``stratum`` and ``rule``, with its counts and p-value.

    ``labels_df`` has ``doc_id`` and ``quality`` (1 is good). Null labels are ignored, and a
    document with conflicting labels counts as good. The median of the certified cutoffs with the
    fewest misclassifications is selected. A rule is disabled in a stratum where it would not reduce
    errors, or where there are too few labels to certify a cutoff. Null is a valid stratum.
    """
    labels_df = labels_df.dropna(subset="quality").groupBy("doc_id")
    holdout_df = signals_df.where(~expr(BASE_FAILURE_CONDITION)).join(
        labels_df.agg(expr("bool_or(quality = 1) AS is_good")), "doc_id"
    )
    candidates_df = checkpoint_to_parquet(
        _count_rejections(holdout_df.distinct(), rules), "cutoff-candidates"
    )
    num_grids = max(1, candidates_df.select("stratum", "rule").distinct().count())
    # Skip the CDF at or above the expected number of failures, where it is at least 0.5.
    tail_probability = binomial_tail(col("good_rejected"), col("good"), col("risk"))
    p_value = when(expr("good_rejected < good * risk"), tail_probability).otherwise(1.0)
    certified_df = candidates_df.withColumn("p_value", p_value).where(
        (col("p_value") <= (1 - confidence) / num_grids)
        & expr("bad_rejected > good_rejected")
    )
    rule_window = Window.partitionBy("stratum", "rule")
    error_rank = rank().over(rule_window.orderBy(expr("good_rejected - bad_rejected")))
    best_df = certified_df.withColumn("merit", error_rank).where("merit = 1")
    row_num = row_number().over(rule_window.orderBy("cutoff"))
    is_median = row_num == floor(count("*").over(rule_window) / 2) + 1
    return (
        best_df.withColumn("is_middle", is_median)
        .where("is_middle")
        .drop("merit", "is_middle")
    )


def apply_cutoffs(
    signals_df: DataFrame, cutoffs_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags and a ``failed_rules`` array of rule names.

    The base rule takes precedence: it rejects texts under 50 words, including null and empty ones,
    and texts in which over half the words are in repeated trigrams. A value equal to a cutoff
    passes.
    """
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff")))
    stratum_cutoffs_df = cutoffs_df.groupBy("stratum").agg(cutoff_map.alias("cutoffs"))
    joined_df = lookup_join(signals_df, stratum_cutoffs_df, ["stratum"], "left")
    base_failed = expr(BASE_FAILURE_CONDITION)
    failures = [
        when(~base_failed & (expr(rule.signal) > col("cutoffs")[rule.name]), rule.name)
        for rule in rules
    ]
    failed_rules = array_compact(array(*failures))
    return joined_df.select(
        *signals_df.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def evaluate_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    stratum: Column | str = "lang",
    rules: Sequence[QualityRule] = RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute signals once, select cutoffs on the labelled documents, and apply them to all."""
    signals_df = checkpoint_to_parquet(
        compute_quality_signals(docs_df, stratum), "quality-signals"
    )
    return apply_cutoffs(
        signals_df, select_cutoffs(signals_df, labels_df, rules, confidence), rules
    )
