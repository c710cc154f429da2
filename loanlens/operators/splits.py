"""Deterministic random splits with exact sizes and class proportions.

Applicants are ordered by a hash of their id, the seed and the split's purpose. Assignments
therefore do not depend on row order or partitioning, and splits made for different purposes are
independent. ``randomSplit`` and ``sampleBy`` would give only approximate sizes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from loanlens.columns import APPLICANT_ID, FOLD, LABEL, ROLE
from loanlens.operators.lookups import collect_bounded
from loanlens.operators.ordering import with_rank

SEED = 42
HOLDOUT_SHARE = Fraction(1, 5)
EARLY_STOPPING_SHARE = Fraction(1, 10)
TUNING_SAMPLE_SIZE = 120_000
MODEL_FOLDS = 3
_MAX_CLASSES = 100


def random_order(seed: int, purpose: str) -> list[Column]:
    """Return sort keys that put applicants in a deterministic pseudo-random order."""
    return [xxhash64(lit(f"{purpose}:{seed}"), col(APPLICANT_ID)), col(APPLICANT_ID)]


def allocate_proportionally(sample_size: int, class_sizes: Mapping) -> dict:
    """Allocate ``sample_size`` in proportion to class size, using the largest remainder method."""
    total = sum(class_sizes.values()) or 1
    quotas = {label: sample_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes, key=lambda label: -(sample_size * class_sizes[label] % total)
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    labelled_df: DataFrame,
    split_sizes: Mapping[str, Fraction | int],
    default_role: str,
    seed: int = SEED,
    purpose: str = "holdout",
) -> DataFrame:
    """Return each applicant's id, label and ``split_role``, stratified by label.

    The splits in ``split_sizes`` are sampled in order, without replacement. A size is either a
    fraction of the remaining rows (rounded up) or a fixed count (capped at the remaining rows).
    Appending a split never changes an earlier one. Unassigned rows get ``default_role``.
    """
    ranked_df = with_rank(
        labelled_df.select(APPLICANT_ID, LABEL), random_order(seed, purpose), by=[LABEL]
    )
    counts = collect_bounded(
        ranked_df.groupBy(LABEL).count(), _MAX_CLASSES, "label values"
    )
    class_sizes = dict(sorted(counts, key=str))
    remaining = dict(class_sizes)
    role = when(lit(False), default_role)
    for name, size in split_sizes.items():
        available = sum(remaining.values())
        sample_size = (
            math.ceil(available * size)
            if isinstance(size, Fraction)
            else min(available, size)
        )
        for label, quota in allocate_proportionally(sample_size, remaining).items():
            remaining[label] -= quota
            max_rank = class_sizes[label] - remaining[label]
            role = role.when(
                col(LABEL).eqNullSafe(label) & (col("rank") <= max_rank), name
            )
    return ranked_df.select(
        APPLICANT_ID, LABEL, role.otherwise(default_role).alias(ROLE)
    )


def stratified_folds(
    labelled_df: DataFrame,
    num_folds: int,
    purpose: str,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add a 1-based ``fold`` column, assigned round-robin.

    Within each group, fold sizes differ by at most one, both overall and per class.
    """
    ranked_df = with_rank(labelled_df, [LABEL, *random_order(seed, purpose)], by)
    return ranked_df.select(
        *labelled_df.columns, expr(f"int((rank - 1) % {num_folds} + 1)").alias(FOLD)
    )


def random_sample(
    df: DataFrame, size: int, purpose: str, seed: int = SEED
) -> DataFrame:
    """Return an unstratified sample of exactly ``size`` applicants, or all if there are fewer.

    Hashes are uniform, so prefiltering on a hash threshold leaves only about twice ``size`` rows
    to sort. The probability that too few rows pass the filter is below e^-50.
    """
    sort_keys = random_order(seed, purpose)
    fraction = min(Fraction(2 * size + 100, df.count() or 1), 1)
    return (
        df.where(sort_keys[0] <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(*sort_keys)
        .limit(size)
    )


def holdout_split(labelled_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the 80/20 split into 'development' and 'holdout' shared by all models."""
    return stratified_split(
        labelled_df, {"holdout": HOLDOUT_SHARE}, "development", seed
    )


def early_stopping_split(labelled_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Keep the shared holdout and split development rows 90/10 into 'fit' and 'early_stopping'."""
    split_sizes = {"holdout": HOLDOUT_SHARE, "early_stopping": EARLY_STOPPING_SHARE}
    return stratified_split(labelled_df, split_sizes, "fit", seed)


def tuning_folds(
    development_df: DataFrame,
    sample_size: int = TUNING_SAMPLE_SIZE,
    num_folds: int = MODEL_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the id and ``fold`` for a stratified sample of development applicants."""
    split_df = stratified_split(
        development_df, {"sample": sample_size}, "unused", seed, "tuning sample"
    )
    sample_df = split_df.where(col(ROLE) == "sample").drop(ROLE)
    return stratified_folds(sample_df, num_folds, "tuning folds", seed=seed).drop(LABEL)
