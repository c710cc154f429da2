"""Pearson correlation for every pair of numeric features, using pairwise-complete observations.

MLlib's correlation does not support missing values, and exploding to one row per applicant and
pair would multiply the row count by 16,000. Instead, each task uses matrix products to reduce its
partition to a few moments per pair, and only those are shuffled and merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, sqrt, try_divide

from loanlens.functions.aggregates import alias_with_prefix, coalesce_zero
from loanlens.functions.numeric import clip
from loanlens.operators.lookups import create_local_df
from loanlens.operators.model_input import NUMERIC, ModelInput
from loanlens.session import ship_package

_MIN_RETAINED_FRACTION = (
    1e-4  # Fraction of a sum of squares that must remain after centring
)
_PAIR_KEYS = ["first", "second"]
_MOMENTS_SCHEMA = (
    "first long, second long, rows double, first_mean double, second_mean double, "
    "first_squares double, second_squares double, products double"
)


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry (i, j) describes feature i over rows that also have feature j."""

    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> _Moments:
        finite_mask = np.isfinite(values).astype(float)
        col_means = np.nansum(values, axis=0) / np.maximum(finite_mask.sum(axis=0), 1)
        deviations = np.nan_to_num(values - col_means)
        counts = finite_mask.T @ finite_mask
        sums = deviations.T @ finite_mask
        shift = sums / np.maximum(counts, 1)
        raw_squares = np.square(deviations).T @ finite_mask
        squares = raw_squares - sums * shift
        products = deviations.T @ deviations - sums * shift.T
        moments = cls(counts, col_means[:, None] + shift, squares, products)
        # Recompute pairs with catastrophic cancellation: their shared rows are far from the column mean.
        is_unstable = (squares <= _MIN_RETAINED_FRACTION * raw_squares) & (
            raw_squares > 0
        )
        for pair in np.argwhere(np.triu(is_unstable | is_unstable.T, 1)):
            moments._recompute(pair, values[:, pair])
        return moments

    def _recompute(self, pair: np.ndarray, values: np.ndarray) -> None:
        complete_rows = values[np.isfinite(values).all(axis=1)]
        symmetric_idx = (pair, pair[::-1])
        self.mean[symmetric_idx] = complete_rows.mean(axis=0)
        deviations = complete_rows - self.mean[symmetric_idx]
        self.squares[symmetric_idx] = np.square(deviations).sum(axis=0)
        self.products[symmetric_idx] = deviations.prod(axis=1).sum()

    def merged(self, other: _Moments) -> _Moments:
        counts = self.rows + other.rows
        weight = other.rows / np.maximum(counts, 1)
        delta = other.mean - self.mean
        return _Moments(
            counts,
            np.where(self.rows > 0, self.mean + delta * weight, other.mean),
            self.squares + other.squares + delta * delta * self.rows * weight,
            self.products + other.products + delta * delta.T * self.rows * weight,
        )


def _compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_batch_moments(batch: pa.RecordBatch) -> _Moments:
        values = batch[NUMERIC].flatten().to_numpy(zero_copy_only=False)
        return _Moments.of(
            values.astype(float).reshape(len(batch), len(values) // len(batch))
        )

    batch_moments = map(compute_batch_moments, filter(len, batches))
    if initial := next(batch_moments, None):
        counts, mean, squares, products = reduce(
            _Moments.merged, batch_moments, initial
        )
        pairs = np.nonzero(np.triu(counts, 1))
        moments = [
            matrix[pairs]
            for matrix in (counts, mean, mean.T, squares, squares.T, products)
        ]
        yield pa.record_batch(
            [*pairs, *moments], [c.split()[0] for c in _MOMENTS_SCHEMA.split(",")]
        )


def compute_feature_correlations(data: ModelInput) -> DataFrame:
    """Return ``pair_count`` and ``correlation`` for each pair of numeric features.

    The two features of a pair are in name order. The correlation is null if either has at most one
    distinct value on the rows where both are present.
    """
    spark = data.rows.sparkSession
    count = col("rows")
    ship_package(spark)
    moments_df = data.rows.select(NUMERIC).mapInArrow(
        _compute_pairwise_moments, _MOMENTS_SCHEMA
    )
    # Centre on one of the partition means so that a constant feature has a variance of exactly 0.
    ref_means = {
        key: max_by(f"{key}_mean", count).over(Window.partitionBy(_PAIR_KEYS))
        for key in _PAIR_KEYS
    }
    moments_df = moments_df.withColumns(
        {f"{key}_gap": col(f"{key}_mean") - ref_means[key] for key in _PAIR_KEYS}
    )

    def merge_comoments(moment_col: str, left: str, right: str):
        deltas = col(f"{left}_gap"), col(f"{right}_gap")
        correction = F.sum(count * deltas[0]) * F.sum(count * deltas[1]) / F.sum(count)
        return F.sum(moment_col) + (F.sum(count * deltas[0] * deltas[1]) - correction)

    norms = [sqrt(merge_comoments(f"{key}_squares", key, key)) for key in _PAIR_KEYS]
    pearson = try_divide(merge_comoments("products", *_PAIR_KEYS), norms[0] * norms[1])
    correlations_df = moments_df.groupBy(_PAIR_KEYS).agg(
        *alias_with_prefix(
            pair_count=F.sum(count).cast("long"), correlation=clip(pearson, -1.0, 1.0)
        )
    )
    pairs = combinations(enumerate(name.lower() for name in data.roles.numeric), 2)
    pair_rows = [
        (i, j, *sorted([name_i, name_j])) for (i, name_i), (j, name_j) in pairs
    ]
    schema = "first long, second long, first_feature string, second_feature string"
    all_pairs_df = create_local_df(spark, pair_rows, schema).join(
        correlations_df, _PAIR_KEYS, "left"
    )
    return all_pairs_df.withColumn("pair_count", coalesce_zero("pair_count")).drop(
        *_PAIR_KEYS
    )
