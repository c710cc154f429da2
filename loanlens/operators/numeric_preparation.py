"""Median imputation, missing indicators and standardisation of numeric linear model features."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, transform, when, zip_with

from loanlens.functions.aggregates import alias_with_prefix, sum_or_zero
from loanlens.functions.literals import array_literal
from loanlens.functions.numeric import safe_ratio
from loanlens.operators.lookups import collect_bounded, create_local_df
from loanlens.operators.model_input import NUMERIC, ModelInput
from loanlens.operators.ordering import with_running_totals
from loanlens.sources import filesystem

INDICATOR_PREFIX = "missingindicator_"


@dataclass(frozen=True)
class PreparedColumn:
    """One model input: an imputed feature, or its missing indicator if ``fill_value`` is None."""

    feature: str
    source_index: int
    missing_count: int
    fill_value: float | None
    mean_value: float
    scale_value: float


@dataclass(frozen=True)
class NumericPreparation:
    """Imputation and scaling parameters fitted on the training set and applied row by row."""

    columns: list[PreparedColumn]

    @classmethod
    def fit(cls, train: ModelInput, at_most: float = math.inf) -> NumericPreparation:
        """Fit exact medians, missing indicators, and population means and standard deviations.

        ``at_most`` is an upper bound on the row count. It can reduce the number of Spark jobs but
        does not affect the result.
        """
        names = train.roles.numeric
        stats_rows = collect_bounded(
            _compute_observed_statistics(train, at_most), len(names), "features"
        )
        stats_by_index = {row.feature_index: row for row in stats_rows}
        imputed, indicators = [], []
        for index, name in enumerate(names):
            stats = stats_by_index.get(index, Row(missing=0, present=0, median=None))
            imputed.append(_build_imputed_column(name, index, stats))
            if stats.missing:
                indicators.append(_build_indicator_column(name, index, stats))
        return cls(imputed + indicators)

    @property
    def names(self) -> list[str]:
        """The output feature names, in the order of :meth:`scaled_values`."""
        return [column.feature for column in self.columns]

    def scaled_values(self) -> Column:
        """Return a model input row's prepared columns as an array of non-null doubles."""
        column_params = array_literal(
            [asdict(column) for column in self.columns],
            "struct<source_index int, fill_value double, mean_value double, scale_value double>",
        )

        def scale(params: Column) -> Column:
            value = col(NUMERIC)[params["source_index"]]
            fill_value = params["fill_value"]
            indicator = value.isNull().cast("double")
            unscaled = when(fill_value.isNull(), indicator).otherwise(
                coalesce(value, fill_value)
            )
            return (unscaled - params["mean_value"]) / params["scale_value"]

        return transform(column_params, scale)

    def scaled_matrix(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute :meth:`scaled_values` for a NumPy batch inside a task; NaN marks missing inputs.

        Features with the same missingness pattern have identical indicators, which are
        deduplicated. Returns the matrix and each prepared column's index into it.
        """
        features = np.ascontiguousarray(values.T, float)
        missing_mask = np.isnan(features)
        scaled = np.empty((len(self.columns), len(values)))
        index_by_key, column_indices = {}, []
        for column in self.columns:
            value = features[column.source_index]
            is_missing = missing_mask[column.source_index]
            is_indicator = column.fill_value is None
            source_key = is_missing.tobytes() if is_indicator else column.source_index
            key = source_key, column.mean_value, column.scale_value
            if key not in index_by_key:
                index_by_key[key] = len(index_by_key)
                unscaled = (
                    is_missing
                    if is_indicator
                    else np.where(is_missing, column.fill_value, value)
                )
                np.divide(
                    unscaled - column.mean_value,
                    column.scale_value,
                    out=scaled[index_by_key[key]],
                )
            column_indices.append(index_by_key[key])
        return scaled[: len(index_by_key)].T, np.array(column_indices, int)

    def weighted_terms(self, weights: Sequence[float]) -> Column:
        """Multiply :meth:`scaled_values` by ``weights``, combined into one term per feature."""
        terms = defaultdict(lambda: {"slope": 0.0, "if_missing": 0.0, "mean": 0.0})
        for column, weight in zip(self.columns, weights, strict=True):
            term, slope = terms[column.source_index], weight / column.scale_value
            term["mean"] += slope * column.mean_value
            term["if_missing"] += slope * (
                1 if column.fill_value is None else column.fill_value
            )
            term["slope"] += 0 if column.fill_value is None else slope

        def evaluate_term(value: Column, term: Column) -> Column:
            return coalesce(value * term["slope"], term["if_missing"]) - term["mean"]

        term_schema = "struct<slope: double, if_missing: double, mean: double>"
        return zip_with(
            NUMERIC, array_literal(terms.values(), term_schema), evaluate_term
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame with one row per prepared column."""
        rows = [
            (c.feature, c.missing_count, c.fill_value, c.mean_value, c.scale_value)
            for c in self.columns
        ]
        params_schema = "fill_value double, mean_value double, scale_value double"
        return create_local_df(
            spark, rows, f"feature string, missing_count bigint, {params_schema}"
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the fitted parameters to a directory as JSON."""
        filesystem.write_json(spark, f"{directory}/numeric.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> NumericPreparation:
        """Load the parameters written by :meth:`save`."""
        params = filesystem.read_json(spark, f"{directory}/numeric.json")
        return cls([PreparedColumn(**column) for column in params["columns"]])


def _compute_observed_statistics(train: ModelInput, at_most: float) -> DataFrame:
    """Compute each feature's exact median, mean and sum of squared deviations, ignoring nulls.

    Spark's built-in ``median`` collects all values of a feature in one task. Running totals over
    the distinct values locate the median across partitions instead.
    """
    value = col("value").cast("double")
    value_counts = (
        train.numbers()
        .groupBy("feature_index", "value")
        .agg(
            *alias_with_prefix(
                rows=count("*"), present=count("value"), amount=sum_or_zero(value)
            )
        )
    )
    cumulative_df = with_running_totals(
        value_counts,
        ["present", "amount"],
        ["value"],
        by=["feature_index"],
        at_most=at_most,
    )
    twice_running_count = 2 * col("running_present")
    non_null_count = col("total_present")
    lower_median = F.min(when(twice_running_count >= non_null_count, value))
    upper_median = F.min(when(twice_running_count > non_null_count, value))
    mean = safe_ratio("total_amount", non_null_count)
    return cumulative_df.groupBy("feature_index").agg(
        *alias_with_prefix(
            present=F.sum("present"),
            missing=F.sum("rows") - F.sum("present"),
            median=(lower_median + upper_median) / 2,
            mean=F.max(mean),
            squares=F.sum(col("present") * F.pow(value - mean, 2)),
            constant=F.min(value) == F.max(value),
        )
    )


def _build_imputed_column(name: str, index: int, stats: Row) -> PreparedColumn:
    fill_value = stats.median or 0.0
    if not stats.present or stats.constant:
        return PreparedColumn(name, index, stats.missing, fill_value, fill_value, 1.0)
    row_count = stats.present + stats.missing
    mean = (stats.present * stats.mean + stats.missing * fill_value) / row_count
    between_group_ss = (
        stats.present * stats.missing / row_count * (stats.mean - fill_value) ** 2
    )
    stddev = math.sqrt((stats.squares + between_group_ss) / row_count)
    return PreparedColumn(name, index, stats.missing, fill_value, mean, stddev)


def _build_indicator_column(name: str, index: int, stats: Row) -> PreparedColumn:
    missing_rate = stats.missing / (stats.present + stats.missing)
    stddev = math.sqrt(missing_rate * (1 - missing_rate)) or 1.0
    return PreparedColumn(
        INDICATOR_PREFIX + name, index, stats.missing, None, missing_rate, stddev
    )
