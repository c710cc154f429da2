"""Clean the feature matrix and convert it to the input format shared by all models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer, transform, when

from loanlens.columns import APPLICANT_ID, LABEL, SPLIT
from loanlens.errors import DataQualityError
from loanlens.functions.literals import array_literal, typed_array, quoted
from loanlens.functions.numeric import clip, is_finite
from loanlens.operators.lookups import create_local_df
from loanlens.session import checkpoint

NUMERIC = "numeric_values"
CATEGORICAL = "categorical_values"
NON_FEATURE_COLUMNS = (APPLICANT_ID, LABEL, SPLIT)

# Placeholder for null categories, and the sentinel values the source uses for missing numbers.
MISSING_LEVEL = "__MISSING__"
SENTINELS = {"days_employed": 365243}

_CATEGORICAL_TYPES = ("string", "boolean")
_FLOAT32_MAX = float(np.finfo(np.float32).max)


def feature_names(matrix: DataFrame) -> list[str]:
    """Return the feature column names in schema order."""
    return [name for name in matrix.columns if name not in NON_FEATURE_COLUMNS]


@dataclass(frozen=True)
class FeatureRoles:
    """Numeric and categorical feature names, each in schema order."""

    numeric: list[str]
    categorical: list[str]

    @classmethod
    def of(cls, matrix: DataFrame) -> FeatureRoles:
        """Infer roles from dtypes: strings and booleans are categorical; 0/1 flags are numeric."""
        dtypes = dict(matrix.dtypes)
        names = feature_names(matrix)
        return cls(
            numeric=[name for name in names if dtypes[name] not in _CATEGORICAL_TYPES],
            categorical=[name for name in names if dtypes[name] in _CATEGORICAL_TYPES],
        )

    @property
    def names(self) -> list[str]:
        """All feature names, numeric first."""
        return self.numeric + self.categorical


@dataclass(frozen=True)
class ModelInput:
    """Cleaned rows, with the features packed into ``numeric_values`` and ``categorical_values``.

    Using two array columns keeps query plans small and within whole-stage codegen limits for any
    number of features. ``roles`` gives the feature name at each array index.
    """

    rows: DataFrame
    roles: FeatureRoles

    @property
    def other_columns(self) -> list[str]:
        """The non-feature columns, such as the id and the label."""
        return [
            name for name in self.rows.columns if name not in (NUMERIC, CATEGORICAL)
        ]

    def with_rows(self, df: DataFrame) -> ModelInput:
        """Return a copy with the given rows and the same feature roles."""
        return replace(self, rows=df)

    def where(self, condition: Column | str) -> ModelInput:
        """Filter the rows by a condition."""
        return self.with_rows(self.rows.where(condition))

    def joined(self, other_df: DataFrame, how: str = "inner") -> ModelInput:
        """Join a narrow DataFrame that has one row per applicant.

        The optimizer estimates an array's size as a single value and might broadcast the
        features, so a sort-merge join is forced.
        """
        return self.with_rows(self.rows.join(other_df.hint("merge"), APPLICANT_ID, how))

    def checkpointed(self) -> ModelInput:
        """Checkpoint the rows to avoid recomputation in steps that read them several times."""
        return self.with_rows(checkpoint(self.rows))

    def numbers(self, *keep_cols: Column | str) -> DataFrame:
        """Explode to one ``feature_index``, ``value`` row per applicant and numeric feature."""
        return self._unpacked(NUMERIC, "value", keep_cols)

    def levels(self, *keep_cols: Column | str) -> DataFrame:
        """Explode to one ``feature_index``, ``level`` row per applicant and categorical feature."""
        return self._unpacked(CATEGORICAL, "level", keep_cols)

    def _unpacked(
        self, array_col: str, value_col: str, keep_cols: Sequence[Column | str]
    ) -> DataFrame:
        # With plain posexplode, the optimizer adds a size check that builds each array twice.
        exploded_df = self.rows.select(
            *keep_cols, posexplode_outer(array_col).alias("feature_index", value_col)
        )
        return exploded_df.where("feature_index IS NOT NULL")

    def require_roles(self, roles: FeatureRoles) -> None:
        """Raise ``DataQualityError`` unless the features exactly match a fitted model's roles."""
        if roles != self.roles:
            mismatch = (
                sorted(set(roles.names) ^ set(self.roles.names))
                or "their order or types"
            )
            raise DataQualityError(
                f"rows and model differ in these features: {mismatch}"
            )


def feature_name_from_index(names: list[str]) -> Column:
    """Map ``feature_index`` to its ``feature`` name."""
    return array_literal(names, "string")[col("feature_index")].alias("feature")


def reindex_by_feature(metrics_df: DataFrame, names: list[str]) -> DataFrame:
    """Add ``feature`` names by ``feature_index``, with null-filled rows for missing features."""
    schema = "feature_index int, feature string"
    features_df = create_local_df(metrics_df.sparkSession, enumerate(names), schema)
    return features_df.join(metrics_df, "feature_index", "left")


def numeric_cast_sql(
    name: str, dtype: str, sentinels: Mapping[str, float] = SENTINELS
) -> str:
    """Build SQL casting a feature to double: NaN for its sentinel, null for unparseable strings."""
    cast_expr = (
        f"{'try_cast' if dtype == 'string' else 'cast'}({quoted(name)} AS double)"
    )
    if name in sentinels:
        return f"if({cast_expr} = {sentinels[name]}, double('nan'), {cast_expr})"
    return cast_expr


def _to_float32(number: Column) -> Column:
    return when(
        is_finite(number), clip(number, -_FLOAT32_MAX, _FLOAT32_MAX).cast("float")
    )


def cleaning_sql(
    roles: FeatureRoles, sentinels: Mapping[str, float] = SENTINELS
) -> list[str]:
    """Build the SQL equivalent of :func:`clean_features` per feature, for any input type."""
    numeric_exprs = [
        numeric_cast_sql(name, "string", sentinels) for name in roles.numeric
    ]
    return [
        f"if(abs({expr}) < double('inf'), "
        f"float(least(greatest({expr}, {-_FLOAT32_MAX}D), {_FLOAT32_MAX}D)), NULL)"
        for expr in numeric_exprs
    ] + [
        f"if(typeof({quoted(name)}) = 'boolean', {category_level_sql(name, 'boolean')}, "
        f"{category_level_sql(name, 'string')})"
        for name in roles.categorical
    ]


def category_level_sql(name: str, dtype: str) -> str:
    """Build SQL for a category level: the exact string, 'True' or 'False', or ``MISSING_LEVEL``."""
    string_expr = f"string({quoted(name)})"
    return f"coalesce({f'initcap({string_expr})' if dtype == 'boolean' else string_expr}, '{MISSING_LEVEL}')"


def clean_features(
    matrix: DataFrame,
    roles: FeatureRoles | None = None,
    sentinels: Mapping[str, float] = SENTINELS,
) -> ModelInput:
    """Clean features row by row. Nothing is fitted, so there is no data leakage between splits.

    Pass a fitted model's ``roles`` to prepare new rows for it; a missing feature column then
    raises ``DataQualityError``.
    """
    roles = roles or FeatureRoles.of(matrix)
    dtypes = dict(matrix.dtypes)
    if missing_cols := [name for name in roles.names if name not in dtypes]:
        raise DataQualityError(f"the rows lack these feature columns: {missing_cols}")
    numeric_exprs = [
        numeric_cast_sql(name, dtypes[name], sentinels) for name in roles.numeric
    ]
    categorical_exprs = [
        category_level_sql(name, dtypes[name]) for name in roles.categorical
    ]
    cleaned_df = matrix.select(
        *[name for name in NON_FEATURE_COLUMNS if name in dtypes],
        transform(typed_array(numeric_exprs, "double"), _to_float32).alias(NUMERIC),
        typed_array(categorical_exprs, "string").alias(CATEGORICAL),
    )
    return ModelInput(cleaned_df, roles)


def clean_categories(applications: DataFrame) -> ModelInput:
    """Apply :func:`clean_features` to the categorical features only."""
    return clean_features(
        applications, replace(FeatureRoles.of(applications), numeric=[])
    )
