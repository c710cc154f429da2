"""Ordinal and one-hot encoding of categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    expr,
    lit,
)

from loanlens.functions.literals import array_literal, typed_array, quoted
from loanlens.operators.lookups import lookup_join, collect_bounded
from loanlens.operators.model_input import (
    CATEGORICAL,
    ModelInput,
    feature_name_from_index,
)
from loanlens.operators.ordering import with_rank
from loanlens.sources import filesystem

UNSEEN_CODE = -1
INLINE_LEVELS = 256  # Features with higher cardinality are encoded with a join


@dataclass(frozen=True)
class Vocabulary:
    """The categorical levels seen in training, kept in a DataFrame to support any cardinality.

    Each level has a zero-based ``code`` within its feature.
    """

    features: list[str]
    levels: DataFrame

    @classmethod
    def fit(cls, train: ModelInput) -> Vocabulary:
        """Index all levels of each categorical feature in code point order, with no frequency cut-off."""
        return cls.ranked(train.roles.categorical, train.levels().distinct(), ["level"])

    @classmethod
    def ranked(
        cls, features: list[str], levels_df: DataFrame, order_by: Sequence[str]
    ) -> Vocabulary:
        """Assign codes in ``order_by`` order, given one row per ``feature_index`` and ``level``."""
        ranked_df = with_rank(
            levels_df, order_by, by=["feature_index"], size="level_count"
        )
        code = expr("int(rank - 1) AS code")
        columns = [
            "feature_index",
            feature_name_from_index(features),
            "level",
            code,
            "level_count",
        ]
        return cls(features, ranked_df.select(columns))

    @cached_property
    def _summary(self) -> tuple[list[int], list[list[str]]]:
        """Each feature's cardinality and its first ``INLINE_LEVELS`` levels, ordered by code."""
        inline_levels_df = self.levels.where(col("code") < INLINE_LEVELS)
        rows = collect_bounded(
            inline_levels_df, INLINE_LEVELS * len(self.features), "levels"
        )
        counts = [0] * len(self.features)
        inline_levels = [[] for _ in self.features]
        for row in sorted(rows, key=lambda row: row.code):
            counts[row.feature_index] = row.level_count
            inline_levels[row.feature_index].append(row.level)
        return counts, inline_levels

    @property
    def _first_slots(self) -> list[int]:
        return list(accumulate(self._summary[0], initial=0))

    @property
    def slot_count(self) -> int:
        """The total number of levels across all features."""
        return self._first_slots[-1]

    def slots(self) -> DataFrame:
        """Return ``levels`` with a ``slot`` column: the zero-based one-hot index across all features."""
        offset = array_literal(self._first_slots, "int")[col("feature_index")]
        return self.levels.withColumn("slot", offset + col("code"))

    def with_codes(self, data: ModelInput) -> DataFrame:
        """Add an ordinal code column for each feature, using -1 for unseen levels."""
        df, codes = data.rows, {}
        for index, (name, count, inline_levels) in enumerate(
            zip(self.features, *self._summary)
        ):
            level = col(CATEGORICAL)[index]
            if count <= INLINE_LEVELS:
                position = array_position(array_literal(inline_levels, "string"), level)
                codes[name] = (position - 1).cast("int")
            else:
                lookup_df = self.levels.where(col("feature_index") == index)
                lookup_df = lookup_df.select("level", "code").toDF("_level", name)
                df = lookup_join(
                    df.withColumn("_level", level), lookup_df, ["_level"], "left"
                )
                df, codes[name] = df.drop("_level"), coalesce(
                    quoted(name), lit(UNSEEN_CODE)
                )
        return df.withColumns(codes)

    def feature_slots(self) -> Column:
        """Return each feature's one-hot slot, or null if unseen. Requires :meth:`with_codes`."""
        slots = [
            f"if({quoted(name)} = {UNSEEN_CODE}, NULL, {quoted(name)} + {offset})"
            for name, offset in zip(self.features, self._first_slots)
        ]
        return typed_array(slots, "int")

    def active_slots(self) -> Column:
        """Return the row's slots in ascending order, omitting unseen levels. Requires :meth:`with_codes`."""
        return array_compact(self.feature_slots())

    def save(self, folder: str) -> None:
        """Write the feature names and the levels, with their codes and slots, to ``folder``."""
        self.slots().write.parquet(f"{folder}/levels.parquet")
        filesystem.write_json(
            self.levels.sparkSession, f"{folder}/categorical.json", self.features
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vocabulary:
        """Load a vocabulary written by :meth:`save`."""
        features = filesystem.read_json(spark, f"{folder}/categorical.json")
        return cls(
            features, spark.read.parquet(f"{folder}/levels.parquet").drop("slot")
        )
