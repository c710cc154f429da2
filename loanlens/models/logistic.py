"""L2-regularized logistic regression, the interpretable baseline model."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, concat, concat_ws, lit, transform

from loanlens.columns import LABEL, SCORE
from loanlens.errors import DataQualityError, SizeLimitExceededError
from loanlens.functions.aggregates import coalesce_zero
from loanlens.functions.literals import array_literal
from loanlens.functions.numeric import sigmoid
from loanlens.models.ridge import fit_ridge_logistic
from loanlens.operators.encoding import Vocabulary
from loanlens.operators.lookups import collect_bounded, create_local_df
from loanlens.operators.model_input import NUMERIC, FeatureRoles, ModelInput
from loanlens.operators.numeric_preparation import NumericPreparation
from loanlens.session import run_in_parallel
from loanlens.sources import filesystem

MAX_INPUTS = 1_000_000  # each input has a coefficient, and all coefficients are sent to every task


@dataclass(frozen=True)
class LogisticDesign:
    """The design matrix layout: standardized numeric features, then one-hot encoded levels."""

    roles: FeatureRoles
    numeric: NumericPreparation
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, train: ModelInput) -> LogisticDesign:
        """Fit medians, scales and category levels on the training data only."""
        if not (row_count := train.rows.count()):
            raise DataQualityError("there are no labelled rows to fit on")
        numeric, vocabulary = run_in_parallel(
            train.rows.sparkSession,
            lambda: NumericPreparation.fit(train, row_count),
            lambda: Vocabulary.fit(train),
        )
        design = cls(train.roles, numeric, vocabulary)
        if design.width > MAX_INPUTS:
            raise SizeLimitExceededError(
                f"the categories need more than {MAX_INPUTS:,} coefficients"
            )
        return design

    @property
    def width(self) -> int:
        """The number of inputs."""
        return len(self.numeric.columns) + self.vocabulary.slot_count

    def names(self) -> list[str]:
        """Return the input names. One-hot inputs are named ``<feature>_<level>``."""
        slots = self.vocabulary.slots().select(
            "slot", concat_ws("_", "feature", "level")
        )
        levels = sorted(collect_bounded(slots, MAX_INPUTS, "levels"))
        return self.numeric.names + [name for _, name in levels]

    def inputs(self, train: ModelInput) -> DataFrame:
        """Select the label, the unscaled numeric features and the active one-hot ``slots``."""
        slots = self.vocabulary.active_slots().alias("slots")
        return self.vocabulary.with_codes(train).select(LABEL, NUMERIC, slots)


@dataclass(frozen=True)
class LogisticModel:
    """Fitted weights together with their feature preprocessing."""

    design: LogisticDesign
    weights: list[float]
    intercept: float

    @classmethod
    def fit(cls, train: ModelInput, penalty: float = 1.0) -> LogisticModel:
        """Minimize the total log loss plus ``penalty`` times half the sum of squared coefficients.

        Classes are not weighted, so scores can be interpreted as probabilities. ``train`` is
        scanned several times, so it should be materialized or checkpointed.
        """
        design = LogisticDesign.fit(train)
        train_df = design.inputs(train)
        slot_count = design.vocabulary.slot_count
        return cls(
            design, *fit_ridge_logistic(train_df, slot_count, penalty, design.numeric)
        )

    @property
    def roles(self) -> FeatureRoles:
        """The features required for scoring."""
        return self.design.roles

    def feature_terms(self, data: ModelInput) -> DataFrame:
        """Replace the features with ``terms``, the amount each feature adds to the log odds."""
        data.require_roles(self.roles)
        numeric = self.design.numeric
        vocabulary = self.design.vocabulary
        slot_weights = array_literal(self.weights[len(numeric.columns) :], "double")
        terms = concat(
            numeric.weighted_terms(self.weights[: len(numeric.columns)]),
            transform(
                vocabulary.feature_slots(),
                lambda slot: coalesce_zero(slot_weights[slot]),
            ),
        )
        return vocabulary.with_codes(data).select(
            *data.other_columns, terms.alias("terms")
        )

    def log_odds(self, data: ModelInput) -> DataFrame:
        """Replace the features with ``log_odds``."""
        log_odds = aggregate("terms", lit(self.intercept), lambda acc, term: acc + term)
        return self.feature_terms(data).withColumn("log_odds", log_odds).drop("terms")

    def score(self, data: ModelInput) -> DataFrame:
        """The rows with ``predicted_probability`` in place of their features."""
        return (
            self.log_odds(data)
            .withColumn(SCORE, sigmoid(col("log_odds")))
            .drop("log_odds")
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per input, ranked by absolute coefficient. The intercept is excluded."""
        pairs = zip(self.design.names(), self.weights, strict=True)
        ranked = sorted(pairs, key=lambda pair: (-abs(pair[1]), pair[0]))
        return create_local_df(
            spark,
            [
                (name, weight, abs(weight), rank)
                for rank, (name, weight) in enumerate(ranked, 1)
            ],
            "feature string, coefficient double, absolute_coefficient double, importance_rank int",
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the preprocessing state and weights to one directory."""
        self.design.numeric.save(spark, directory)
        self.design.vocabulary.save(directory)
        params = {
            "roles": asdict(self.roles),
            "weights": self.weights,
            "intercept": self.intercept,
        }
        filesystem.write_json(spark, f"{directory}/logistic.json", params)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> LogisticModel:
        """Load a model written by :meth:`save`. No training data is needed."""
        params = filesystem.read_json(spark, f"{directory}/logistic.json")
        preprocessors = NumericPreparation.load(spark, directory), Vocabulary.load(
            spark, directory
        )
        design = LogisticDesign(FeatureRoles(**params["roles"]), *preprocessors)
        return cls(design, params["weights"], params["intercept"])
