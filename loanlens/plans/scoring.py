"""Score new applications and assign decisions using a fitted model and stored history features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, when

from loanlens.columns import APPLICANT_ID, SCORE
from loanlens.models.boosting.trees import BoostedModel
from loanlens.models.logistic import LogisticModel
from loanlens.operators.lookups import prefilter_by_ids
from loanlens.operators.matrix import HISTORY_MARTS, Tables, join_history_features
from loanlens.operators.model_input import clean_features
from loanlens.operators.policy import DECISION_THRESHOLD, decision_label
from loanlens.operators.scores import is_probability
from loanlens.plans.workspace import Workspace


@dataclass(frozen=True)
class Scorer:
    """A fitted model with its applicant-level feature marts and rejection threshold.

    The marts are resolved for every batch, so a long-running job picks up new versions.
    """

    model: LogisticModel | BoostedModel
    current_marts: Callable[[], Tables]
    threshold: float = DECISION_THRESHOLD

    @classmethod
    def from_workspace(cls, workspace: Workspace, model_name: str) -> Scorer:
        """Create a scorer from the current model version and marts as of the latest delivery."""
        return cls(workspace.model(model_name), lambda: workspace.current("mart"))

    def decide(self, applications: DataFrame) -> DataFrame:
        """Return each application's score and ``decision``; a score outside [0, 1] fails the job."""
        marts = self.current_marts()
        history_marts = [marts[name] for name in HISTORY_MARTS]
        filtered_marts = prefilter_by_ids(
            applications.select(APPLICANT_ID), *history_marts
        )
        features = join_history_features(applications, filtered_marts)
        validated_score = when(is_probability(), col(SCORE)).otherwise(
            raise_error("invalid score")
        )
        return self.model.score(clean_features(features, self.model.roles)).select(
            APPLICANT_ID,
            validated_score.alias(SCORE),
            decision_label(col(SCORE) >= self.threshold).alias("decision"),
        )
