"""Estimate model performance on the unlabelled population under covariate shift.

A random holdout may not represent that population. A logistic model is trained to distinguish
unlabelled from labelled applicants. Its odds estimate the density ratio between the two, which is
used to importance-weight the holdout.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from loanlens.columns import APPLICANT_ID, LABEL, MODEL, SPLIT
from loanlens.models.logistic import LogisticModel
from loanlens.operators.metrics import score_metrics, weighted_metrics
from loanlens.operators.model_input import ModelInput
from loanlens.plans.calibration_run import select_labelled_cohort
from loanlens.session import checkpoint, run_in_parallel
from loanlens.sources.exports import write_table
from loanlens.sources.versions import VersionedFolder

WEIGHT = "weight"
_UNWEIGHTED_COLUMNS = (MODEL, "row_count", "roc_auc", "brier_score")


def compute_importance_weights(
    data: ModelInput, train_rows: int, test_rows: int
) -> DataFrame:
    """Return each labelled applicant's unclipped ``weight``, or no rows if a split is empty."""
    train_data = data.where(col(SPLIT) == "train")
    if not (train_rows and test_rows):
        return train_data.rows.select(APPLICANT_ID, lit(1.0).alias(WEIGHT)).limit(0)
    is_test = (col(SPLIT) == "test").cast("long")
    model = LogisticModel.fit(data.with_rows(data.rows.withColumn(LABEL, is_test)))
    weight = exp("log_odds") * train_rows / test_rows
    return model.log_odds(train_data).select(APPLICANT_ID, weight.alias(WEIGHT))


def validate_under_shift(
    data: ModelInput,
    scores: DataFrame,
    output: VersionedFolder,
    overwrite: bool = False,
) -> DataFrame:
    """Compute each model's unweighted and weighted holdout metrics from its stored scores.

    ``data`` is the cleaned feature matrix and should be materialized. Scores of applicants who are
    not labelled in ``data`` are excluded. Publishes ``weights``, ``metrics`` and a run record.
    """
    with output.publishing(overwrite) as draft:
        count_exprs = [
            f"count_if({SPLIT} = '{split}') AS {split}_rows"
            for split in ("train", "test")
        ]
        draft.notes.update(data.rows.selectExpr(*count_exprs).first().asDict())
        weights_df = compute_importance_weights(data, **draft.notes)
        weights_df = write_table(weights_df, f"{draft.path}/weights.parquet")
        holdout_df = checkpoint(
            select_labelled_cohort(scores, "holdout").join(weights_df, APPLICANT_ID)
        )
        unweighted_df, weighted_df = run_in_parallel(
            output.spark,
            lambda: score_metrics(holdout_df, [MODEL]).select(*_UNWEIGHTED_COLUMNS),
            lambda: weighted_metrics(holdout_df, WEIGHT, [MODEL]),
        )
        metrics_df = write_table(
            unweighted_df.join(weighted_df, MODEL), f"{draft.path}/metrics.parquet"
        )
        metadata = draft.notes | {"recorded_at": datetime.now(UTC)}
        record_df = metrics_df.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        record_df.write.json(f"{draft.path}/run.json")
    return metrics_df
