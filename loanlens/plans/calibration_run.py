"""Calibrate stored scores and back-test decision policies, without retraining the models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from loanlens.columns import APPLICANT_ID, LABEL, MODEL, SCORE
from loanlens.functions.aggregates import alias_with_prefix
from loanlens.models.calibration import Calibration, by_method, choose_calibration
from loanlens.operators import bands, metrics, policy
from loanlens.operators.policy import Economics
from loanlens.operators.scores import (
    RankedScores,
    filter_cohort,
    filter_labelled_scores,
    ranked_outcomes,
    filter_valid_scores,
)
from loanlens.operators.splits import SEED
from loanlens.session import checkpoint, run_in_parallel
from loanlens.sources.exports import write_report, write_table
from loanlens.sources.versions import VersionedFolder

_MODEL_KEYS = [MODEL]
_METHOD_KEYS = [MODEL, "selected_method", "method"]
_IS_SELECTED_METHOD = "method = selected_method"


def select_labelled_cohort(scores: DataFrame, cohort: str) -> DataFrame:
    """Return the model, id, label and score of a cohort's rows with a valid label and score."""
    return filter_labelled_scores(filter_cohort(scores, cohort)).select(
        MODEL, APPLICANT_ID, LABEL, SCORE
    )


def calibrate_test_scores(calibration: Calibration, scores: DataFrame) -> DataFrame:
    """Return each model's valid test scores, both raw and calibrated with its selected method."""
    test_df = filter_valid_scores(filter_cohort(scores, "test")).select(
        MODEL, APPLICANT_ID, SCORE
    )
    return calibration.apply(test_df).selectExpr(
        MODEL,
        APPLICANT_ID,
        "raw_probability",
        "selected_probability AS calibrated_probability",
        "selected_method AS calibration_method",
    )


def _build_run_records(
    calibration: Calibration,
    selection_df: DataFrame,
    metrics_df: DataFrame,
    assumptions: dict,
) -> DataFrame:
    def nest_by_model(df: DataFrame, alias: str) -> DataFrame:
        method_structs = collect_list(
            struct(*df.drop(MODEL).columns)
        )  # three per model
        return df.groupBy(MODEL).agg(sort_array(method_structs).alias(alias))

    assumptions_col = struct(
        *alias_with_prefix(**{name: lit(value) for name, value in assumptions.items()})
    )
    return (
        nest_by_model(metrics_df, "holdout_metrics")
        .join(nest_by_model(selection_df, "selection_metrics"), MODEL, "left")
        .join(calibration.methods, MODEL, "left")
        .fillna({"selected_method": "raw"})
        .withColumns(
            {"assumptions": assumptions_col, "recorded_at": lit(datetime.now(UTC))}
        )
    )


def calibrate_and_back_test(
    scores: DataFrame,
    output: VersionedFolder,
    economics: Economics = Economics(),
    seed: int = SEED,
    overwrite: bool = False,
) -> DataFrame:
    """Select each model's calibration on development scores and apply it to holdout and test.

    Publishes the calibrators, the calibrated holdout and test scores, deciles, the threshold,
    capacity and three-band policy tables and a run record. Returns the calibrated holdout.
    """
    with output.publishing(overwrite) as draft:
        development_df = select_labelled_cohort(scores, "development")
        calibration, selection_df = choose_calibration(
            development_df, _MODEL_KEYS, seed
        )
        holdout_df = calibration.apply(select_labelled_cohort(scores, "holdout"))
        holdout_df = write_table(holdout_df, f"{draft.path}/holdout_scores.parquet")
        # Rank the applicants and the distinct scores once each, and reuse them across all reports.
        method_scores = filter_valid_scores(by_method(holdout_df, _METHOD_KEYS[:-1]))
        ranked_df, metrics_df = run_in_parallel(
            output.spark,
            lambda: ranked_outcomes(method_scores, _METHOD_KEYS),
            lambda: checkpoint(metrics.score_metrics(method_scores, _METHOD_KEYS)),
        )
        selected_scores = RankedScores(ranked_df.where(_IS_SELECTED_METHOD))

        def write_back_test(
            name: str, build_fn: Callable[..., DataFrame], sort_col: str
        ) -> None:
            table = write_table(
                build_fn(selected_scores, _MODEL_KEYS), f"{draft.path}/{name}.parquet"
            )
            write_report(table, f"{draft.path}/{name}.csv", [MODEL, sort_col])

        def write_test_scores() -> None:
            calibrated_df = calibrate_test_scores(calibration, scores)
            write_table(calibrated_df, f"{draft.path}/test_scores.parquet")

        def write_run_records() -> None:
            assumptions = {**asdict(economics), "exposure": 1.0, "seed": seed}
            deciles = metrics.risk_deciles(RankedScores(ranked_df), _METHOD_KEYS)
            summary_df = metrics_df.join(
                metrics.decile_summary(deciles, _METHOD_KEYS), _METHOD_KEYS
            )
            summary_df = summary_df.drop("selected_method")
            records_df = _build_run_records(
                calibration, selection_df, summary_df, assumptions
            )
            records_df.write.json(f"{draft.path}/run.json")

        def build_threshold_policy(scores: RankedScores, by: list[str]) -> DataFrame:
            selected_metrics = metrics_df.where(_IS_SELECTED_METHOD)
            return policy.threshold_policy(
                scores.rows, by, economics=economics, measured=selected_metrics
            )

        build_capacity_policy = partial(policy.capacity_policy, economics=economics)
        run_in_parallel(
            output.spark,
            partial(calibration.save, f"{draft.path}/calibrators"),
            partial(
                write_back_test, "risk_deciles", metrics.risk_deciles, "risk_decile"
            ),
            partial(
                write_back_test, "threshold_policy", build_threshold_policy, "threshold"
            ),
            partial(
                write_back_test,
                "capacity_policy",
                build_capacity_policy,
                policy.TARGET_SHARE,
            ),
            partial(
                write_back_test,
                "three_band_policy",
                bands.three_band_policy,
                "risk_band",
            ),
            write_test_scores,
            write_run_records,
        )
    return holdout_df
