"""Probability calibration jobs for stored model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.columns import MODEL, SCORE
from loanlens.models import calibration
from loanlens.models.calibration import Calibration, Calibrators
from loanlens.models.isotonic import apply_isotonic, fit_isotonic
from loanlens.models.platt import describe_platt, fit_platt
from loanlens.operators import metrics, policy
from loanlens.operators.lookups import lookup_join
from loanlens.operators.policy import Economics
from loanlens.plans import calibration_run
from loanlens.queries.inputs import load_all_scores
from loanlens.session import checkpoint, new_scratch_folder
from loanlens.sources.exports import write_table
from loanlens.sources.versions import VersionedFolder

_METHOD_KEYS = (MODEL, "method")


def _load_development_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration_run.select_labelled_cohort(
        load_all_scores(spark, data_dir), "development"
    )


def _calibrate_holdout_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    calibrators = Calibrators.fit(_load_development_scores(spark, data_dir), [MODEL])
    holdout_df = calibration_run.select_labelled_cohort(
        load_all_scores(spark, data_dir), "holdout"
    )
    calibrated_df = calibrators.apply(holdout_df).where(calibration.is_calibrated())
    return calibration.by_method(calibrated_df, [MODEL])


def platt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each model's Platt (sigmoid) calibrator on its out-of-fold scores."""
    counts_df = checkpoint(
        metrics.class_counts(_load_development_scores(spark, data_dir), [MODEL])
    )
    fitted_df = describe_platt(counts_df, fit_platt(counts_df, [MODEL]), [MODEL])
    return write_table(fitted_df, new_scratch_folder(spark, "platt"))


def isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each model's isotonic calibrator; return its value at every fitted score."""
    counts_df = checkpoint(
        metrics.class_counts(_load_development_scores(spark, data_dir), [MODEL])
    )
    steps_df = write_table(
        fit_isotonic(counts_df, [MODEL]), new_scratch_folder(spark, "isotonic")
    )
    return apply_isotonic(counts_df, steps_df, [MODEL]).selectExpr(
        MODEL,
        f"{SCORE} AS raw_probability",
        "bad_count + good_count AS row_count",
        "bad_count",
        "isotonic_probability AS fitted_probability",
    )


def cross_fit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each development score with calibrators fitted on other folds to avoid leakage."""
    return calibration.cross_fit(_load_development_scores(spark, data_dir), [MODEL])[0]


def cross_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by method for cross-fitted development scores and write a JSON run record."""
    calibrated_df, _ = calibration.cross_fit(
        _load_development_scores(spark, data_dir), [MODEL]
    )
    scores = calibration.by_method(calibrated_df, [MODEL])
    metrics_df = checkpoint(
        metrics.validation_metrics(scores, _METHOD_KEYS)
        .drop("top_decile_bad_rate", "top_decile_lift")
        .join(metrics.confusion_metrics(scores, _METHOD_KEYS), list(_METHOD_KEYS))
    )
    metrics_df.write.json(f"{new_scratch_folder(spark, 'cross-fit')}/run.json")
    return metrics_df


def calibration_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's cross-fitted losses by method, along with the selected method."""
    return calibration.choose_calibration(
        _load_development_scores(spark, data_dir), [MODEL]
    )[1]


def holdout_calibration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout ranking and calibration metrics for raw, Platt and isotonic scores."""
    metrics_df = metrics.validation_metrics(
        _calibrate_holdout_by_method(spark, data_dir), _METHOD_KEYS
    )
    return metrics_df.drop(
        "bad_count", "ks_threshold", "top_decile_bad_rate", "top_decile_lift"
    )


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed bad rates on the holdout, by model, method and decile."""
    deciles = metrics.risk_deciles(
        _calibrate_holdout_by_method(spark, data_dir), _METHOD_KEYS
    )
    rate_cols = ("observed_bad_rate", "average_predicted_probability")
    return deciles.select(
        *_METHOD_KEYS, "risk_decile", "applicant_count", "bad_count", *rate_cols
    )


def capacity_curve_by_method(
    spark: SparkSession, data_dir: str, economics: Economics = Economics()
) -> DataFrame:
    """Compute holdout policy metrics by model and method for 0-50% rejection, in 1% steps."""
    shares = [percent / 100 for percent in range(51)]
    scores = _calibrate_holdout_by_method(spark, data_dir)
    return policy.capacity_policy(scores, _METHOD_KEYS, shares, economics)


def threshold_curve_by_method(
    spark: SparkSession, data_dir: str, economics: Economics = Economics()
) -> DataFrame:
    """Evaluate thresholds from 0.01 to 0.50 on the holdout, before and after calibration."""
    thresholds = [percent / 100 for percent in range(1, 51)]
    scores = _calibrate_holdout_by_method(spark, data_dir)
    return policy.threshold_policy(
        scores, _METHOD_KEYS, thresholds, economics, add_ks_threshold=False
    )


def calibrated_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model's selected calibration, then write the calibrated test scores."""
    folder = new_scratch_folder(spark, "calibration")
    selected, _ = calibration.choose_calibration(
        _load_development_scores(spark, data_dir), [MODEL]
    )
    selected.save(f"{folder}/calibrators")
    reloaded = Calibration.load(spark, f"{folder}/calibrators")
    matched_df = lookup_join(
        load_all_scores(spark, data_dir), reloaded.methods.select(MODEL), [MODEL]
    )
    calibrated_df = calibration_run.calibrate_test_scores(reloaded, matched_df)
    return write_table(calibrated_df, f"{folder}/test_scores.parquet")


def calibration_policy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate all models, publish their policy tables and return the calibrated holdout."""
    output = VersionedFolder(spark, new_scratch_folder(spark, "calibration"))
    holdout_df = calibration_run.calibrate_and_back_test(
        load_all_scores(spark, data_dir), output
    )
    return holdout_df.where(calibration.is_calibrated())
