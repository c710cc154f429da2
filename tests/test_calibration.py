"""Tests for calibrators against brute-force fits, and for calibration method selection."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr
from pytest import approx

from loanlens.errors import OutputExistsError
from loanlens.operators.policy import Economics
from loanlens.plans.calibration_run import calibrate_and_back_test
from loanlens.queries import calibration, evaluation_sql
from loanlens.sources.tables import read_table
from loanlens.sources.versions import VersionedFolder
from tests import brute_force
from tests.helpers import collect_by_key, read_csv_rows, run_sql, scored


@pytest.fixture(scope="module")
def sets(awkward_dir):
    """Return valid scores by (model, cohort), keeping unlabelled rows only in the test cohort."""
    scores_pdf = run_sql(evaluation_sql.VALID_SCORES, awkward_dir).to_pandas()
    scores_pdf = scores_pdf[
        scores_pdf.target.isin([0, 1]) | (scores_pdf.cohort == "test")
    ]
    return dict(list(scores_pdf.groupby(["model_name", "cohort"])))


@pytest.fixture(scope="module")
def methods(sets):
    """Return reference calibrators for each model whose development cohort has both classes."""
    return {
        model: {
            "raw": np.asarray,
            "platt": brute_force.platt(pdf.target, pdf.p),
            "isotonic": brute_force.isotonic(pdf.target, pdf.p),
        }
        for (model, cohort), pdf in sets.items()
        if cohort == "development" and pdf.target.nunique() == 2
    }


@pytest.fixture(scope="module")
def cross_fitted(spark, awkward_dir):
    return calibration.cross_fit_calibration(spark, awkward_dir).toPandas()


@pytest.fixture(scope="module")
def selection(spark, awkward_dir):
    return collect_by_key(
        calibration.calibration_selection(spark, awkward_dir), "model_name", "method"
    )


def test_platt_fit(spark, awkward_dir, sets, methods):
    fitted = collect_by_key(calibration.platt_fit(spark, awkward_dir), "model_name")
    assert set(fitted) == set(methods)
    for model, row in fitted.items():
        labels, scores = (
            sets[model, "development"][name].to_numpy() for name in ("target", "p")
        )
        log_odds = brute_force.logit(scores)[:, None]
        slope, intercept = brute_force.fit_logistic_regression(log_odds, labels, 1e-6)
        assert (row.row_count, row.bad_count) == (len(labels), labels.sum())
        assert (row.slope, row.intercept) == approx((*slope, intercept), abs=1e-6)
        assert row.log_loss == approx(
            brute_force.log_loss(labels, methods[model]["platt"](scores))
        )
        assert row.mean_probability == approx(labels.mean(), abs=1e-9)


def test_isotonic_fit(spark, awkward_dir, sets):
    fitted = (
        calibration.isotonic_fit(spark, awkward_dir).toPandas().groupby("model_name")
    )
    assert set(fitted.groups) == {
        model for model, cohort in sets if cohort == "development"
    }
    for model, actual in fitted:
        dev_pdf = sets[model, "development"]
        expected = brute_force.isotonic(dev_pdf.target, dev_pdf.p)(
            actual.raw_probability
        )
        assert sorted(actual.raw_probability) == sorted(set(dev_pdf.p))
        assert list(actual.fitted_probability) == approx(expected, abs=1e-12)
        assert (actual.row_count.sum(), actual.bad_count.sum()) == (
            len(dev_pdf),
            dev_pdf.target.sum(),
        )


def test_cross_fitting_excludes_held_out_fold(cross_fitted, sets, methods):
    assert set(cross_fitted.model_name) == set(methods)
    for model, pdf in cross_fitted.groupby("model_name"):
        assert sorted(pdf.sk_id_curr) == sorted(sets[model, "development"].sk_id_curr)
        for subset in (pdf, pdf[pdf.target == 0], pdf[pdf.target == 1]):
            assert np.ptp(np.bincount(subset.fold, minlength=6)[1:]) <= 1
        for fold, held_out in pdf.groupby("fold"):
            train = pdf[pdf.fold != fold]
            for name, fit in (
                ("platt", brute_force.platt),
                ("isotonic", brute_force.isotonic),
            ):
                expected = fit(train.target, train.raw_probability)(
                    held_out.raw_probability
                )
                assert list(held_out[f"{name}_probability"]) == approx(
                    expected, abs=1e-7
                )


def test_selection_uses_cross_fitted_losses(cross_fitted, selection):
    for model, pdf in cross_fitted.groupby("model_name"):
        candidates = [
            selection[model, method] for method in ("raw", "platt", "isotonic")
        ]
        assert sum(row.selected for row in candidates) == 1
        for row in candidates:
            scores = pdf[f"{row.method}_probability"]
            assert row.brier_score == approx(((scores - pdf.target) ** 2).mean())
            assert row.log_loss == approx(brute_force.log_loss(pdf.target, scores))


def test_cross_fit_metrics(spark, awkward_dir, cross_fitted, selection):
    metrics = collect_by_key(
        calibration.cross_fit_metrics(spark, awkward_dir), "model_name", "method"
    )
    assert metrics.keys() == selection.keys()
    for (model, method), actual in metrics.items():
        pdf = cross_fitted[cross_fitted.model_name == model]
        pdf = pdf.assign(p=pdf[f"{method}_probability"])
        deciles = pdf.groupby(brute_force.assign_deciles(pdf.sk_id_curr, pdf.p))
        abs_errors = (deciles.target.sum() - deciles.p.sum()).abs()
        assert actual.roc_auc == approx(brute_force.auc(pdf.target, pdf.p))
        assert actual.brier_score == approx(selection[model, method].brier_score)
        assert actual.decile_calibration_error == approx(abs_errors.sum() / len(pdf))
        assert actual.true_positive == pdf.target[pdf.p >= 0.5].sum()


def test_holdout_reports(spark, awkward_dir, sets, methods):
    key_cols = ("model_name", "method")
    metrics = collect_by_key(
        calibration.holdout_calibration_metrics(spark, awkward_dir), *key_cols
    )
    reliability = collect_by_key(
        calibration.reliability_table(spark, awkward_dir), *key_cols, "risk_decile"
    )
    assert len(metrics) == 3 * len(methods) and len(reliability) == 10 * len(metrics)
    for (model, method), actual in metrics.items():
        pdf = sets[model, "holdout"]
        pdf = pdf.assign(p=methods[model][method](pdf.p))
        deciles = pdf.groupby(brute_force.assign_deciles(pdf.sk_id_curr, pdf.p))
        abs_errors = (deciles.target.sum() - deciles.p.sum()).abs()
        assert actual.roc_auc == approx(brute_force.auc(pdf.target, pdf.p))
        assert actual.log_loss == approx(brute_force.log_loss(pdf.target, pdf.p))
        assert actual.decile_calibration_error == approx(abs_errors.sum() / len(pdf))
        for decile, group in deciles:
            expected = (
                len(group),
                group.target.sum(),
                group.target.mean(),
                group.p.mean(),
            )
            assert reliability[model, method, decile][3:] == approx(expected)


def test_policy_curves_by_method(spark, awkward_dir, sets, methods):
    thresholds = calibration.threshold_curve_by_method(spark, awkward_dir).collect()
    capacities = calibration.capacity_curve_by_method(spark, awkward_dir).collect()
    assert (len(thresholds), len(capacities)) == (
        150 * len(methods),
        153 * len(methods),
    )
    for row in thresholds + capacities:
        pdf = sets[row.model_name, "holdout"]
        scores = methods[row.model_name][row.method](pdf.p)
        share = row.asDict().get("target_rejection_share")
        num_rejected = (
            (scores >= row.threshold).sum()
            if share is None
            else np.ceil(len(pdf) * share)
        )
        rejected_idx = np.lexsort((pdf.sk_id_curr, -scores))[: int(num_rejected)]
        assert row.rejection_count == num_rejected
        assert row.rejected_bad_count == pdf.target.iloc[rejected_idx].sum()


def test_calibrated_test_scores_use_selected_method(
    spark, awkward_dir, sets, methods, selection
):
    actual = calibration.calibrated_test_scores(spark, awkward_dir).toPandas()
    assert set(actual.model_name) == {
        model for model in methods if (model, "test") in sets
    }
    for (model, method), pdf in actual.groupby(["model_name", "calibration_method"]):
        expected = methods[model][method](pdf.raw_probability)
        assert selection[model, method].selected and len(pdf) == len(
            sets[model, "test"]
        )
        assert list(pdf.calibrated_probability) == approx(expected, abs=1e-7)


def test_calibration_run_ignores_holdout_labels_and_publishes_reports(
    spark, awkward_dir, tmp_path, methods, selection
):
    flipped_target = expr("if(cohort = 'holdout', 1 - target, target)")
    scores_df = read_table(spark, awkward_dir, "model_scores").withColumn(
        "target", flipped_target
    )
    output = VersionedFolder(spark, str(tmp_path))
    holdout_pdf = calibrate_and_back_test(
        scores_df, output, Economics(0.1, 0.6)
    ).toPandas()

    for (model, method), pdf in holdout_pdf.groupby(["model_name", "selected_method"]):
        assert (
            selection[model, method].selected if model in methods else method == "raw"
        )
        assert list(pdf.selected_probability) == list(pdf[f"{method}_probability"])
        for name, calibrate in methods.get(model, {}).items():
            expected = calibrate(pdf.raw_probability)
            assert list(pdf[f"{name}_probability"]) == approx(expected, abs=1e-7)

    run_dir = Path(output.require().path)
    num_models = holdout_pdf.model_name.nunique()
    assert len(read_csv_rows(run_dir / "capacity_policy.csv")) == 8 * num_models
    assert len(read_csv_rows(run_dir / "three_band_policy.csv")) == 3 * num_models
    assert read_csv_rows(run_dir / "threshold_policy.csv") and read_csv_rows(
        run_dir / "risk_deciles.csv"
    )
    lines = "".join(
        file.read_text() for file in (run_dir / "run.json").glob("*.json")
    ).splitlines()
    record = {record["model_name"]: record for record in map(json.loads, lines)}[
        "model_a"
    ]
    assert record["assumptions"]["loss_given_default"] == 0.6
    assert len(record["holdout_metrics"]) == len(record["selection_metrics"]) == 3
    with pytest.raises(OutputExistsError):
        calibrate_and_back_test(scores_df, output)
