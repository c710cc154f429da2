"""Queries for model training, tuning, explanation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit, when

from loanlens.columns import APPLICANT_ID, FOLD, LABEL, ROLE, SCORE, SPLIT
from loanlens.models import importance
from loanlens.models.boosting.settings import LEAFWISE, OUT_OF_FOLD, SUBSAMPLED
from loanlens.models.boosting.stopping import EarlyStopping, Stopped
from loanlens.models.explanations import explain_scores
from loanlens.models.logistic import LogisticModel
from loanlens.operators import matrix
from loanlens.operators.lookups import create_local_df
from loanlens.operators.model_input import ModelInput, clean_features
from loanlens.operators.reshape import union_all, top_n_rows
from loanlens.plans import model_search, training
from loanlens.plans.blending_run import blend_models
from loanlens.plans.bureau_updates import BureauStore
from loanlens.plans.full_run import FullRun
from loanlens.plans.ingest import write_tables
from loanlens.plans.model_export import export_nodes, export_pipeline
from loanlens.plans.rescoring import LiveScores
from loanlens.plans.scoring import Scorer
from loanlens.plans.shift_validation import validate_under_shift
from loanlens.plans.warehouse import Sources
from loanlens.plans.workspace import Workspace
from loanlens.queries.inputs import (
    load_all_scores,
    build_feature_matrix,
    load_labelled_input,
    load_split_input,
)
from loanlens.session import new_scratch_folder, checkpoint_to_parquet
from loanlens.sources.exports import write_report, write_table
from loanlens.sources.keyed_table import KeyedTable
from loanlens.sources.tables import TableFolder
from loanlens.sources.versions import VersionedFolder


def _create_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, new_scratch_folder(spark, "workspace"))


def _create_model_run(
    spark: SparkSession, data_dir: str, model: str
) -> training.ModelRun:
    workspace = _create_workspace(spark)
    data = training.prepare_training_data(
        build_feature_matrix(spark, data_dir), workspace
    )
    return training.ModelRun(model, data, workspace)


def _fit_with_early_stopping(data: ModelInput) -> Stopped:
    train, validation = (
        data.where(col(ROLE) == role) for role in training.DEVELOPMENT_ROLES
    )
    return EarlyStopping.of(train, validation).fit(SUBSAMPLED)


def logistic_baseline_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the logistic baseline on the holdout, refit it and score the test set."""
    scores = training.train_logistic(_create_model_run(spark, data_dir, "logistic"))
    return scores.replace(list(training.DEVELOPMENT_ROLES), "development", subset=ROLE)


def leafwise_boosting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate leaf-wise boosted trees on the holdout, refit them and score the test set."""
    return training.train_boosted(
        _create_model_run(spark, data_dir, "leafwise"), LEAFWISE
    )


def subsampled_boosting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate shallow, subsampled trees on the holdout, refit them and score the test set."""
    return training.train_boosted(
        _create_model_run(spark, data_dir, "subsampled"), SUBSAMPLED
    )


def boosting_tuning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate ten hyperparameter sets, train the best and return one row per candidate."""
    run = _create_model_run(spark, data_dir, "tuned")
    trials = model_search.tune(run).drop("fit_seconds")
    auc = run.workspace.run_record(run.name).first().metrics.roc_auc
    return trials.withColumn(
        "holdout_roc_auc", when(col("selected"), auc).cast("double")
    )


def raw_to_policy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from raw tables and return the tuned model's capacity table."""
    run = FullRun(_create_workspace(spark), Sources(data_dir))
    run.run_all()
    return run.capacity_table()


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on all labelled applicants and write its coefficients to CSV."""
    model = LogisticModel.fit(load_labelled_input(spark, data_dir).checkpointed())
    folder = new_scratch_folder(spark, "coefficients")
    return write_report(model.coefficients(spark), folder, ["importance_rank"])


def strongest_coefficients(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` highest and ``count`` lowest coefficients of the logistic model."""
    model = LogisticModel.fit(load_labelled_input(spark, data_dir).checkpointed())
    coefficients = model.coefficients(spark).select("feature", "coefficient")
    sort_orders = {
        "raises risk": desc("coefficient"),
        "lowers risk": asc("coefficient"),
    }
    return union_all(
        top_n_rows(coefficients, [order, "feature"], count, "place").withColumn(
            "direction", lit(direction)
        )
        for direction, order in sort_orders.items()
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the logistic model, then write the test set scores from both copies."""
    workspace = _create_workspace(spark)
    data = clean_features(build_feature_matrix(spark, data_dir)).checkpointed()
    with workspace.stage("logistic").publishing() as draft:
        fitted = LogisticModel.fit(data.where(col(SPLIT) == "train"))
        fitted.save(spark, f"{draft.path}/model")
    reloaded = LogisticModel.load(spark, workspace.model_folder("logistic"))
    test = data.where(col(SPLIT) == "test")
    reloaded_scores = reloaded.score(test).select(
        APPLICANT_ID, col(SCORE).alias("reloaded_probability")
    )
    scores = (
        fitted.score(test)
        .select(APPLICANT_ID, SCORE)
        .join(reloaded_scores, APPLICANT_ID)
    )
    return write_table(scores, f"{workspace.root}/scores.parquet")


def pipeline_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the logistic model as a plain MLlib pipeline and return its test set scores."""
    features = checkpoint_to_parquet(build_feature_matrix(spark, data_dir), "matrix")
    model = LogisticModel.fit(
        clean_features(matrix.select_train_split(features)).checkpointed()
    )
    return export_pipeline(
        model, features, VersionedFolder(spark, new_scratch_folder(spark, "export"))
    )


def boosted_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the leaf-wise model as a table of tree nodes, verified by scoring the test set."""
    features = checkpoint_to_parquet(build_feature_matrix(spark, data_dir), "matrix")
    data = training.prepare_training_data(features, _create_workspace(spark))
    model = training.fit_boosted(data, LEAFWISE).refitted
    return export_nodes(
        model, features, VersionedFolder(spark, new_scratch_folder(spark, "export"))
    )


def shift_weighted_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's holdout metrics, unweighted and reweighted to the test set."""
    data = clean_features(build_feature_matrix(spark, data_dir)).checkpointed()
    output = VersionedFolder(spark, new_scratch_folder(spark, "shift"))
    return validate_under_shift(data, load_all_scores(spark, data_dir), output)


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to each test applicant's logistic score, largest first."""
    data = clean_features(build_feature_matrix(spark, data_dir)).checkpointed()
    train, test = (data.where(col(SPLIT) == split) for split in ("train", "test"))
    return explain_scores(LogisticModel.fit(train), test, train)


def delivery_rescoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test applicants' debts, scores and decisions before and after bureau deliveries."""
    tables = TableFolder(spark, data_dir)
    folder = new_scratch_folder(spark, "rescoring")
    marts = write_tables(spark, matrix.build_history_marts(tables), folder)
    train_df = matrix.join_history_features(tables["application_train"], marts.values())
    LogisticModel.fit(clean_features(train_df).checkpointed()).save(
        spark, f"{folder}/model"
    )

    bureau = BureauStore(spark, f"{folder}/bureau")
    bureau.load_accounts(tables["bureau"])
    scorer = Scorer(
        LogisticModel.load(spark, f"{folder}/model"), lambda: marts | bureau.tables()
    )
    scores = KeyedTable(spark, f"{folder}/scores", APPLICANT_ID)
    live_scores = LiveScores(
        scores, tables["application_test"], scorer, bureau, tables["bureau_balance"]
    )
    output_cols = {
        "debt": "bureau_total_debt_amount",
        "probability": SCORE,
        "decision": "decision",
    }

    live_scores.catch_up()
    before = (
        live_scores.current()
        .join(bureau.features(), APPLICANT_ID, "left")
        .alias("before")
    )
    live_scores.take_deliveries(tables["bureau_delivery_lines"])
    after = (
        live_scores.current()
        .join(bureau.features(), APPLICANT_ID, "left")
        .alias("after")
    )
    exprs = [
        f"{side}.{output_cols[name]} AS {name}_{side}"
        for name in output_cols
        for side in ("before", "after")
    ]
    return before.join(after, APPLICANT_ID).selectExpr(
        APPLICANT_ID, "after.rescored", *exprs
    )


def score_blending_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of the stored models on out-of-fold scores; return holdout and test scores."""
    output = VersionedFolder(spark, new_scratch_folder(spark, "blend"))
    blended = blend_models(load_all_scores(spark, data_dir), output)
    return blended.drop(LABEL).withColumnRenamed(SCORE, "blended_probability")


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation AUC after each boosting round, until early stopping."""
    curve = _fit_with_early_stopping(load_split_input(spark, data_dir)).curve
    rows = [
        (round_number, auc, round_number == curve.best_round)
        for round_number, auc in enumerate(curve.aucs, 1)
    ]
    return create_local_df(
        spark, rows, "round_number int, validation_auc double, is_best boolean"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's holdout AUC drop per permuted feature and write it to CSV."""
    data = load_split_input(spark, data_dir)
    holdout = data.where(col(ROLE) == "holdout")
    importances = importance.permutation_importance(
        _fit_with_early_stopping(data).trees, holdout
    )
    order = [desc("importance_mean"), "feature"]
    return write_report(importances, new_scratch_folder(spark, "importance"), order)


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the boosted model's out-of-fold score for each development applicant."""
    data = load_split_input(spark, data_dir)
    is_holdout = col(ROLE) == "holdout"
    scores = model_search.score_out_of_fold(
        training.TrainingData(data), OUT_OF_FOLD, _create_workspace(spark), "tuned"
    ).select(
        APPLICANT_ID,
        LABEL,
        FOLD,
        col(SCORE).alias("oof_probability"),
        "best_iterations",
    )
    holdout = data.rows.where(is_holdout).select(APPLICANT_ID, LABEL)
    return scores.unionByName(holdout, allowMissingColumns=True)


def out_of_fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store out-of-fold scores and return each fold's row counts, best round, AUC and fit time."""
    data = training.TrainingData(load_split_input(spark, data_dir))
    workspace = _create_workspace(spark)
    model_search.score_out_of_fold(data, OUT_OF_FOLD, workspace, "tuned")
    return model_search.stored_fold_report(workspace)
