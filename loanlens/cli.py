"""Command-line interface. Each command loads its inputs, runs one plan and displays the result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.columns import APPLICANT_ID
from loanlens.errors import LoanlensError, MissingInputError
from loanlens.operators import case_file
from loanlens.operators.model_input import clean_features
from loanlens.operators.policy import Economics
from loanlens.operators.reshape import unpivot_fields
from loanlens.plans.blending_run import blend_models
from loanlens.plans.calibration_run import calibrate_and_back_test
from loanlens.plans.full_run import STAGES, FullRun
from loanlens.plans.model_export import export_nodes, export_pipeline
from loanlens.plans.rescoring import LiveScores
from loanlens.plans.scoring import Scorer
from loanlens.plans.shift_validation import validate_under_shift
from loanlens.plans.warehouse import Sources
from loanlens.plans.workspace import MODELS, Workspace
from loanlens.queries import (
    calibration,
    evaluation,
    exploration,
    features,
    loading,
    marts,
    modelling,
    policies,
    quality,
    sampling,
    stores,
    streams,
)
from loanlens.session import build_session
from loanlens.sources import schemas
from loanlens.sources.catalog import ViewSchema
from loanlens.sources.exports import write_table
from loanlens.sources.keyed_table import KeyedTable
from loanlens.sources.source_files import read_source
from loanlens.sources.versions import VersionedFolder
from loanlens.streaming.arrears import BureauArrearsStream
from loanlens.streaming.batches import read_parquet_stream
from loanlens.streaming.deliveries import DeliveryStream
from loanlens.streaming.installments import InstallmentFeatureStream
from loanlens.streaming.monitor import ThresholdMonitor
from loanlens.streaming.scoring import ApplicationScoringStream

log = logging.getLogger("loanlens")

_QUERY_TOPICS = (
    loading,
    quality,
    marts,
    exploration,
    features,
    sampling,
    modelling,
    stores,
    evaluation,
    calibration,
    policies,
    streams,
)
_STREAM_SCHEMAS = {
    "installments": schemas.INSTALLMENTS_PAYMENTS,
    "arrears": schemas.BUREAU_BALANCE,
    "deliveries": schemas.DELIVERY_LINES,
    "scoring": schemas.APPLICATION_TEST,
    "monitor": schemas.MODEL_SCORES,
}
_MAX_DISPLAY_ROWS = 50


def get_query_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: job
        for module in _QUERY_TOPICS
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _write_and_show(df: DataFrame, output_path: str | None = None) -> None:
    (write_table(df, output_path) if output_path else df).show(
        _MAX_DISPLAY_ROWS, truncate=40
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all stages from the source files to the policy tables, or a single stage."""
    sources = Sources(
        folder=options.sources,
        dictionary=options.dictionary,
        expected_rows=dict(options.expected_rows),
        expected_bads=options.expected_bads,
        multi_line=options.multi_line,
    )
    economics = Economics(options.margin, options.loss_given_default)
    views = ViewSchema(spark, options.schema) if options.schema else None
    run = FullRun(Workspace(spark, options.workspace), sources, economics, views=views)
    if options.stage:
        run.run_stage(options.stage, options.overwrite)
    else:
        run.run_all(options.overwrite)
        _write_and_show(run.capacity_table())


def _calibrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Calibrate stored model scores and back-test policies on them."""
    output = VersionedFolder(spark, options.output)
    economics = Economics(options.margin, options.loss_given_default)
    scores = read_source(spark, options.scores, schemas.MODEL_SCORES)
    calibrate_and_back_test(scores, output, economics, overwrite=options.overwrite)
    log.info("published %s", output.require().path)


def _blend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit a blend of stored model scores, and score holdout and test applicants."""
    scores = read_source(spark, options.scores, schemas.MODEL_SCORES)
    _write_and_show(
        blend_models(scores, VersionedFolder(spark, options.output), options.overwrite)
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute application scores and decisions with a workspace's model and history features."""
    scorer = Scorer.from_workspace(Workspace(spark, options.workspace), options.model)
    applications = read_source(spark, options.applications, schemas.APPLICATION_TEST)
    _write_and_show(scorer.decide(applications), options.output)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a workspace's model as an MLlib pipeline, or its trees as a table of nodes."""
    if options.nodes and options.model == "logistic":
        raise LoanlensError("the logistic model has no nodes")
    workspace = Workspace(spark, options.workspace)
    output = VersionedFolder(spark, options.output)
    export = export_nodes if options.nodes else export_pipeline
    features_df = workspace.layer("mart")["feature_matrix"]
    _write_and_show(
        export(workspace.model(options.model), features_df, output, options.overwrite)
    )
    log.info("published %s", output.require().path)


def _validate_shift(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reweight holdout scores to match the distribution of a workspace's unlabelled applicants."""
    data = clean_features(
        Workspace(spark, options.workspace).layer("mart")["feature_matrix"]
    )
    scores = read_source(spark, options.scores, schemas.MODEL_SCORES)
    output = VersionedFolder(spark, options.output)
    _write_and_show(
        validate_under_shift(data.checkpointed(), scores, output, options.overwrite)
    )


def _applicant(spark: SparkSession, options: argparse.Namespace) -> None:
    """Look up an applicant's timeline, features or records from one history table."""
    workspace = Workspace(spark, options.workspace)
    if options.show == "features":
        row = case_file.get_applicant_records(
            workspace.layer("mart"), "feature_matrix", options.id
        )
        result_df = unpivot_fields(row, keep=[APPLICANT_ID])
    elif options.show == "timeline":
        result_df = case_file.build_timeline(workspace.current("raw"), options.id)
    else:
        result_df = case_file.get_ordered_history(
            workspace.current("raw"), options.show, options.id
        )
    _write_and_show(result_df, options.output)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge delivered bureau reports into a workspace's accounts and refresh their mart."""
    workspace = Workspace(spark, options.workspace)
    raw = workspace.layer("raw")
    store = workspace.bureau_store()
    store.load_accounts(raw["bureau"])
    store.merge(read_source(spark, options.lines, schemas.DELIVERY_LINES))
    store.refresh_features(raw["bureau_balance"])
    _write_and_show(store.accounts().groupBy("change_type").count())


def _rescore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge deliveries, and update the stored decisions for a workspace's unlabelled applicants."""
    workspace = Workspace(spark, options.workspace)
    raw = workspace.layer("raw")
    store = workspace.bureau_store()
    version = workspace.stage(options.model).require().name
    score_table = KeyedTable(
        spark, f"{workspace.updates_folder()}/scores/{version}", APPLICANT_ID
    )
    scorer = Scorer.from_workspace(workspace, options.model)
    live_scores = LiveScores(
        score_table, raw["application_test"], scorer, store, raw["bureau_balance"]
    )
    store.load_accounts(raw["bureau"])
    live_scores.catch_up()
    live_scores.take_deliveries(
        read_source(spark, options.lines, schemas.DELIVERY_LINES)
    )
    _write_and_show(live_scores.current(), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in a folder."""

    def require_workspace() -> Workspace:
        if not options.workspace:
            raise MissingInputError(f"the {options.job} stream needs --workspace")
        return Workspace(spark, options.workspace)

    common_args = (spark, options.output)
    job_factories = {
        "installments": lambda: InstallmentFeatureStream(*common_args),
        "arrears": lambda: BureauArrearsStream(
            *common_args, require_workspace().current("raw")["bureau"]
        ),
        "deliveries": lambda: DeliveryStream(*common_args),
        "scoring": lambda: ApplicationScoringStream(
            *common_args, Scorer.from_workspace(require_workspace(), options.model)
        ),
        "monitor": lambda: ThresholdMonitor(*common_args),
    }
    job = job_factories[options.job]()
    stream_df = read_parquet_stream(spark, options.inbox, _STREAM_SCHEMAS[options.job])
    job.start(stream_df, options.every).awaitTermination()
    _write_and_show(job.result())


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the tables and views of a workspace's current warehouse."""
    Workspace(spark, options.workspace).register_tables()
    _write_and_show(spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query job on a folder of Parquet tables."""
    job = get_query_jobs()[options.name]
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    job_kwargs = {"applicant": provided["applicant"]} if "applicant" in provided else {}
    if rates := {
        name: provided[name]
        for name in ("margin", "loss_given_default")
        if name in provided
    }:
        job_kwargs["economics"] = Economics(**rates)
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise LoanlensError(f"{options.name} has no use for {' or '.join(unsupported)}")
    _write_and_show(job(spark, options.data, **job_kwargs), options.output)


def _rate(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError("must lie within [0, 1]")
    return float(text)


def _table_count(text: str) -> tuple[str, int]:
    table, _, row_count = text.partition("=")
    if table not in schemas.SOURCE_SCHEMAS:
        raise argparse.ArgumentTypeError(f"{table} is not a source table")
    return table, int(row_count)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanlens", description="Credit-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for argument in positional:
            sub.add_argument(argument)
        return sub

    run = add_command("run", _run, "sources", "workspace")
    run.add_argument("--stage", choices=STAGES)
    run.add_argument(
        "--dictionary", help="the column dictionary, as CSV or as a table of lines"
    )
    run.add_argument(
        "--expected-rows", type=_table_count, nargs="+", default=[], metavar="TABLE=N"
    )
    run.add_argument("--expected-bads", type=int, metavar="N")
    run.add_argument(
        "--multi-line", action="store_true", help="CSV fields may hold line ends"
    )
    run.add_argument(
        "--schema", help="a catalog schema whose views are to show the warehouse"
    )

    calibrate = add_command("calibrate", _calibrate, "scores", "output")
    blend = add_command("blend", _blend, "scores", "output")
    shift = add_command(
        "validate-shift", _validate_shift, "scores", "workspace", "output"
    )
    export = add_command("export", _export, "workspace", "output")
    export.add_argument(
        "--nodes", action="store_true", help="a table instead of a pipeline"
    )
    for sub in (run, calibrate, blend, shift, export):
        sub.add_argument(
            "--overwrite", action="store_true", help="replace what is published"
        )
    for sub in (run, calibrate):
        sub.add_argument("--margin", type=_rate, default=Economics.margin)
        sub.add_argument(
            "--loss-given-default", type=_rate, default=Economics.loss_given_default
        )

    score = add_command("score", _score, "applications", "workspace")
    add_command("merge-deliveries", _merge, "lines", "workspace")
    rescore = add_command("rescore", _rescore, "lines", "workspace")

    applicant = add_command("applicant", _applicant, "workspace")
    applicant.add_argument("id", type=int)
    show_choices = ("timeline", "features", *case_file.HISTORY_COLUMNS)
    applicant.add_argument("--show", choices=show_choices, default=show_choices[0])

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAM_SCHEMAS)
    stream.add_argument("inbox")
    stream.add_argument("output")
    stream.add_argument(
        "--workspace", help="supplies the lookups of 'arrears' and 'scoring'"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    for sub in (score, rescore, stream, export):
        sub.add_argument("--model", choices=MODELS, default=MODELS[-1])

    jobs = get_query_jobs()
    query = add_command("query", _query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {jobs[name].__doc__}" for name in jobs
    )
    query.add_argument("name", choices=jobs, metavar="name")
    query.add_argument("data")
    query.add_argument(
        "--applicant", type=int, metavar="ID", help="for the applicant_* lookups"
    )
    query.add_argument("--margin", type=_rate, help="for the policy tables and curves")
    query.add_argument("--loss-given-default", type=_rate, help="likewise")
    for sub in (
        score,
        rescore,
        applicant,
        query,
        add_command("sql", _sql, "workspace", "statement"),
    ):
        sub.add_argument(
            "--output", help="also write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(SparkSession.getActiveSession() or build_session(), options)
    except LoanlensError as error:
        log.error("%s", error)
        return 1
    return 0
