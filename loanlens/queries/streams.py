"""Queries that backfill the streaming jobs by replaying a stored table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.models.logistic import LogisticModel
from loanlens.operators import matrix
from loanlens.operators.model_input import clean_features
from loanlens.plans.ingest import write_tables
from loanlens.plans.scoring import Scorer
from loanlens.session import new_scratch_folder
from loanlens.sources.schemas import TABLE_SCHEMAS
from loanlens.sources.tables import TableFolder, read_table, table_path
from loanlens.streaming.arrears import BureauArrearsStream
from loanlens.streaming.batches import replay
from loanlens.streaming.deliveries import DeliveryStream
from loanlens.streaming.installments import InstallmentFeatureStream
from loanlens.streaming.monitor import ThresholdMonitor
from loanlens.streaming.scoring import ApplicationScoringStream


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def stream_installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each applicant's repayment features from streamed payment records."""
    job = InstallmentFeatureStream(
        spark, new_scratch_folder(spark, "installment-features")
    )
    job.start(
        _replay_table(spark, data_dir, "installments_payments")
    ).awaitTermination()
    return job.result()


def stream_bureau_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each applicant's bureau arrears from streamed monthly statuses."""
    bureau_df = read_table(spark, data_dir, "bureau")
    job = BureauArrearsStream(spark, new_scratch_folder(spark, "arrears"), bureau_df)
    job.start(_replay_table(spark, data_dir, "bureau_balance")).awaitTermination()
    return job.result()


def stream_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest or quarantine streamed delivery lines and return the daily load statistics."""
    job = DeliveryStream(spark, new_scratch_folder(spark, "deliveries"))
    job.start(
        _replay_table(spark, data_dir, "bureau_delivery_lines")
    ).awaitTermination()
    return job.result()


def stream_threshold_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute metrics per probability threshold from streamed labelled scores."""
    job = ThresholdMonitor(spark, new_scratch_folder(spark, "monitor"))
    job.start(_replay_table(spark, data_dir, "model_scores")).awaitTermination()
    return job.result()


def stream_application_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts and a logistic model, then return decisions for streamed applications."""
    tables = TableFolder(spark, data_dir)
    output_dir = new_scratch_folder(spark, "scoring")
    marts = write_tables(spark, matrix.build_history_marts(tables), output_dir)
    labelled_df = matrix.join_history_features(
        tables["application_train"], marts.values()
    )
    LogisticModel.fit(clean_features(labelled_df).checkpointed()).save(
        spark, f"{output_dir}/model"
    )

    scorer = Scorer(LogisticModel.load(spark, f"{output_dir}/model"), lambda: marts)
    job = ApplicationScoringStream(spark, f"{output_dir}/decisions", scorer)
    job.start(_replay_table(spark, data_dir, "application_test")).awaitTermination()
    return job.result()
