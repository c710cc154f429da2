"""Tests that streaming jobs process each record exactly once across failures and restarts."""

import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanlens.models.logistic import LogisticModel
from loanlens.operators import matrix
from loanlens.operators.model_input import clean_features
from loanlens.plans.ingest import write_tables
from loanlens.plans.scoring import Scorer
from loanlens.queries import loading_sql, marts_sql, streams_sql
from loanlens.sources.keyed_table import KeyedTable
from loanlens.sources.schemas import MODEL_SCORES, TABLE_SCHEMAS
from loanlens.sources.tables import TableFolder, read_table
from loanlens.sources.versions import VersionedFolder
from loanlens.streaming import batches
from loanlens.streaming.arrears import BureauArrearsStream
from loanlens.streaming.batches import (
    read_appended_table,
    publish_batches,
    replay,
    read_parquet_stream,
)
from loanlens.streaming.deliveries import DeliveryStream
from loanlens.streaming.installments import InstallmentFeatureStream
from loanlens.streaming.monitor import ThresholdMonitor
from loanlens.streaming.scoring import ApplicationScoringStream
from tests.helpers import assert_same_table, run_sql

STREAMS = {
    "installments_payments": (InstallmentFeatureStream, marts_sql.INSTALLMENT_FEATURES),
    "bureau_balance": (BureauArrearsStream, streams_sql.BUREAU_ARREARS, "bureau"),
    "bureau_delivery_lines": (DeliveryStream, streams_sql.DAILY_LOAD_STATISTICS),
    "model_scores": (ThresholdMonitor, streams_sql.FIXED_THRESHOLD_POLICY),
}


@pytest.fixture
def two_stops(monkeypatch):
    """Inject one failure just before the second micro-batch is published and one just after."""
    original_publish = VersionedFolder.publish
    failure_points = ["after", "before"]

    def publish_with_failures(folder, draft):
        failure_point = failure_points.pop() if draft.number == 2 else None
        if failure_point != "before":
            original_publish(folder, draft)
        if failure_point:
            raise OSError("stopped for the test")

    monkeypatch.setattr(VersionedFolder, "publish", publish_with_failures)


def run_with_two_restarts(spark, job, table_name, data_dir, tmp_path):
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    (tmp_path / "in").mkdir()

    def write_input_file(part, days_old=0):
        pq.write_table(source_table[part::3], path := tmp_path / f"in/{part}.parquet")
        os.utime(path, (time.time() - days_old * 86_400,) * 2)

    def run_stream():
        job.start(
            read_parquet_stream(spark, f"{tmp_path}/in", TABLE_SCHEMAS[table_name], 1)
        ).awaitTermination()

    write_input_file(0)
    write_input_file(1)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_stream()
    write_input_file(2, days_old=31)
    run_stream()
    assert VersionedFolder(spark, f"{tmp_path}/out").count() == 3


@pytest.mark.usefixtures("two_stops")
@pytest.mark.parametrize("table", STREAMS)
def test_restarted_stream_matches_batch_result(spark, awkward_dir, tmp_path, table):
    job_class, sql, *lookup_tables = STREAMS[table]
    job = job_class(
        spark,
        f"{tmp_path}/out",
        *[read_table(spark, awkward_dir, t) for t in lookup_tables],
    )
    run_with_two_restarts(spark, job, table, awkward_dir, tmp_path)
    assert_same_table(job.result().toArrow(), run_sql(sql, awkward_dir))
    if job_class is DeliveryStream:
        expected = run_sql(loading_sql.DELIVERY_TYPED_LOAD, awkward_dir)
        processed_df = job.accepted().unionByName(
            job.quarantine(), allowMissingColumns=True
        )
        assert_same_table(
            processed_df.select(expected.column_names).toArrow(), expected
        )


@pytest.mark.usefixtures("two_stops")
def test_restarted_stream_scores_each_application_exactly_once(
    spark, tiny_dir, tmp_path
):
    tables = TableFolder(spark, tiny_dir)
    marts = write_tables(spark, matrix.build_history_marts(tables), f"{tmp_path}/marts")
    labelled_df = matrix.join_history_features(
        tables["application_train"], marts.values()
    )
    train_df = labelled_df.select("target", "ext_source_2", "bureau_credit_count")
    scorer = Scorer(LogisticModel.fit(clean_features(train_df)), lambda: marts)
    job = ApplicationScoringStream(spark, f"{tmp_path}/out", scorer)
    run_with_two_restarts(spark, job, "application_test", tiny_dir, tmp_path)
    assert_same_table(
        job.result().toArrow(), scorer.decide(tables["application_test"]).toArrow()
    )


def test_installment_distinct_counts_update_without_reading_stored_features(
    spark, tmp_path, monkeypatch
):
    input_batches = [
        [*[(1, 200, 200)] * 5_000, (1, 200, 127), (1, None, -1), (2, 200, None)],
        [(1, 200, 200), (1, 201, 127), (1, 201, 128), (1, 201, -1), (3, None, None)],
    ]
    (tmp_path / "in").mkdir()
    payments_stream = read_parquet_stream(
        spark, f"{tmp_path}/in", TABLE_SCHEMAS["installments_payments"]
    )
    job = InstallmentFeatureStream(spark, f"{tmp_path}/out", partitions=2)
    with monkeypatch.context() as patch:
        patch.delattr(KeyedTable, "read")
        for part, rows in enumerate(input_batches):
            columns = dict(
                zip(["sk_id_curr", "sk_id_prev", "num_instalment_number"], zip(*rows))
            )
            pq.write_table(pa.table(columns), tmp_path / f"in/{part}.parquet")
            job.start(payments_stream).awaitTermination()

    count_columns = [
        f"installment_{entity}_count" for entity in ("record", "contract", "number")
    ]
    actual = sorted(job.result().select("sk_id_curr", *count_columns).collect())
    assert actual == [(1, 5_006, 2, 4), (2, 1, 1, 0), (3, 1, 0, 0)]
    changes_df = KeyedTable(spark, f"{tmp_path}/out", "sk_id_curr").changes_after(1)
    assert sorted(row.sk_id_curr for row in changes_df.collect()) == [1, 3]


def test_new_checkpoint_with_existing_output_fails(spark, tiny_dir, tmp_path):
    scores_stream = replay(
        spark, f"{tiny_dir}/model_scores.parquet", MODEL_SCORES, batches=2
    )
    ThresholdMonitor(spark, f"{tmp_path}/out").start(scores_stream).awaitTermination()
    ignore_checkpoint = shutil.ignore_patterns("_stream")
    shutil.copytree(tmp_path / "out", tmp_path / "restored", ignore=ignore_checkpoint)
    with pytest.raises(StreamingQueryException, match="does not continue"):
        ThresholdMonitor(spark, f"{tmp_path}/restored").start(
            scores_stream
        ).awaitTermination()


@pytest.mark.parametrize("files", [1, 6])
def test_replay_produces_multiple_micro_batches(spark, tiny_dir, tmp_path, files):
    read_table(spark, tiny_dir, "model_scores").repartition(files).write.parquet(
        f"{tmp_path}/in"
    )
    monitor = ThresholdMonitor(spark, f"{tmp_path}/out")
    monitor.start(replay(spark, f"{tmp_path}/in", MODEL_SCORES)).awaitTermination()
    assert VersionedFolder(spark, f"{tmp_path}/out").count() == 3
    expected = run_sql(streams_sql.FIXED_THRESHOLD_POLICY, tiny_dir)
    assert_same_table(monitor.result().toArrow(), expected)


def test_appended_table_is_read_from_compacted_segments(
    spark, tmp_path, monkeypatch, two_stops
):
    monkeypatch.setattr(batches, "SEGMENTS_PER_MERGE", 2)
    numbers_df = spark.range(70, numPartitions=7)
    versions = VersionedFolder(spark, f"{tmp_path}/out")
    numbers_df.write.parquet(f"{tmp_path}/in")

    def write_batch(batch_df, draft):
        batch_df.write.parquet(f"{draft.path}/numbers.parquet")

    def run_stream():
        input_stream = read_parquet_stream(
            spark, f"{tmp_path}/in", numbers_df.schema, 1
        )
        publish_batches(
            input_stream, versions, write_batch, appends=["numbers"]
        ).awaitTermination()

    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_stream()
    run_stream()
    appended_df = read_appended_table(versions, "numbers")
    assert sorted(appended_df.collect()) == numbers_df.collect()
    assert [size for _, size in versions.require().notes["segments"]] == [4, 2, 1]
    assert len(appended_df.inputFiles()) == 3
