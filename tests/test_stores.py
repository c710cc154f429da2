"""Tests for atomic publishing, overwrite protection and write/read round trips of outputs."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import desc, isnull
from pytest import approx

from loanlens.errors import OutputExistsError, MissingInputError
from loanlens.operators.lookups import create_local_df
from loanlens.queries import evaluation_sql, stores
from loanlens.sources.exports import write_report
from loanlens.sources.keyed_table import KeyedTable
from loanlens.sources.schemas import MODEL_SCORES
from loanlens.sources.versions import VersionedFolder
from tests.helpers import read_csv_rows, run_sql


def test_only_committed_versions_become_current(spark, tmp_path):
    folder = VersionedFolder(spark, f"{tmp_path}/a [b] {{c}}")
    with pytest.raises(MissingInputError):
        folder.require()
    with folder.publishing() as first_draft:
        first_draft.notes["says"] = "first"
    with pytest.raises(OutputExistsError):
        folder.draft()
    with pytest.raises(KeyboardInterrupt), folder.publishing(overwrite=True):
        raise KeyboardInterrupt
    assert folder.require().notes == {"says": "first"}

    stale_draft = folder.draft(overwrite=True)
    winning_draft = folder.draft(overwrite=True)
    folder.publish(winning_draft)
    with pytest.raises(OutputExistsError):
        folder.publish(stale_draft)
    assert [version.path for version in folder.history()] == [
        first_draft.path,
        winning_draft.path,
    ]


def test_keyed_table_upserts_match_dict_across_compactions(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), "id", max_layers=3), {}
    batches = [
        {1: "a", 2: "b", 3: "c"},
        {2: None, 4: "d"},
        {},
        {2: "e", 1: None},
        {9: None, 3: "f"},
    ]
    for batch in batches:
        table.upsert(
            create_local_df(spark, batch.items(), "id int, text string"), isnull("text")
        )
        expected = {key: text for key, text in (expected | batch).items() if text}
        assert sorted(table.read().select("id", "text").collect()) == sorted(
            expected.items()
        )
    assert len(table.versions.require().notes["layers"]) == 2
    assert sorted(row.id for row in table.changes_after(3).collect()) == [1, 2, 3, 9]

    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(1).selectExpr("int(id)", "string(raise_error('stop')) AS text")
        )
    assert table.read().count() == len(expected)


def test_run_records_preserve_nulls_and_precision(spark, awkward_dir):
    def query_holdout_by_model(sql):
        rows = run_sql(
            f"FROM ({sql}) WHERE cohort = 'holdout'", awkward_dir
        ).to_pylist()
        return {row["model_name"]: row for row in rows}

    started_at = datetime.now(UTC)
    records = stores.run_metrics_store(spark, awkward_dir).toArrow().to_pylist()
    metrics = query_holdout_by_model(evaluation_sql.SCORE_METRICS)
    confusion = query_holdout_by_model(evaluation_sql.CONFUSION_METRICS)
    test_model_names = list(
        run_sql("FROM model_scores WHERE cohort = 'test'", awkward_dir)[1].to_numpy()
    )
    assert sorted(record["model_name"] for record in records) == sorted(metrics)
    for record in records:
        expected = metrics[record["model_name"]] | confusion[record["model_name"]]
        expected["validation_rows"] = expected["row_count"]
        expected["validation_positive_rate"] = (
            expected["bad_count"] / expected["row_count"]
        )
        expected["test_rows"] = test_model_names.count(record.pop("model_name"))
        assert started_at <= record.pop("recorded_at") <= datetime.now(UTC)
        assert record == approx({name: expected[name] for name in record}, abs=1e-12)


def test_version_count_matches_number_of_published_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for published_count in range(10):
        assert folder.count() == published_count
        folder.publish(folder.draft(overwrite=True))


def test_write_report_sorts_rows_and_skips_empty_reports(spark, tmp_path):
    report_df = create_local_df(
        spark, [(1, ' "é", '), (3, None), (2, "x")], "n int, text string"
    )
    write_report(report_df, f"{tmp_path}/full", [desc("n")])
    write_report(report_df.where("n > 5"), f"{tmp_path}/empty", ["n"])
    assert [row["text"] for row in read_csv_rows(tmp_path / "full")] == [
        "",
        "x",
        ' "é", ',
    ]
    assert not (tmp_path / "empty").exists()
