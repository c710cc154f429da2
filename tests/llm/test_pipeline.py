"""End-to-end tests that each pipeline stage is applied and the cleaned documents are packed."""

import numpy as np
import pytest

import corpus_pipeline
from loanlens.operators.lookups import create_local_df
from loanlens.session import checkpoint_to_parquet
from loanlens.sources.tables import read_table
from tests.llm.samples import CLASHING_COLUMNS, EDGE_CASE_ROWS, reference_token_ids


@pytest.fixture(scope="module")
def stage_outputs(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    longest_docs = docs.orderBy("n_chars", ascending=False).take(3)
    injected_rows = [
        (500, longest_docs[0].text.replace("e", "E")),
        (501, longest_docs[1].text.replace(" ", "  ")),
        # The email address is synthetic test data.
        (502, longest_docs[2].text[:400] + " ann@mail.example.org"),
        *[(503, longest_docs[2].text[400:900])] * 2,
    ]
    injected_df = create_local_df(
        spark, injected_rows + EDGE_CASE_ROWS, "doc_id long, text string"
    )
    docs = docs.unionByName(injected_df, allowMissingColumns=True)
    docs = docs.selectExpr("*", *[f"'extra' AS {name}" for name in CLASHING_COLUMNS])
    outputs = {"input": docs, "originals": [doc.doc_id for doc in longest_docs]}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = checkpoint_to_parquet(stage(spark, docs, tiny_dir), name)
    return outputs


def ids(df):
    return [row.doc_id for row in df.select("doc_id").collect()]


def test_all_stages_except_last_preserve_schema(stage_outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stage_outputs[name].dtypes == stage_outputs["input"].dtypes


def test_drops_documents_with_undetermined_language(stage_outputs):
    retained_ids = set(ids(stage_outputs["language_id"]))
    assert (
        retained_ids.isdisjoint([1001, 1002, 1003, 1004])
        and len(retained_ids & set(range(200))) >= 198
    )


def test_removes_exact_and_near_duplicates(stage_outputs):
    exact_dedup_ids = ids(stage_outputs["exact_dedup"])
    near_dedup_ids = ids(stage_outputs["simhash_dedup"])
    exact_original_id, near_original_id, _ = stage_outputs["originals"]
    assert (
        500 in exact_dedup_ids
        and exact_original_id not in exact_dedup_ids
        and exact_dedup_ids.count(503) == 1
    )
    assert (
        501 in exact_dedup_ids
        and 501 not in near_dedup_ids
        and near_original_id in near_dedup_ids
    )


def test_masks_pii_before_packing(stage_outputs):
    masked_doc = stage_outputs["pii"].where("doc_id = 502").first()
    assert masked_doc.text.endswith(" [EMAIL]") and masked_doc.n_chars == len(
        masked_doc.text
    )
    packed_df = stage_outputs["best_fit_packing"]
    chunk = packed_df.where("doc_id = 502").first()
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [
        *reference_token_ids(masked_doc.text),
        2,
    ]
    assert (
        packed_df.where("piece = 0").count() == stage_outputs["simhash_dedup"].count()
    )


def test_handles_empty_corpus(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "documents").limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_resumes_after_failure_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch
):
    executed_stages = []
    pending_errors = [OSError("stopped for the test")]

    def make_filter_stage(excluded_id):
        def stage(spark, docs, sf_dir):
            executed_stages.append(excluded_id)
            if excluded_id == 1 and pending_errors:
                raise pending_errors.pop()
            return docs.where(docs.id != excluded_id)

        return f"without_{excluded_id}", stage

    def run_pipeline():
        executed_stages.clear()
        return sorted(
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(i) for i in range(3)]
    )
    spark.range(4).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(OSError, match="stopped for the test"):
        run_pipeline()
    assert (run_pipeline(), executed_stages) == ([(3,)], [1, 2])
    assert (run_pipeline(), executed_stages) == ([(3,)], [])
    spark.range(9, 10).write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    assert (run_pipeline(), executed_stages) == ([(3,), (9,)], [0, 1, 2])


def test_partitioned_and_unpartitioned_input_produce_same_chunks(
    spark, tiny_dir, tmp_path
):
    docs = read_table(spark, tiny_dir, "documents")
    docs.write.partitionBy("lang").parquet(f"{tmp_path}/documents.parquet")
    unpartitioned_df, partitioned_df = (
        corpus_pipeline.run(spark, str(input_dir)) for input_dir in (tiny_dir, tmp_path)
    )
    assert sorted(ids(unpartitioned_df)) == sorted(ids(partitioned_df)) != []
