"""Tests for streaming exact deduplication across batches, restarts and hash collisions."""

import hashlib
import os
import time
from collections import Counter, defaultdict

import duckdb

from loanlens.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from loanlens.llm.queries import exact_duplicates
from loanlens.llm.queries_sql import EXACT_DUPLICATES
from tests.helpers import assert_same_table
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df


def brute_force_decisions(rows):
    groups, decisions = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        decisions.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return decisions


def collect_decisions(deduplicator):
    return Counter(row[:4] for row in deduplicator.decisions().collect())


def test_state_persists_across_restarts(spark, tmp_path):
    first_batch = [*EDGE_CASE_ROWS[::2], *[(i, "A hot text") for i in range(100, 400)]]
    second_batch = [*EDGE_CASE_ROWS[1::2], (7, "a HOT text"), (900, "a hot text")]
    for rows in (first_batch, second_batch):
        make_documents_df(spark, rows).write.parquet(f"{tmp_path}/in", mode="append")
        deduplicator = ExactDeduplicator(spark, f"{tmp_path}/in", f"{tmp_path}/index")
        deduplicator.start(partitions=2).awaitTermination()
    assert collect_decisions(deduplicator) == brute_force_decisions(
        first_batch + second_batch
    )
    hot_key_row = deduplicator.decisions().where("doc_id = 7").first()
    assert (hot_key_row.first_id, hot_key_row.digest) == (
        100,
        hashlib.sha256(b"a hot text").digest(),
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "index/_stream/offsets/1").read_text()
    )


def test_processes_month_old_file_in_new_partition(spark, tmp_path):
    rows_by_lang = {"new": [(1, "a"), (2, "b")], "old": [(3, "A"), (4, "c")]}
    for lang, rows in rows_by_lang.items():
        make_documents_df(spark, rows, partitions=1).write.parquet(
            f"{tmp_path}/in/lang={lang}"
        )
        for file in tmp_path.glob("in/lang=old/part-*"):
            os.utime(file, (time.time() - 31 * 86_400,) * 2)
        deduplicator = ExactDeduplicator(spark, f"{tmp_path}/in", f"{tmp_path}/index")
        deduplicator.start(partitions=2).awaitTermination()
    assert collect_decisions(deduplicator) == brute_force_decisions(
        rows_by_lang["new"] + rows_by_lang["old"]
    )
    deduped_df = deduplicator.survivors().select("doc_id", "lang")
    assert sorted(deduped_df.collect()) == [(2, "new"), (3, "old"), (4, "old")]


def test_resolves_hash_collisions_by_comparing_full_text(spark, tmp_path):
    make_documents_df(spark, EDGE_CASE_ROWS, partitions=2).write.parquet(
        f"{tmp_path}/in"
    )
    deduplicator = ExactDeduplicator(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/index",
        digest=lambda text: bytes([len(text) % 2]),
    )
    deduplicator.start(files_per_batch=1, partitions=2).awaitTermination()
    assert collect_decisions(deduplicator) == brute_force_decisions(EDGE_CASE_ROWS)


def test_drop_exact_duplicates_preserves_columns(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    expected = Counter(
        doc_id
        for doc_id, _, _, is_kept in brute_force_decisions(EDGE_CASE_ROWS).elements()
        if is_kept
    )
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == expected


def test_only_untransformed_scan_is_deduplicated_without_copying(spark, tmp_path):
    make_documents_df(spark, [(1, "a"), (2, "A"), (3, "b")]).write.parquet(
        f"{tmp_path}/in"
    )
    docs = spark.read.parquet(f"{tmp_path}/in")
    for input_df, expected_ids, reads_source in (
        (docs, [2, 3], True),
        (docs.where("doc_id != 2"), [1, 3], False),
    ):
        deduped_df = drop_exact_duplicates(input_df)
        assert sorted(row.doc_id for row in deduped_df.collect()) == expected_ids
        assert set(docs.inputFiles()).issubset(deduped_df.inputFiles()) == reads_source


def test_ignores_files_appended_after_read(spark, tmp_path):
    make_documents_df(spark, [(1, "a"), (2, "b")]).write.parquet(f"{tmp_path}/in")
    docs = spark.read.parquet(f"{tmp_path}/in")
    make_documents_df(spark, [(3, "a")]).write.parquet(f"{tmp_path}/in", mode="append")
    assert sorted(row.doc_id for row in drop_exact_duplicates(docs).collect()) == [1, 2]


def test_job_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        expected = connection.sql(EXACT_DUPLICATES).to_arrow_table()
    assert_same_table(exact_duplicates(spark, small_dir).toArrow(), expected)
