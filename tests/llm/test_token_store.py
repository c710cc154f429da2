"""Tests that the ORC token store round-trips token IDs in order and writes its lookup indexes."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from loanlens.llm.queries import TOKENIZER_FILE, stored_tokens
from loanlens.llm.token_store import TokenStore
from loanlens.llm.tokenization import get_tokenizer_path
from loanlens.sources.tables import read_table
from tests.llm.samples import (
    make_documents_df,
    get_executed_plan,
    reference_token_ids,
    generate_text,
    load_sample_rows,
)


def write_token_store(spark, base_dir, rows, **options):
    store = TokenStore(spark, f"{base_dir}/tokens")
    store.write(
        make_documents_df(spark, rows), get_tokenizer_path(TOKENIZER_FILE), 0, **options
    )
    return store


def test_round_trips_rows_in_doc_id_order_with_contiguous_offsets(
    spark, tiny_dir, tmp_path
):
    rows = load_sample_rows(tiny_dir)
    stored_rows = (
        write_token_store(spark, tmp_path, rows).read().orderBy("start").collect()
    )
    expected = Counter(
        (doc_id, (*reference_token_ids(text), 0)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == expected
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
    files = sorted(tmp_path.glob("tokens/documents/*.orc"))
    assert len(files) > 1
    assert [
        i for file in files for i in orc.read_table(file)["doc_id"].to_pylist()
    ] == doc_ids


def test_stripes_have_run_length_encoding_row_index_and_bloom_filter(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 8)) for doc_id in range(0, 50_000, 2)]
    store = write_token_store(spark, tmp_path, rows, stripe_bytes=20_000)
    apache = spark._jvm.org.apache
    file = next(tmp_path.glob("tokens/documents/*.orc"))
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    record_reader = reader.rows()
    assert reader.getStripes().size() > 1 and reader.getRowIndexStride() == 1_000
    footer = record_reader.readStripeFooter(reader.getStripes().get(0))
    streams = [footer.getStreams(i) for i in range(footer.getStreamsCount())]
    doc_id_stream_kinds = {
        stream.getKind().name() for stream in streams if stream.getColumn() == 1
    }
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= doc_id_stream_kinds
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )
    record_reader.close()

    lookup_df = store.lookup([10, 11])
    assert "In(doc_id" in get_executed_plan(lookup_df)
    assert [row.ids for row in lookup_df.collect()] == [
        [*reference_token_ids(generate_text(10, 8)), 0]
    ]


def test_empty_store_is_readable_and_overwrite_raises(spark, tmp_path):
    assert write_token_store(spark, tmp_path, []).read().count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(spark, tmp_path, [])


def test_job_reports_offsets_and_checksums(spark, tiny_dir):
    offset, expected = 0, []
    for doc in read_table(spark, tiny_dir, "documents").orderBy("doc_id").collect():
        token_ids = np.array([*reference_token_ids(doc.text), 0], "<u4")
        expected.append((doc.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(stored_tokens(spark, tiny_dir).collect()) == expected
