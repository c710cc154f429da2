"""Tests that distinct-word BPE encoding matches tiktoken and that decoding restores the text."""

import hashlib
import sys
from collections import Counter
from functools import cache

import numpy as np
import pytest
import tiktoken

from loanlens.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec
from loanlens.llm.queries import TOKEN_RANKS_FILE, bpe_round_trip
from loanlens.llm.tokenization import get_tokenizer_path
from loanlens.llm.word_splitter import WordSplitter
from loanlens.operators.lookups import create_local_df
from loanlens.sources.tables import read_table
from tests.helpers import collect_by_key
from tests.llm.samples import (
    make_documents_df,
    get_executed_plan,
    rank_encoding,
    load_sample_rows,
)


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, get_tokenizer_path(TOKEN_RANKS_FILE))


def round_trip(codec, docs_df, **options):
    rows = codec.decode(codec.encode(docs_df, **options)).collect()
    return Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4")), row.decoded) for row in rows
    )


def expected_round_trip(rows):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return Counter(
        (i, tuple(rank_encoding().encode_ordinary(t)), t.encode()) for i, t in texts
    )


@pytest.mark.parametrize("options", [{}, {"buckets": 3, "block_bytes": 5_000}])
def test_round_trip_preserves_all_rows(spark, codec, tiny_dir, options):
    rows = [
        *load_sample_rows(tiny_dir),
        (2000, "a new letter \u088f's\u088f \U00011de0't"),
    ]
    assert round_trip(
        codec, make_documents_df(spark, rows), **options
    ) == expected_round_trip(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "the same row")] * 4])
def test_handles_empty_input_empty_text_and_duplicate_blocks(spark, codec, rows):
    assert round_trip(
        codec, make_documents_df(spark, rows), block_bytes=1
    ) == expected_round_trip(rows)


def test_splitter_matches_tiktoken_for_every_code_point():
    # With a token for each (separator, byte) pair, the IDs reveal whether a character is in the
    # same word as the preceding separator.
    tokens = [bytes([a]) for a in range(256)] + [
        bytes([a, b]) for a in b"a1!" for b in range(256)
    ]
    vocab_kwargs = {
        "mergeable_ranks": {token: n for n, token in enumerate(tokens)},
        "special_tokens": {},
    }
    reference, no_split = (
        tiktoken.Encoding("", pat_str=p, **vocab_kwargs)
        for p in (SPLIT_PATTERN, "(?s).+")
    )
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    splitter = WordSplitter(SPLIT_PATTERN)
    encode_word = cache(no_split.encode_ordinary)
    for separator in "a1!":
        text = separator.join(chars)
        ids = [token for word in splitter.split(text) for token in encode_word(word)]
        assert np.array_equal(ids, reference.encode_ordinary(text))


def test_decodes_unknown_ids_to_null_and_null_to_empty_bytes(spark, codec):
    ids_by_doc = {1: [64, 99_999], 3: [2**32 - 1], 4: [64, 65]}
    rows = [
        (2, None),
        *[
            (doc_id, np.array(ids, "<u4").tobytes())
            for doc_id, ids in ids_by_doc.items()
        ],
    ]
    encoded_df = create_local_df(spark, rows, "doc_id long, ids binary").coalesce(1)
    decoded = collect_by_key(codec.decode(encoded_df), "doc_id")
    assert [decoded[i].decoded for i in (1, 2, 3, 4)] == [None, b"", None, b"ab"]


def test_bpe_round_trip_scans_input_once_and_returns_digests(spark, tiny_dir):
    result_df = bpe_round_trip(spark, tiny_dir)
    assert get_executed_plan(result_df).count("FileScan parquet") == 1
    actual = collect_by_key(result_df, "doc_id")
    for doc in read_table(spark, tiny_dir, "documents").collect():
        ids = np.array(rank_encoding().encode_ordinary(doc.text), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest() for content in (ids, doc.text.encode())
        ]
        assert actual[doc.doc_id] == (doc.doc_id, len(ids), *digests)
