"""Tests that cached per-word tokenization produces the same token IDs as full-text tokenization."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlens.llm.queries import TOKENIZER_FILE
from loanlens.llm.tokenization import (
    CachingTokenizer,
    get_tokenizer_path,
    worker_tokenizer,
)
from tests.llm.samples import EDGE_CASE_ROWS, reference_token_ids

TOKENIZER_DEFINITION = Path(get_tokenizer_path(TOKENIZER_FILE)).read_bytes()
EDGE_CASE_TEXT = st.text("ab1.'sé日   \n\n\t\r\x0b\x1c\x85    　“", max_size=24)


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=1000, deadline=None)
@given(st.lists(EDGE_CASE_TEXT | st.text(max_size=12), min_size=1, max_size=5))
def test_matches_reference_tokenizer_on_arbitrary_whitespace(texts):
    assert encode_texts(worker_tokenizer(TOKENIZER_DEFINITION), texts) == [
        [*reference_token_ids(t), 7] for t in texts
    ]


def test_falls_back_to_full_text_encoding_for_other_tokenizer_types():
    path = get_tokenizer_path("word_bpe_49k.json")
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_texts(CachingTokenizer(Path(path).read_bytes()), texts) == expected
