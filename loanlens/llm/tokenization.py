"""Tokenization with the ``tokenizers`` library, using a cache to avoid re-encoding common words."""

from __future__ import annotations

import json
import os
import string
from array import array
from functools import lru_cache
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loanlens.errors import SizeLimitExceededError
from loanlens.llm.arrow_batches import get_utf8_buffers
from loanlens.sources import filesystem

SLICE_BYTES = 4 * 1024 * 1024  # bytes of text to tokenize per batch
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32

_UNICODE_SPACE_LEAD_BYTES = (
    b"\xc2\xe1\xe2\xe3"  # UTF-8 lead bytes of all non-ASCII whitespace
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory given by the ``TOKENIZER_DIR`` env variable."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file to the executors. A path without a scheme is treated as local."""
    path = path if urlparse(path).scheme else f"file:{Path(path).absolute()}"
    if filesystem.size_in_bytes(spark, path) > MAX_VOCABULARY_BYTES:
        raise SizeLimitExceededError(
            f"{path} has more than {MAX_VOCABULARY_BYTES:,} bytes"
        )
    return spark.sparkContext.broadcast(filesystem.read_bytes(spark, path))


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark the offsets where the byte-level pre-tokenizer splits regardless of wider context."""
    raw_bytes = data.tobytes()

    def is_in(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(b in byte_values for b in range(256))), bool
        )

    is_start = np.zeros(len(data) + 1, bool)
    whitespace = string.whitespace.encode()
    # The last whitespace byte before a word starts a pre-token; only a space is joined to the word.
    before_word = (
        is_in(whitespace)[:-1] & ~is_in(whitespace + _UNICODE_SPACE_LEAD_BYTES)[1:]
    )
    is_start[:-2] = before_word
    is_start[1:-1] |= before_word & (data[:-1] != ord(" "))
    is_start[1:-1] |= is_in(string.ascii_letters.encode())[:-1] & (data[1:] < ord("A"))
    return is_start


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition["added_tokens"])
    )


class CachingTokenizer:
    """A ``Tokenizer`` wrapper that produces identical ids but only encodes uncached words.

    A plain byte-level tokenizer never merges across word boundaries, so texts can be split there
    and each word looked up in a cache. Other tokenizers fall back to encoding whole texts. No
    special tokens are added, and special token strings in the input are treated as ordinary text.
    """

    def __init__(self, definition: bytes):
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._library = Tokenizer.from_buffer(definition)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``end_id`` after each text, and text offsets."""
        data, text_offsets = get_utf8_buffers(texts)
        is_start = (
            _word_start_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_start[np.maximum(text_offsets - 1, 0)] = (
            False  # lookahead crossed into the next text
        )
        is_start[text_offsets] = True
        boundaries = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        packed_ids, word_offsets = get_utf8_buffers(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        ids = np.insert(packed_ids.view(np.int32), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), 4096):
            indices = cache_misses[start : start + 4096]
            texts = [word.decode(errors="replace") for word in words[indices]]
            encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
            for i, word, encoding in zip(indices, words[indices], encodings):
                packed_ids[i] = array("i", encoding.ids).tobytes()
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_BYTES
                ):
                    self._known[word] = packed_ids[i]
        return pa.array(packed_ids, pa.large_binary())


@lru_cache(maxsize=1)
def worker_tokenizer(definition: bytes) -> CachingTokenizer:
    """Return one tokenizer per Python worker, so that its word cache is reused across tasks."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already uses all cores
    return CachingTokenizer(definition)
