"""Substring deduplication that removes repeated spans of consecutive sentences."""

from __future__ import annotations

import re
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, inline, struct

from loanlens.llm.arrow_batches import Batches, map_batches, split_batches_by_bytes
from loanlens.llm.corpus import select_id_and_text, salted_join_groups, row_key
from loanlens.session import checkpoint_to_parquet

# A sentence ends at a newline, a full-width terminator, or a terminator followed by whitespace.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["')\]»”]*\s+)""")
_SLICE_BYTES = 2 * 1024 * 1024
MIN_CHARS = 100  # shorter matches may be common phrases that co-occur by chance
LONG_RUN_CHARS = (
    128  # one or two sentences of this length are unlikely to repeat by chance
)
_SPAN_TYPE = pa.struct({"span": pa.binary(), "first": pa.int32(), "end": pa.int32()})


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that the split is lossless."""
    boundaries = [
        0,
        *(match.end() for match in _SENTENCE_END.finditer(text)),
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(boundaries) if start < end]


def hash_text_spans(
    text: str, span_sentences: int, long_run_chars: int
) -> list[tuple[bytes, int, int]]:
    """Return each span's 128-bit hash and its start and exclusive end sentence indices.

    A span is any run of ``span_sentences`` consecutive sentences, or a shorter run with at least
    ``long_run_chars`` characters after whitespace normalization.
    """
    normalized = [" ".join(sentence.split()) for sentence in split_sentences(text)]
    encoded = [sentence.encode() for sentence in normalized]
    offsets = [0, *accumulate(map(len, normalized))]
    return [
        (xxhash.xxh3_128_digest(b"\n".join(encoded[start:end])), start, end)
        for length in range(1, span_sentences + 1)
        for start, end in enumerate(range(length, len(normalized) + 1))
        if length == span_sentences or offsets[end] - offsets[start] >= long_run_chars
    ]


def compute_span_hashes(
    docs_df: DataFrame, span_sentences: int, long_run_chars: int
) -> DataFrame:
    """Return every ``span`` hash with its row key and sentence range, computed in a single pass."""

    def hash_spans(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
            texts = batch["text"].to_pylist()
            hashes = [
                hash_text_spans(text, span_sentences, long_run_chars) for text in texts
            ]
            spans = pa.array(hashes, pa.list_(_SPAN_TYPE))
            yield batch.drop_columns("text").append_column("spans", spans)

    keyed_df = select_id_and_text(docs_df).select(row_key().alias("row_key"), "text")
    schema = (
        "row_key struct<doc_id: long, text_hash: long>, "
        "spans array<struct<span: binary, first: int, end: int>>"
    )
    doc_spans_df = checkpoint_to_parquet(
        map_batches(keyed_df, hash_spans, schema), "spans"
    )
    return doc_spans_df.select("row_key", inline("spans"))


def _remove_covered_sentences(
    text: str, covered_indices: set[int], min_chars: int
) -> tuple[str, int]:
    """Drop covered runs of at least ``min_chars``; return the text and removed sentence count."""
    sentences = split_sentences(text)
    kept_sentences = []
    for is_covered, indices in groupby(
        range(len(sentences)), covered_indices.__contains__
    ):
        run = [sentences[i] for i in indices]
        if not is_covered or sum(map(len, run)) < min_chars:
            kept_sentences += run
    return "".join(kept_sentences), len(sentences) - len(kept_sentences)


def _remove_spans_in_batches(min_chars: int, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        removed_counts = np.zeros((2, len(batch)), np.int64)
        for row_idx, duplicate_ranges in enumerate(batch["repeats"].to_pylist()):
            if duplicate_ranges:
                covered_indices = {
                    i for start, end in duplicate_ranges for i in range(start, end)
                }
                cleaned_text, num_removed = _remove_covered_sentences(
                    texts[row_idx], covered_indices, min_chars
                )
                removed_counts[:, row_idx] = num_removed, len(texts[row_idx]) - len(
                    cleaned_text
                )
                texts[row_idx] = cleaned_text
        columns = {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.string()),
            "removed_sentences": removed_counts[0],
            "removed_chars": removed_counts[1],
        }
        yield pa.record_batch(columns)


def remove_repeated_spans(
    docs_df: DataFrame,
    span_sentences: int = 3,
    min_chars: int = MIN_CHARS,
    long_run_chars: int = LONG_RUN_CHARS,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_sentences`` and ``removed_chars``.

    A span is any run of ``span_sentences`` consecutive sentences, in any script. A shorter run also
    counts if it has at least ``long_run_chars`` characters, because a long passage may have few
    sentence boundaries, and its outer sentences no longer match when pasted into another text.
    Adjacent or overlapping duplicate spans are merged, and merged runs shorter than ``min_chars``
    characters are kept. Only whole sentences are removed.

    Spans are compared after whitespace normalization. The first occurrence is the one with the
    lowest ``doc_id`` (nulls first) and then the earliest position; later occurrences are removed,
    including those in the same text. Rows with the same id and text count as one document and get
    the same result. A text with nothing to remove is returned unchanged.
    """
    spans_df = compute_span_hashes(docs_df, span_sentences, long_run_chars)
    position = struct("row_key", "first")
    groups_df = spans_df.groupBy("span").agg(
        F.min(position).alias("origin"), count("*").alias("group_size")
    )
    repeated_spans_df = checkpoint_to_parquet(
        groups_df.where("group_size > 1"), "repeated-spans"
    )
    duplicates_df = salted_join_groups(spans_df, repeated_spans_df, "span").where(
        position != col("origin")
    )
    ranges_df = duplicates_df.groupBy("row_key").agg(
        collect_set(array("first", "end")).alias("repeats")
    )
    joined_df = (
        select_id_and_text(docs_df)
        .withColumn("row_key", row_key())
        .join(ranges_df, "row_key", "left")
    )
    schema = "doc_id long, text string, removed_sentences long, removed_chars long"
    return map_batches(
        joined_df.drop("row_key"), partial(_remove_spans_in_batches, min_chars), schema
    )
