"""Byte-level BPE that encodes each distinct word in the corpus exactly once.

1. Explode the texts into pre-tokens ("words") with their positions.
2. Partition the words by hash, and encode each distinct word within its partition.
3. Join the token ids back to the positions, and reassemble each text in order.

Shuffling one row per word occurrence would move several times the corpus size, and frequent words
such as "the" would cause skew. Step 1 therefore dictionary-encodes one block of documents at a time,
storing its distinct words and a word index for each position. Only the word lists go through step 2.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlens.llm.arrow_batches import (
    Batches,
    to_binary_array,
    chunk_ranges,
    map_batches,
    lengths_to_offsets,
    split_batches_by_bytes,
    get_utf8_buffers,
)
from loanlens.llm.corpus import select_id_and_text
from loanlens.llm.tokenization import broadcast_vocabulary
from loanlens.llm.word_splitter import WordSplitter

# GPT-2 pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 16 * 1024 * 1024
_WORD_BATCH_SIZE = 250_000

_BLOCK_SCHEMA = (
    "block binary, doc_ids array<long>, word_counts array<long>, positions binary, "
    "word_lists array<struct<bucket: long, words: binary>>"
)


def _compress_uint32(values: np.ndarray) -> bytes:
    """Compress uint32 values, grouping bytes by significance for a better compression ratio."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def _decompress_uint32(compressed: bytes) -> np.ndarray:
    size = int.from_bytes(compressed[:8], "little")
    planes = np.frombuffer(pa.decompress(compressed[8:], 4 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<u4").ravel()


def _compress_lists(lists: Sequence[Sequence[int]]) -> bytes:
    return _compress_uint32(
        np.fromiter(chain([len(lists)], map(len, lists), *lists), np.uint32)
    )


def _decompress_lists(compressed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the list offsets and the flattened elements."""
    values = _decompress_uint32(compressed)
    return lengths_to_offsets(values[1 : 1 + values[0]]), values[1 + values[0] :]


def _parse_ranks(vocabulary: bytes) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, vocabulary.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _build_word_encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """Build an encoder that applies BPE merges to a single word without splitting it again."""
    ranks = _parse_ranks(vocabulary)
    return tiktoken.Encoding(
        "words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )


def _build_word_block(
    docs: pa.RecordBatch, splitter: WordSplitter, buckets: int
) -> dict:
    """Dictionary-encode a block as distinct words per hash bucket and a word index per position."""
    word_to_index: dict[str, int] = defaultdict(count().__next__)
    # Use a content hash as the block id so that it is stable across task retries.
    doc_ids = docs["doc_id"].to_pylist()
    block_hash = xxhash.xxh3_128()
    sequences = []
    for doc_id, text in zip(doc_ids, docs["text"]):
        content = text.as_buffer().to_pybytes()
        block_hash.update(f"{doc_id},{len(content)}:".encode() + content)
        doc_words = splitter.split(content.decode(errors="replace"))
        sequences.append(
            np.fromiter(
                map(word_to_index.__getitem__, doc_words), np.int32, len(doc_words)
            )
        )
    words = np.array([word.encode() for word in word_to_index], object)
    word_buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words)) % buckets
    )
    order = np.argsort(word_buckets, kind="stable")
    bucket_ids, bucket_starts = np.unique(word_buckets[order], return_index=True)
    return {
        "block": block_hash.digest(),
        "doc_ids": doc_ids,
        "word_counts": [len(sequence) for sequence in sequences],
        # Words are indexed in order of first occurrence, so frequent words get small indices.
        "positions": _compress_uint32(
            np.concatenate([np.argsort(order), *sequences], dtype=np.int32)
        ),
        "word_lists": [
            {"bucket": bucket, "words": _compress_lists(words[indices])}
            for bucket, indices in zip(bucket_ids, np.split(order, bucket_starts[1:]))
        ],
    }


def _encode_word_lists(batches: Batches, encoder: tiktoken.Encoding) -> Batches:
    """Encode word lists, sorted by bucket, as token ids. Only the current bucket is cached."""
    current_bucket, cache = None, {}
    for batch in batches:
        id_lists = []
        for bucket, compressed in zip(batch["bucket"].to_pylist(), batch["words"]):
            if bucket != current_bucket:
                current_bucket, cache = bucket, {}
            offsets, byte_values = _decompress_lists(compressed.as_py())
            data, offsets = byte_values.astype(np.uint8).tobytes(), offsets.tolist()
            words = [data[start:end] for start, end in zip(offsets, offsets[1:])]
            for word in words:
                if word not in cache:
                    cache[word] = encoder.encode_ordinary(word.decode())
            id_lists.append(_compress_lists([cache[word] for word in words]))
        yield batch.select(["block", "bucket"]).append_column(
            "ids", pa.array(id_lists, pa.binary())
        )


def _reassemble_documents(
    blocks: pa.Table, encoded_words: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids. Identical blocks share a hash, so they arrive in one group."""
    ids_by_bucket = dict(zip(encoded_words["bucket"].to_pylist(), encoded_words["ids"]))
    for block in blocks.to_pylist():
        id_lists = [pa.array([], pa.list_(pa.int32()))]
        for word_list in block["word_lists"]:
            offsets, ids = _decompress_lists(ids_by_bucket[word_list["bucket"]].as_py())
            id_lists.append(pa.ListArray.from_arrays(offsets, ids.astype(np.int32)))
        word_ids = pa.concat_arrays(id_lists)
        inverse_order, positions = np.split(
            _decompress_uint32(block["positions"]), [len(word_ids)]
        )
        word_ids = word_ids.take(inverse_order)
        offsets = lengths_to_offsets(block["word_counts"])
        for start, end in chunk_ranges(offsets, _WORD_BATCH_SIZE):
            words = word_ids.take(positions[offsets[start] : offsets[end]])
            doc_offsets = words.offsets.take(offsets[start : end + 1] - offsets[start])
            doc_ids = pa.array(block["doc_ids"][start:end], pa.int64())
            ids = to_binary_array(
                words.values.to_numpy().astype("<u4"), doc_offsets.to_numpy()
            )
            yield pa.record_batch({"doc_id": doc_ids, "ids": ids})


@lru_cache(maxsize=1)
def _build_token_table(vocabulary: bytes) -> pa.RecordBatch:
    ranks = _parse_ranks(vocabulary)
    return pa.record_batch(
        {"id": pa.array(ranks.values(), pa.uint32()), "bytes": list(ranks)}
    )


def _join_token_bytes(packed_ids: pa.Array, tokens: pa.RecordBatch) -> pa.Array:
    """Hash join each row's token ids with the token table and concatenate the matched bytes."""
    data, offsets = get_utf8_buffers(packed_ids)
    matches = pc.index_in(data.view("<u4"), tokens["id"])
    text, token_offsets = get_utf8_buffers(tokens["bytes"].take(matches).fill_null(b""))
    unmatched = lengths_to_offsets(matches.is_null().to_numpy(zero_copy_only=False))[
        offsets // 4
    ]
    decoded = to_binary_array(text, token_offsets[offsets // 4])
    return pc.if_else(np.diff(unmatched) == 0, decoded, None)


class BytePairCodec:
    """BPE encoder and decoder backed by a ``.tiktoken`` ranks file, without special tokens.

    A document's ``ids`` are stored as a single binary value of little-endian uint32 token ids.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        self._spark = spark
        self._vocabulary = broadcast_vocabulary(spark, ranks_path)
        self._splitter = WordSplitter(pattern)

    def encode(
        self,
        docs: DataFrame,
        buckets: int | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``doc_id`` and ``ids`` for each row; null or empty text produces no token ids.

        A task holds one block, or the distinct words of one bucket, in memory at a time.
        ``buckets`` defaults to four times the number of shuffle partitions.
        """
        buckets = buckets or 4 * int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        vocabulary = self._vocabulary
        splitter = self._splitter

        def build_blocks(batches: Batches) -> Batches:
            for block in split_batches_by_bytes(batches, block_bytes):
                yield pa.RecordBatch.from_pylist(
                    [_build_word_block(block, splitter, buckets)], arrow_schema
                )

        def explode_word_lists(batches: Batches) -> Batches:
            for batch in batches:
                word_lists = batch["word_lists"]
                block_ids = batch["block"].take(word_lists.value_parent_indices())
                exploded = pa.RecordBatch.from_struct_array(word_lists.flatten())
                yield exploded.append_column("block", block_ids)

        def encode_words(batches: Batches) -> Batches:
            return _encode_word_lists(batches, _build_word_encoder(vocabulary.value))

        def reassemble(blocks: pa.Table, encoded_words: pa.Table) -> pa.Table:
            return pa.Table.from_batches(_reassemble_documents(blocks, encoded_words))

        arrow_schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
        # Both consumers read all columns, so Spark reuses this exchange and scans the texts once.
        blocks_df = map_batches(
            select_id_and_text(docs), build_blocks, _BLOCK_SCHEMA
        ).repartition("block")
        words_df = map_batches(
            blocks_df, explode_word_lists, "bucket long, words binary, block binary"
        )
        words_df = words_df.repartition("bucket").sortWithinPartitions("bucket")
        ids_df = map_batches(
            words_df, encode_words, "block binary, bucket long, ids binary"
        )
        cogrouped = blocks_df.groupBy("block").cogroup(ids_df.groupBy("block"))
        return cogrouped.applyInArrow(reassemble, "doc_id long, ids binary")

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the ``decoded`` bytes for each row.

        Null ``ids`` are treated as empty, and ``decoded`` is null if any id is out of vocabulary.
        The token table is broadcast and joined one batch at a time, which avoids a shuffle.
        """
        vocabulary = self._vocabulary

        def decode_batches(batches: Batches) -> Batches:
            tokens = _build_token_table(vocabulary.value)
            for batch in split_batches_by_bytes(batches, 4 * _WORD_BATCH_SIZE, "ids"):
                yield batch.append_column(
                    "decoded", _join_token_bytes(batch["ids"], tokens)
                )

        ids_df = encoded_df.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
        )
        return map_batches(
            ids_df, decode_batches, "doc_id long, ids binary, decoded binary"
        )
