"""ORC storage for a tokenized corpus, sorted by ascending ``doc_id``.

Token ids are stored as run-length encoded integer columns. Stripes are read in parallel, and
lookups use the row index and a Bloom filter on ``doc_id`` to skip files, stripes and row groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from loanlens.llm.arrow_batches import Batches, map_batches, split_batches_by_bytes
from loanlens.llm.corpus import select_id_and_text
from loanlens.llm.tokenization import (
    SLICE_BYTES,
    broadcast_vocabulary,
    worker_tokenizer,
)
from loanlens.operators.lookups import lookup_join

STRIPE_BYTES = 16 * 1024 * 1024
ROW_INDEX_STRIDE = 1_000

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start long"


class TokenStore:
    """A directory of two tables: ``documents`` (one file per shard) and ``shards`` (offsets)."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str,
        end_id: int,
        stripe_bytes: int = STRIPE_BYTES,
        row_index_stride: int = ROW_INDEX_STRIDE,
    ) -> None:
        """Tokenize and write every row, appending ``end_id`` to each. The directory must be new.

        A null or empty text is stored as just ``end_id``. Null ``doc_id`` values sort first, and
        rows that share a ``doc_id`` are ordered by a hash of their text.
        """
        vocabulary = broadcast_vocabulary(self._spark, tokenizer_path)

        def tokenize(batches: Batches) -> Batches:
            tokenizer = worker_tokenizer(vocabulary.value)
            tokens_written = 0
            for batch in split_batches_by_bytes(batches, SLICE_BYTES):
                ids, offsets = tokenizer.encode(batch["text"], end_id)
                columns = {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
                tokens_written += len(ids)
                yield pa.record_batch(columns)

        # Sort before tokenizing so that the range partitioner's sampling skips tokenization.
        sort_keys = [col("doc_id"), xxhash64("text")]
        sorted_df = (
            select_id_and_text(docs_df)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        options = {
            "compression": "zstd",
            "orc.write.format": "0.12",  # enables the more compact RLE v2 encoding
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": row_index_stride,
            "orc.row.index.stride": row_index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        tokens_df = map_batches(sorted_df, tokenize, _DOCUMENTS_SCHEMA)
        tokens_df.write.options(**options).orc(f"{self.folder}/documents")

        shard_sizes = self._table("documents", _DOCUMENTS_SCHEMA).groupBy("shard")
        shard_sizes = shard_sizes.agg(F.sum("n_tokens").alias("tokens"))
        shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
        shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
            f"{self.folder}/shards"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
        docs_df = self._table("documents", _DOCUMENTS_SCHEMA)
        shards_df = self._table("shards", _SHARDS_SCHEMA)
        return lookup_join(docs_df, shards_df, ["shard"]).selectExpr(
            "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
        )

    def lookup(self, doc_ids: Sequence[int]) -> DataFrame:
        """Return the given documents, decoding only the row groups that may contain them."""
        return self.read().where(col("doc_id").isin(list(doc_ids)))

    def _table(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).orc(f"{self.folder}/{name}")
