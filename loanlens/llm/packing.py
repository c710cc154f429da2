"""Best-fit packing of documents into training sequences, splitting only oversized documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from loanlens.llm.arrow_batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from loanlens.llm.corpus import select_id_and_text, unique_column_name
from loanlens.llm.packing_plan import plan_sequences
from loanlens.llm.tokenization import (
    SLICE_BYTES,
    broadcast_vocabulary,
    worker_tokenizer,
)
from loanlens.operators.lookups import lookup_join, collect_bounded, create_local_df
from loanlens.operators.ordering import with_rank
from loanlens.session import checkpoint_to_parquet

SEQUENCE_TOKENS = 1024


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Only a document's first chunk may be shorter than the capacity. A null or empty text yields one
    chunk containing the EOS token. Returns ``doc_id``, ``piece`` (0-based chunk index), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian uint32 token ids).
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Batches:
        tokenizer = worker_tokenizer(vocabulary.value)
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            token_ids, offsets = tokenizer.encode(batch["text"], eos_id)
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            )
            ends = (
                offsets[doc_indices + 1]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
            )
            chunk_offsets = np.append(0, ends)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_offsets[:-1] - offsets[doc_indices],
                "length": np.diff(chunk_offsets),
                "ids": to_binary_array(token_ids.astype("<u4"), chunk_offsets),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_id_and_text(docs), chunk_batches, schema)


def _build_slot_table(lengths_df: DataFrame, capacity: int) -> DataFrame:
    """Build the packing plan, mapping each slot range to a range of per-length chunk ranks."""
    counts = dict(
        collect_bounded(lengths_df.groupBy("length").count(), capacity, "lengths")
    )
    assigned_counts, rows = Counter(), []
    for slot_range in plan_sequences(counts, capacity):
        rows.append((*slot_range, assigned_counts[slot_range.length] + 1))
        assigned_counts[slot_range.length] += (
            slot_range.sequences * slot_range.per_sequence
        )
    schema = (
        "length long, first_sequence long, sequences long, per_sequence long, first_offset long, "
        "first_rank long"
    )
    return create_local_df(lengths_df.sparkSession, rows, schema)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a 0-based ``sequence_id`` and a contiguous ``offset`` by its ``length``.

    Only the chunk count per length is collected to the driver. Each chunk is mapped to a slot by
    its rank among chunks of the same length, ordered by ``doc_id`` and ``piece``; tied rows get
    distinct slots. Both new columns overwrite existing columns of the same name, and are null where
    the length is null or not between 1 and the capacity.
    """
    row_id_col = unique_column_name(chunks, "row")
    chunks = chunks.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    chunks = checkpoint_to_parquet(chunks, "pieces")
    lengths_df = chunks.selectExpr(
        "bigint(length) AS length", "doc_id", "piece", f"{row_id_col} AS row"
    )
    lengths_df = lengths_df.where(col("length").between(1, capacity))
    ranked_df = with_rank(lengths_df, ["doc_id", "piece", "row"], by=["length"])
    candidate_slots = lookup_join(
        ranked_df, _build_slot_table(lengths_df, capacity), ["length"]
    )
    assignments = candidate_slots.where(
        "rank - first_rank BETWEEN 0 AND sequences * per_sequence - 1"
    ).select(
        col("row").alias(row_id_col),
        expr("first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id"),
        expr("first_offset + (rank - first_rank) % per_sequence * length AS offset"),
    )
    return chunks.join(assignments, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("p"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("p.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        col("p.doc_id").alias("doc_ids"),
        col("p.offset").alias("offsets"),
    )
