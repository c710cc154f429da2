"""Predefined corpus jobs over a directory of Parquet tables, each taking ``(spark, data_dir)``.

Each job applies one operator to a whole table. Where the output is large, such as token ids, the
job returns counts and digests instead, which are enough to compare two runs.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    struct,
    to_variant_object,
    transform,
)

from loanlens.llm.arrow_batches import Batches, map_batches
from loanlens.llm.byte_bpe import BytePairCodec
from loanlens.llm.chat_layouts import normalize_turns
from loanlens.llm.chat_template import format_conversations, compute_transcript_digests
from loanlens.llm.exact_dedup import ExactDeduplicator
from loanlens.llm.filter_audit import audit_filters
from loanlens.llm.hard_negatives import mine_hard_negatives
from loanlens.llm.language_id import LanguageModel
from loanlens.llm.packing import tokenize_and_chunk, pack_chunks
from loanlens.llm.pii import detect_pii
from loanlens.llm.pivot_search import top_k_neighbours
from loanlens.llm.quality_rules import evaluate_quality
from loanlens.llm.simhash import cluster_near_duplicates
from loanlens.llm.substring_dedup import remove_repeated_spans
from loanlens.llm.token_store import TokenStore
from loanlens.llm.tokenization import get_tokenizer_path
from loanlens.session import new_scratch_folder
from loanlens.sources.tables import read_table, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_END_ID = 2
STORE_END_ID = 0
ROWS_PER_QUERY = 100
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def is_held_out() -> Column:
    """Flag the 25% of documents held out of language ID training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    docs_df = _read_documents(spark, data_dir)
    predictions_df = LanguageModel.fit(docs_df.where(~is_held_out())).identify(docs_df)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of its ids and bytes."""
    codec = BytePairCodec(spark, get_tokenizer_path(TOKEN_RANKS_FILE))
    return codec.decode(codec.encode(_read_documents(spark, data_dir))).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token training sequences."""
    chunks_df = tokenize_and_chunk(
        _read_documents(spark, data_dir),
        get_tokenizer_path(TOKENIZER_FILE),
        PACKING_END_ID,
    )
    return pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate passages removed, and the removal counts."""
    return remove_repeated_spans(_read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming exact deduplication and report which copy of each text is kept."""
    source_path = table_path(data_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "exact-dedup")
    deduplicator = ExactDeduplicator(spark, source_path, scratch_dir)
    deduplicator.start().awaitTermination()
    return deduplicator.decisions().selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def chat_digests_of(conversations_df: DataFrame) -> DataFrame:
    """Format conversations; return digests of the turns and loss masks parsed from the output."""
    normalized_df = normalize_turns(
        conversations_df, to_variant_object(struct("role", "text"))
    )
    return compute_transcript_digests(format_conversations(normalized_df))


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`chat_digests_of` to the ``conversations`` table."""
    return chat_digests_of(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter decision, using per-language cutoffs."""
    results_df = evaluate_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return results_df.drop("stratum", "n_lines").withColumn(
        "failed_rules", array_join("failed_rules", ",")
    )


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ],
        sha2(_format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def _compute_token_checksums(batches: Batches) -> Batches:
    for batch in batches:
        id_arrays = (ids.values.to_numpy().astype("<u4") for ids in batch["ids"])
        checksums = pa.array(map(zlib.crc32, id_arrays), pa.int64())
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC, read them back and return each document's offset and checksum."""
    store = TokenStore(spark, new_scratch_folder(spark, "tokens"))
    store.write(
        _read_documents(spark, data_dir),
        get_tokenizer_path(TOKENIZER_FILE),
        STORE_END_ID,
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(store.read(), _compute_token_checksums, schema)


def _is_query() -> Column:
    return col("vec_id") % ROWS_PER_QUERY == 0


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 neighbours by inner product for every 100th embedding."""
    return top_k_neighbours(read_table(spark, data_dir, "embeddings"), _is_query())


def training_triples_of(embeddings_df: DataFrame) -> DataFrame:
    """Mine five positives with five hard negatives each for every 100th embedding."""
    return mine_hard_negatives(embeddings_df, _is_query())


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`training_triples_of` to the ``embeddings`` table."""
    return training_triples_of(read_table(spark, data_dir, "embeddings"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, what each of five common filters removes in all 120 orderings."""
    labels_df = read_table(spark, data_dir, "labels")
    return audit_filters(_read_documents(spark, data_dir), labels_df, col("lang"))
