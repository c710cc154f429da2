"""Near-duplicate clustering of SimHash fingerprints using meet-in-the-middle ball hashing.

Two fingerprints within a given Hamming distance share a bit-flipped variant halfway between them.
Each distinct fingerprint therefore emits all its variants within half that distance, and near
duplicates collide on one. No match is missed, and identical fingerprints are expanded only once.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, posexplode, struct

from loanlens.functions.literals import array_literal
from loanlens.llm.arrow_batches import Batches, map_batches
from loanlens.llm.components import connected_components
from loanlens.llm.corpus import (
    select_id_and_text,
    salted_join_groups,
    filter_by_decisions,
    row_key,
)
from loanlens.session import checkpoint_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_HASH_BATCH_SIZE = 65_536


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is a single shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, shift, None) for shift in range(width)])
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def compute_fingerprints(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``row_key`` and ``fingerprint`` of each row."""

    def hash_texts(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                fingerprint(t.as_buffer().to_pybytes(), shingle_words)
                for t in batch["text"]
            ]
            yield batch.select(["row_key"]).append_column(
                "fingerprint", pa.array(fingerprints, "int64")
            )

    keyed_df = select_id_and_text(docs_df).select(row_key().alias("row_key"), "text")
    schema = "row_key struct<doc_id: long, text_hash: long>, fingerprint long"
    return map_batches(keyed_df, hash_texts, schema)


def find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (``left``, ``right``) that connect all near-duplicate fingerprints.

    The fingerprints sharing a variant lie in one Hamming ball, so there are at most 65 at distance
    2. Each is paired only with the one closest to the variant. Any two that match through this
    variant also match the closest one, so they are connected without generating all pairs.
    """
    radius = (max_distance + 1) // 2
    bit_flips = [
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    masks = array_literal(masks.tolist(), "long")
    variants_df = distinct_df.select(
        "fingerprint", posexplode(masks).alias("flip", "mask")
    )
    variants_df = variants_df.selectExpr("fingerprint ^ mask AS variant", "flip")
    with_closest_df = variants_df.withColumn(
        "closest", F.min("flip").over(Window.partitionBy("variant"))
    )
    pairs_df = with_closest_df.where("flip != closest").select(
        col("variant").bitwiseXOR(masks[col("flip")]).alias("left"),
        col("variant").bitwiseXOR(masks[col("closest")]).alias("right"),
    )
    return pairs_df.where(expr("bit_count(left ^ right)") <= max_distance)


def cluster_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``row_key`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that row is the one kept.
    Null ids sort last, so it is null only if all ids are. Texts without words share fingerprint 0
    and are clustered like any other. Rows that share an id are clustered by their own texts.
    """
    fingerprints_df = checkpoint_to_parquet(
        compute_fingerprints(docs_df, shingle_words), "fingerprints"
    )
    sort_key = struct(isnull("row_key.doc_id").alias("unnamed"), "row_key")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    distinct_df = checkpoint_to_parquet(distinct_df, "distinct-fingerprints")
    # Repartition first: the input is small, but each row explodes into all of its variants.
    repartitioned_df = distinct_df.repartition(
        docs_df.sparkSession.sparkContext.defaultParallelism, "fingerprint"
    )
    roots_df = connected_components(
        find_near_duplicate_edges(repartitioned_df, max_distance)
    )
    clustered_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered_df = checkpoint_to_parquet(
        clustered_df.withColumn("root", coalesce("root", "fingerprint")), "linked"
    )
    representatives_df = clustered_df.groupBy("root").agg(
        F.min("first")["row_key"].alias("leader"), count("*").alias("group_size")
    )
    members_df = clustered_df.selectExpr("root", "fingerprint", "group_size AS copies")
    components_df = salted_join_groups(
        members_df, checkpoint_to_parquet(representatives_df, "leaders"), "root"
    )
    components_df = components_df.selectExpr(
        "fingerprint", "copies AS group_size", "leader"
    )
    return salted_join_groups(
        fingerprints_df,
        checkpoint_to_parquet(components_df, "components"),
        "fingerprint",
    ).selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "row_key",
        "row_key = leader AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns."""
    return filter_by_decisions(
        docs_df, cluster_near_duplicates(docs_df, shingle_words, max_distance)
    )
