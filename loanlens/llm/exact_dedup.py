"""Exact deduplication of an append-only folder of documents, using stateful streaming.

State is stored in RocksDB and never expires. For each digest it holds the id and locator (file and
row) of the first document seen, but not its text. A later document with the same digest is a
candidate duplicate: both texts are fetched by locator and compared to rule out a hash collision.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    struct,
    translate,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from loanlens.llm.arrow_batches import Batches, map_batches
from loanlens.llm.corpus import salted_join_groups, coalesce_empty, unique_column_name
from loanlens.operators.lookups import broadcast_if_small, prefilter_by_ids
from loanlens.session import new_scratch_folder, checkpoint_to_parquet
from loanlens.sources import filesystem
from loanlens.sources.exports import write_table
from loanlens.sources.versions import Version, VersionedFolder
from loanlens.streaming.batches import (
    read_appended_table,
    publish_batches,
    use_rocksdb_state_store,
    read_parquet_stream,
)

_MAX_LISTED_FILES = 10_000
_LOCAL_PATH_PREFIXES = ("/", "file:/", "file:///")


def sha256(content: bytes) -> bytes:
    """Return the SHA-256 digest of ``content``. This is the default digest function."""
    return hashlib.sha256(content).digest()


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _ascii_lower(col_name: str) -> Column:
    return translate(col_name, ascii_uppercase, ascii_lowercase)


class ExactDeduplicator:
    """Streams the Parquet files at ``source`` and stores its state and results under ``root``.

    Texts are duplicates if they are identical after ASCII lowercasing; null equals empty. Files of
    any age may be added at any time, including in partition directories, but must not be modified
    or moved, since locators reference them.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        root: str,
        digest: Callable[[bytes], bytes] = sha256,
    ):
        self._spark = spark
        self._source = source.rstrip("/")
        self._schema = spark.read.parquet(source).schema
        self._versions = VersionedFolder(spark, root)
        self._digest = digest

    def start(
        self,
        files_per_batch: int = 1_000,
        partitions: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream with ``partitions`` state partitions (default: one per core)."""
        digest = self._digest

        def compute_digests(batches: Batches) -> Batches:
            for batch in batches:
                digests = [
                    digest(text.as_buffer().to_pybytes().lower())
                    for text in batch["text"]
                ]
                yield batch.drop_columns("text").append_column(
                    "digest", pa.array(digests, "binary")
                )

        source_df = read_parquet_stream(
            self._spark, self._watched_path(), self._schema, files_per_batch
        )
        docs = self._located(source_df).withColumn(
            "seen_at", unix_micros(current_timestamp())
        )
        schema = "locator struct<file: string, row: long>, doc_id long, seen_at long, digest binary"
        hashed_docs = map_batches(docs, compute_digests, schema)
        # An aggregation gets a map-side combine, so heavily duplicated texts cannot overload the state.
        first_seen = F.min(struct("seen_at", "doc_id", "locator")).alias("first")
        state = hashed_docs.groupBy("digest").agg(
            first_seen, count("*").alias("group_size")
        )
        events = state.unionByName(
            hashed_docs.drop("seen_at"), allowMissingColumns=True
        )
        with use_rocksdb_state_store(
            self._spark, partitions or self._spark.sparkContext.defaultParallelism
        ):
            append_tables = ["members", "collisions"]
            return publish_batches(
                events,
                self._versions,
                self._record,
                "update",
                trigger_interval,
                append_tables,
            )

    def _watched_path(self) -> str:
        """Return a glob for a single file, as streaming requires; partition discovery needs a plain path."""
        if filesystem.is_file(self._spark, self._source):
            return re.sub(r"(\w)$", r"[\1]", self._source)
        return self._source

    def _located(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(
            _row_locator(source_df).alias("locator"),
            col("doc_id").cast("long"),
            coalesce_empty("text").alias("text"),
        )

    def _files(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._source)

    def _record(self, events: DataFrame, staged_version: Version) -> None:
        """Write each new row's first occurrence, and the text of any hash collision."""
        events = checkpoint_to_parquet(events, "dedup-batch")
        state = events.where("first IS NOT NULL").selectExpr(
            "digest",
            "first.doc_id AS first_id",
            "first.locator AS original",
            "group_size",
        )
        new_docs = events.where("first IS NULL").select("digest", "doc_id", "locator")
        members = salted_join_groups(new_docs, state, "digest").drop("group_size")
        members = write_table(members, f"{staged_version.path}/members.parquet")

        candidates = members.where("locator != original").select("digest", "locator")
        originals = state.where("group_size > 1").selectExpr(
            "digest", "original AS locator", "group_size"
        )
        texts = checkpoint_to_parquet(
            self._fetch(candidates.unionByName(originals, allowMissingColumns=True)),
            "hits",
        )
        pairs = salted_join_groups(
            texts.where("group_size IS NULL").drop("group_size"),
            texts.where("group_size > 1").selectExpr(
                "digest", "group_size", "text AS first_text"
            ),
            "digest",
        )
        is_collision = expr("text != first_text") & (
            _ascii_lower("text") != _ascii_lower("first_text")
        )
        collisions = pairs.where(is_collision).select(
            "locator", _ascii_lower("text").alias("text")
        )
        write_table(collisions, f"{staged_version.path}/collisions.parquet")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the ``text`` at each ``locator``, pruning other files and rows where possible."""
        docs = self._located(self._files())
        files = locators.select("locator.file").distinct().take(_MAX_LISTED_FILES + 1)
        if len(files) <= _MAX_LISTED_FILES:
            docs = docs.where(col("locator.file").isin([row.file for row in files]))
        locator_hash = xxhash64("locator").alias("tag")
        (docs,) = prefilter_by_ids(
            locators.select(locator_hash), docs.select(locator_hash, "locator", "text")
        )
        return locators.join(docs.drop("tag"), "locator")

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per processed row.

        Among duplicates, the row with the largest id is kept; null ids sort lowest. Exactly one row
        per group is kept, even if rows are identical. ``first_id``, the first document seen with
        the digest, never changes as more documents arrive.
        """
        members = read_appended_table(self._versions, "members")
        collisions = read_appended_table(self._versions, "collisions")
        if not collisions.isEmpty():
            collision_originals = collisions.groupBy("text").agg(
                F.min("locator").alias("true_original")
            )
            corrections = collisions.join(collision_originals, "text").drop("text")
            members = members.join(corrections, "locator", "left")
            members = members.withColumn(
                "original", coalesce("true_original", "original")
            )
        representative = F.max(struct("doc_id", "locator")).alias("keeper")
        groups = members.groupBy("original").agg(
            representative, count("*").alias("group_size")
        )
        return salted_join_groups(
            members, checkpoint_to_parquet(groups, "copies"), "original"
        ).selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "digest",
            "first_id",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the documents with all their columns, excluding the duplicates found so far."""
        source_df = self._files()
        key_col = unique_column_name(source_df, "locator")
        duplicates = (
            self.decisions().where("NOT kept").select(col("locator").alias(key_col))
        )
        duplicates = broadcast_if_small(checkpoint_to_parquet(duplicates, "surplus"))
        return (
            source_df.withColumn(key_col, _row_locator(source_df))
            .join(duplicates, key_col, "left_anti")
            .drop(key_col)
        )


def _get_parquet_scan_path(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is a plain, full scan of a Parquet file or folder."""
    files = set(docs.inputFiles())
    if not files:
        return None
    file = unquote(min(files))
    candidate_paths = [file.rpartition("/")[0], *([file] if len(files) == 1 else [])]
    # sameSemantics only matches scans whose paths are written identically, so try each prefix.
    path_variants = [
        re.sub("^file:/+", prefix, candidate)
        for candidate in candidate_paths
        for prefix in _LOCAL_PATH_PREFIXES
    ]
    for path in dict.fromkeys(path_variants):
        scan_df = docs.sparkSession.read.schema(docs.schema).parquet(path)
        if docs.sameSemantics(scan_df) and set(scan_df.inputFiles()) == files:
            return path
    return None


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate any DataFrame by text, keeping all columns.

    A plain Parquet scan is streamed in place. Any other input is first written to Parquet so that
    its rows have locators.
    """
    scratch_dir = new_scratch_folder(docs.sparkSession, "exact-dedup")
    source = _get_parquet_scan_path(docs)
    if source is None:
        source = f"{scratch_dir}/documents"
        docs.write.parquet(source, compression="zstd")
    deduplicator = ExactDeduplicator(docs.sparkSession, source, f"{scratch_dir}/index")
    deduplicator.start().awaitTermination()
    return deduplicator.survivors()
