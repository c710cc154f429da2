"""Shared streaming utilities: file sources and exactly-once micro-batch sinks."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanlens.errors import OutputOwnershipError
from loanlens.session import overridden, new_scratch_folder
from loanlens.sources import filesystem
from loanlens.sources.versions import Version, VersionedFolder

SEGMENTS_PER_MERGE = 8
_MERGED_FILE_BYTES = 128 * 1024 * 1024
_MAX_MERGE_BYTES = 64 * _MERGED_FILE_BYTES
_UNLIMITED_FILE_AGE = (
    "365000d"  # by default Spark ignores files over a week older than the newest
)

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema.

    Files are read regardless of age, since moved or restored files keep their modification time.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _UNLIMITED_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay(
    spark: SparkSession, path: str, schema: StructType, batches: int = 3
) -> DataFrame:
    """Stream a stored Parquet table in roughly ``batches`` micro-batches, to backfill a job.

    Micro-batches consist of whole files, so a table with too few files is first rewritten as
    smaller files in a scratch folder.
    """
    reader = spark.read.schema(schema)
    df = reader.parquet(path)
    if len(df.inputFiles()) < batches:
        path = new_scratch_folder(spark, "replay")
        rows_per_file = math.ceil(df.count() / batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = reader.parquet(path)
    return read_parquet_stream(
        spark, path, schema, max(1, round(len(df.inputFiles()) / batches))
    )


def use_rocksdb_state_store(
    spark: SparkSession, partitions: int
) -> AbstractContextManager:
    """Use RocksDB with ``partitions`` state partitions for queries first started in this context.

    The partition count is fixed once a query has started. Each partition writes files on every
    micro-batch and adaptive query execution cannot coalesce them, so the session's shuffle
    partition count, tuned for large batch jobs, is rarely suitable.
    """
    return overridden(
        spark, _ROCKSDB_STATE_CONF | {"spark.sql.shuffle.partitions": partitions}
    )


def publish_batches(
    stream_df: DataFrame,
    versions: VersionedFolder,
    write_batch: Callable[[DataFrame, Version], None],
    output_mode: str = "append",
    every: str | None = None,
    appends: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a draft version and then publishes it.

    Each version records its stream ID and batch ID, which makes the sink idempotent: a batch that
    Spark replays after a restart is not published again. The query fails if a batch does not follow
    the current version, for example after the checkpoint was lost.

    ``every`` is the trigger interval; without it, the query stops once all available data is
    processed. ``appends`` lists the append-only tables, for which ``write_batch`` writes only the
    current batch's rows. Read them with :func:`read_appended_table`.
    """
    checkpoint_dir = f"{versions.root}/_stream"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = filesystem.read_json(versions.spark, f"{checkpoint_dir}/metadata")[
            "id"
        ]
        current = versions.current()
        last_published = (
            current.notes.get("stream_batch") if current else [stream_id, -1]
        )
        if last_published == [stream_id, batch_id]:
            batch_df.write.format("noop").mode(
                "append"
            ).save()  # state must still be committed
        elif last_published == [stream_id, batch_id - 1]:
            with versions.publishing(overwrite=True) as draft:
                draft.notes["stream_batch"] = [stream_id, batch_id]
                write_batch(batch_df, draft)
                if appends:
                    draft.notes["segments"] = _append_and_compact_segments(
                        draft, versions, appends
                    )
        else:
            raise OutputOwnershipError(
                f"batch {batch_id} of stream {stream_id} does not continue {versions.root}"
            )

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
        .start()
    )


def _list_segments(versions: VersionedFolder) -> list[tuple[str, int]]:
    """Return the (folder, batch count) of each segment of the appended data."""
    current = versions.current()
    segments = current.notes.get("segments") if current else None
    return segments or [(version.name, 1) for version in versions.history()]


def _segment_paths(
    versions: VersionedFolder, segments: Sequence[tuple[str, int]], name: str
) -> list[str]:
    return [f"{versions.root}/{folder}/{name}.parquet" for folder, _ in segments]


def _append_and_compact_segments(
    draft: Version, versions: VersionedFolder, table_names: Sequence[str]
) -> list[tuple[str, int]]:
    """Append the draft's segment, then compact small segments that have equal batch counts.

    Tiered compaction rewrites each row only a logarithmic number of times. The compacted files are
    part of the draft, so they are published atomically with it.
    """
    spark = versions.spark
    segments = [*_list_segments(versions), (draft.name, 1)]
    while len(candidates := segments[-SEGMENTS_PER_MERGE:]) == SEGMENTS_PER_MERGE:
        if len({batch_count for _, batch_count in candidates}) > 1:
            break
        paths = {
            name: _segment_paths(versions, candidates, name) for name in table_names
        }
        sizes = {
            n: sum(filesystem.size_in_bytes(spark, path) for path in paths[n])
            for n in table_names
        }
        if sum(sizes.values()) > _MAX_MERGE_BYTES:
            break
        total_batches = sum(batch_count for _, batch_count in candidates)
        merged_folder = f"{draft.name}/last-{total_batches}"
        for name in table_names:
            merged_df = spark.read.parquet(*paths[name]).coalesce(
                1 + sizes[name] // _MERGED_FILE_BYTES
            )
            merged_df.write.parquet(f"{versions.root}/{merged_folder}/{name}.parquet")
        segments[-SEGMENTS_PER_MERGE:] = [(merged_folder, total_batches)]
    return segments


def read_appended_table(versions: VersionedFolder, name: str) -> DataFrame:
    """Read all published rows of an append-only table from its segments."""
    versions.require()
    return versions.spark.read.parquet(
        *_segment_paths(versions, _list_segments(versions), name)
    )
