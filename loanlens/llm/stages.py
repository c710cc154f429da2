"""A resumable multi-stage pipeline over a Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from loanlens.sources.versions import VersionedFolder

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash file metadata to detect added, removed or rewritten files without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def run_stages(
    spark: SparkSession, source_path: str, stages: Sequence[Stage], output_dir: str
) -> DataFrame:
    """Apply the stages in order to a Parquet table, publishing each result under ``output_dir``.

    Each result records the version of its input and is reused only while that version is
    unchanged, so any change to the source files reruns all stages.
    """
    input_version = _fingerprint_files(spark, source_path)
    df = spark.read.parquet(source_path)
    for name, transform in stages:
        output = VersionedFolder(spark, f"{output_dir}/{name}")
        if not (
            output.count() and output.require().notes["made_from"] == input_version
        ):
            with output.publishing(overwrite=True) as staged_version:
                staged_version.notes["made_from"] = input_version
                transform(df).write.parquet(staged_version.path, compression="zstd")
        input_version = output.require().name
        df = spark.read.parquet(output.require().path)
    return df
