"""Write tables with a read-optimized layout and collect statistics during the write."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.types import StructType

from loanlens.functions.aggregates import alias_with_prefix
from loanlens.functions.literals import quoted, sql_string_literal
from loanlens.sources import filesystem

ROW_GROUP_BYTES = 32 * 1024 * 1024
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table. Without a ``key``, rows are written in input order.

    Each file is sorted by the key and has Bloom filters on it. A lookup uses min/max statistics to
    prune all but one row group per file, and the Bloom filter to skip that one if the key is
    absent. This needs no shuffle, so the rows of a hot key stay spread across files.

    With ``buckets``, rows are also hash-partitioned by key into that many files, so the key should
    be nearly unique to avoid skew. Tables with the same bucket count are joined without a shuffle.
    """

    key: str | None = None
    buckets: int | None = None
    row_group_bytes: int = ROW_GROUP_BYTES


@dataclass(frozen=True)
class StoredTable:
    """A written table, with the row count and key statistics collected during the write."""

    path: str
    rows: DataFrame
    row_count: int = 0
    null_keys: int = 0
    lowest_key: int | None = None
    highest_key: int | None = None


def _catalog_table_name(path: str) -> str:
    return f"stored_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def _sorted_writer(df: DataFrame, layout: TableLayout) -> DataFrameWriter:
    options = {
        "parquet.block.size": layout.row_group_bytes,
        f"parquet.bloom.filter.enabled#{layout.key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,  # Size the filter by actual key cardinality
        f"parquet.enable.dictionary#{layout.key}": False,  # Otherwise Parquet omits the filter
    }
    if layout.buckets:
        return (
            df.write.bucketBy(layout.buckets, layout.key)
            .sortBy(layout.key)
            .options(**options)
        )
    return df.sortWithinPartitions(layout.key).write.options(**options)


def store_table(
    df: DataFrame, path: str, layout: TableLayout = TableLayout()
) -> StoredTable:
    """Write Parquet to a new directory and collect row and key statistics in the same pass.

    The metrics are observed in the write tasks, after the last shuffle, where Spark counts each
    partition exactly once even if a task is retried.
    """
    spark = df.sparkSession
    key = layout.key
    observation = Observation()
    metrics = alias_with_prefix(row_count=count("*"))
    if key:
        null_count = count_if(isnull(key))
        metrics += alias_with_prefix(
            null_keys=null_count, lowest_key=F.min(key), highest_key=F.max(key)
        )
    partitioned_df = df.repartition(layout.buckets, key) if layout.buckets else df
    observed_df = partitioned_df.observe(observation, *metrics)
    writer = _sorted_writer(observed_df, layout) if key else observed_df.write
    if layout.buckets:
        writer.saveAsTable(
            _catalog_table_name(path),
            "parquet",
            path=filesystem.qualify_path(spark, path),
        )
        stored_df = spark.table(_catalog_table_name(path))
    else:
        writer.parquet(path)
        stored_df = spark.read.schema(df.schema).parquet(path)
    metadata = {"layout": asdict(layout), "schema": json.loads(stored_df.schema.json())}
    filesystem.write_json(spark, f"{path}/{_LAYOUT_FILE}", metadata)
    return StoredTable(path, stored_df, **observation.get)


def _read_table_metadata(
    spark: SparkSession, path: str
) -> tuple[TableLayout, StructType]:
    if not filesystem.exists(spark, f"{path}/{_LAYOUT_FILE}"):
        return TableLayout(), spark.read.parquet(path).schema
    metadata = filesystem.read_json(spark, f"{path}/{_LAYOUT_FILE}")
    return TableLayout(**metadata["layout"]), StructType.fromJson(metadata["schema"])


def register_table(spark: SparkSession, path: str) -> str:
    """Register a stored table in the catalog if it is not already there, and return its name.

    Spark reads bucketing metadata only from the catalog. The table is external: dropping it
    deletes no files, and any application can register it again.
    """
    table_name = _catalog_table_name(path)
    if not spark.catalog.tableExists(table_name):
        layout, schema = _read_table_metadata(spark, path)
        columns_ddl = ", ".join(
            f"{quoted(c.name)} {c.dataType.simpleString()}" for c in schema
        )
        clauses = f"USING parquet LOCATION {sql_string_literal(filesystem.qualify_path(spark, path))}"
        if layout.buckets:
            key = quoted(layout.key)
            clauses += (
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout.buckets} BUCKETS"
            )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) {clauses}")
    return table_name


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, preserving any bucketing applied by :func:`store_table`."""
    layout, schema = _read_table_metadata(spark, path)
    if layout.buckets:
        return spark.table(register_table(spark, path))
    return spark.read.schema(schema).parquet(path)
