"""Read Parquet tables by name from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.layouts import open_table


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in ``folder``. It may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class TableFolder(dict):
    """A mapping of table names to DataFrames that lazily loads each table on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark = spark
        self._folder = folder

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_table(self._spark, self._folder, name)
        return self[name]


class BucketedTableFolder(TableFolder):
    """A :class:`TableFolder` that preserves bucketing for tables that have it."""

    def __missing__(self, name: str) -> DataFrame:
        self[name] = open_table(self._spark, table_path(self._folder, name))
        return self[name]
