"""Write tables to new paths, as Parquet for downstream jobs or as CSV for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from loanlens.session import checkpoint

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as Parquet and read it back to avoid recomputation."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_csv(table: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a directory of UTF-8 CSV files with headers, one file per task."""
    table.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def write_report(
    table: DataFrame, path: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Write ``table`` as sorted CSV unless it is empty, and return the checkpointed DataFrame."""
    table = checkpoint(table)
    if not table.isEmpty():
        write_csv(table.orderBy(*order_by), path)
    return table
