"""Ingest source files and bureau deliveries into typed tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlens.columns import ACCOUNT_ID, APPLICANT_ID
from loanlens.errors import DataQualityError
from loanlens.operators.lookups import create_local_df
from loanlens.session import checkpoint, run_in_parallel
from loanlens.sources import deliveries
from loanlens.sources.exports import write_table
from loanlens.sources.layouts import TableLayout, StoredTable, store_table
from loanlens.sources.source_files import locate_sources, read_sources
from loanlens.sources.tables import table_path


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write tables in parallel to ``<folder>/<name>.parquet`` and return the stored tables."""
    write_tasks = [
        partial(write_table, tables[name], table_path(folder, name)) for name in tables
    ]
    return dict(zip(tables, run_in_parallel(spark, *write_tasks), strict=True))


def write_bucketed_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    num_buckets: int | None = None,
) -> dict[str, StoredTable]:
    """Write tables like :func:`write_tables`, with bucketing and row counts.

    The bucket key is the applicant id if the table has one, otherwise the account id.
    """

    def write_bucketed(name: str) -> StoredTable:
        key = next(
            (key for key in (APPLICANT_ID, ACCOUNT_ID) if key in tables[name].columns),
            None,
        )
        return store_table(
            tables[name], table_path(folder, name), TableLayout(key, num_buckets)
        )

    return dict(
        zip(
            tables,
            run_in_parallel(spark, *[partial(write_bucketed, name) for name in tables]),
        )
    )


def build_load_report(
    spark: SparkSession, stored_tables: Mapping[str, StoredTable]
) -> DataFrame:
    """Return each table's write-time statistics, to reconcile a load without rereading the data."""
    rows = [
        (
            name,
            t.row_count,
            len(t.rows.columns),
            t.null_keys,
            t.lowest_key,
            t.highest_key,
        )
        for name, t in stored_tables.items()
    ]
    stat_cols = ("row_count", "column_count", "null_keys", "lowest_key", "highest_key")
    schema = ", ".join(
        ["table_name string", *[f"{col_name} bigint" for col_name in stat_cols]]
    )
    return create_local_df(spark, rows, schema)


def to_dataframes(stored_tables: Mapping[str, StoredTable]) -> dict[str, DataFrame]:
    """Return the DataFrame of each stored table, keyed by table name."""
    return {name: table.rows for name, table in stored_tables.items()}


def ingest_sources(
    spark: SparkSession,
    source_folder: str,
    raw_folder: str,
    expected_rows: Mapping[str, int] | None = None,
    multi_line: bool = False,
) -> dict[str, StoredTable]:
    """Read each of the nine sources once and write its rows unchanged to a typed Parquet table.

    Fails on a missing source, an unexpected header or a malformed line. A file truncated at a line
    boundary still parses, so pass ``expected_rows`` to detect that case.
    """
    sources = read_sources(spark, locate_sources(spark, source_folder), multi_line)
    raw_tables = write_bucketed_tables(spark, sources, raw_folder)
    mismatches = [
        f"{name} has {raw_tables[name].row_count:,} rows instead of {expected:,}"
        for name, expected in (expected_rows or {}).items()
        if raw_tables[name].row_count != expected
    ]
    if mismatches:
        raise DataQualityError("; ".join(mismatches))
    return raw_tables


def write_validated_lines(validated_df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write validated delivery lines to the ``accepted`` and ``quarantine`` tables."""
    tables = {
        "accepted": deliveries.select_accepted_reports(validated_df),
        "quarantine": deliveries.get_rejected_lines(validated_df),
    }
    return write_tables(validated_df.sparkSession, tables, folder)


def load_deliveries(
    lines: DataFrame, folder: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Parse delivery lines into ``accepted`` and ``quarantine`` tables in a new folder.

    If ``strict``, any rejected line fails the load before anything is written to ``folder``.
    """
    validated_df = checkpoint(deliveries.validate_lines(lines))
    if strict and (line := deliveries.get_rejected_lines(validated_df).first()):
        raise DataQualityError(
            f"{line.file_name}, line {line.line_number}: {line.reject_reason}"
        )
    return write_validated_lines(validated_df, folder)
