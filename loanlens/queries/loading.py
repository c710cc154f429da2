"""Queries that ingest source files and bureau deliveries and incrementally update tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanlens.operators import profiling
from loanlens.plans.bureau_updates import BureauStore
from loanlens.plans.ingest import ingest_sources, load_deliveries, build_load_report
from loanlens.plans.warehouse import Sources, build_warehouse
from loanlens.queries.inputs import create_view_schema
from loanlens.session import new_scratch_folder
from loanlens.sources import deliveries
from loanlens.sources.dictionary import column_descriptions
from loanlens.sources.exports import write_table
from loanlens.sources.schemas import BUREAU
from loanlens.sources.source_files import locate_sources, read_sources
from loanlens.sources.tables import TableFolder, read_table


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish all raw and mart tables, and return the table inventory."""
    tables = read_sources(spark, locate_sources(spark, data_dir))
    sources = Sources(
        data_dir,
        expected_rows=profiling.row_counts(tables),
        expected_bads=profiling.label_balance(tables["application_train"])
        .first()
        .difficulties,
    )
    warehouse_dir = new_scratch_folder(spark, "warehouse")
    build = build_warehouse(
        spark, sources, warehouse_dir, views=create_view_schema(spark)
    )
    return build.inventory.withColumn("published", lit(build.published))


def raw_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the nine sources and return the row counts and key ranges observed on write."""
    return build_load_report(
        spark, ingest_sources(spark, data_dir, new_scratch_folder(spark, "raw"))
    )


def dictionary_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Windows-1252 data dictionary into the ``column_descriptions`` table."""
    descriptions_df = column_descriptions(
        read_table(spark, data_dir, "dictionary_lines")
    )
    return write_table(
        descriptions_df,
        f"{new_scratch_folder(spark, 'raw')}/column_descriptions.parquet",
    )


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and size of each delivered file before loading."""
    return deliveries.summarize_files(
        read_table(spark, data_dir, "bureau_delivery_lines")
    )


def delivery_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift."""
    return deliveries.infer_column_types(
        read_table(spark, data_dir, "bureau_delivery_lines")
    )


def delivery_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines as typed records, quarantine the rest, and return each line's outcome."""
    lines_df = read_table(spark, data_dir, "bureau_delivery_lines")
    loaded_tables = load_deliveries(lines_df, new_scratch_folder(spark, "deliveries"))
    outcomes_df = loaded_tables["accepted"].unionByName(
        loaded_tables["quarantine"], allowMissingColumns=True
    )
    return outcomes_df.select(
        "file_name", "line_number", "reject_reason", *BUREAU.names
    )


def bureau_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the stored accounts, keeping the latest record per account."""
    tables = TableFolder(spark, data_dir)
    store = BureauStore(spark, new_scratch_folder(spark, "bureau"))
    store.load_accounts(tables["bureau"])
    store.merge(tables["bureau_delivery_lines"])
    return store.accounts()


def bureau_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bureau mart, upsert the deliveries, and recompute only the affected applicants."""
    tables = TableFolder(spark, data_dir)
    store = BureauStore(spark, new_scratch_folder(spark, "bureau"))
    store.load_accounts(tables["bureau"])
    store.refresh_features(tables["bureau_balance"])
    store.merge(tables["bureau_delivery_lines"])
    store.refresh_features(tables["bureau_balance"])
    return store.features()
