"""Parse and validate CSV deliveries of bureau report updates, stored as one row per line.

Each line is validated independently, so even a very large file is processed in parallel.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    octet_length,
    posexplode_outer,
    size,
    transform,
    when,
)

from loanlens.columns import ACCOUNT_ID, APPLICANT_ID
from loanlens.functions.aggregates import alias_with_prefix
from loanlens.functions.csv_text import (
    split_csv_line,
    empty_as_null,
    is_decimal,
    is_whole_number,
)
from loanlens.functions.literals import array_literal
from loanlens.functions.numeric import bytes_to_megabytes
from loanlens.sources.schemas import BUREAU

LINEAGE_COLUMNS = ("sent_at", "file_name", "line_number")
REJECT_REASONS = ("field_count", "bad_number", "missing_key")

_IS_HEADER = "line_number = 1 AND line_text != ''"
_IS_RECORD = "line_number != 1 AND line_text != ''"
_NUMBER_VALIDATORS = {"bigint": is_whole_number, "double": is_decimal}
_WIDENING_TYPES = ("bigint", "double", "string")


def summarize_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's row count, column count and size. Only the header is parsed."""
    column_count = when(expr(_IS_HEADER), size(split_csv_line(col("line_text"))))
    size_bytes = F.sum(octet_length("line_text") + 1)
    return lines_df.groupBy("file_name").agg(
        *alias_with_prefix(
            row_count=count_if(expr(_IS_RECORD)),
            column_count=F.max(column_count).cast("bigint"),
            size_bytes=size_bytes,
            size_mb=bytes_to_megabytes(size_bytes),
        )
    )


def _explode_cells(lines_df: DataFrame) -> DataFrame:
    parsed_df = lines_df.select(
        "file_name", split_csv_line(col("line_text")).alias("fields")
    )
    with_width_df = parsed_df.withColumn("width", size("fields"))
    cells = posexplode_outer("fields").alias("position", "text")
    return with_width_df.select("file_name", "width", cells)


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer each column's narrowest type from the lines whose field count matches the header."""
    text = col("text")
    join_keys = ["file_name", "width", "position"]
    type_index = when(is_whole_number(text), 0).when(is_decimal(text), 1).otherwise(2)
    column_types_df = (
        _explode_cells(lines_df.where(_IS_RECORD))
        .where(text != "")
        .groupBy(*join_keys)
        .agg(
            array_literal(_WIDENING_TYPES, "string")[F.max(type_index)].alias(
                "inferred_type"
            ),
            count("*").alias("value_count"),
        )
    )
    header_cols = alias_with_prefix(column_index=col("position") + 1, column_name=text)
    return (
        _explode_cells(lines_df.where(_IS_HEADER))
        .join(column_types_df, join_keys, "left")
        .select("file_name", *header_cols, "inferred_type", "value_count")
        .fillna({"inferred_type": "string", "value_count": 0})
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each record into typed bureau columns, or set ``reject_reason`` if it is invalid."""
    column_types = {column.name: column.dataType.simpleString() for column in BUREAU}
    fields = {
        name: get("fields", position) for position, name in enumerate(column_types)
    }
    bad_number_conditions = [
        (fields[name] != "") & ~_NUMBER_VALIDATORS[dtype](fields[name])
        for name, dtype in column_types.items()
        if dtype in _NUMBER_VALIDATORS
    ]
    reject_reason = (
        when(size("fields") != len(column_types), "field_count")
        .when(reduce(operator.or_, bad_number_conditions), "bad_number")
        .when((fields[ACCOUNT_ID] == "") | (fields[APPLICANT_ID] == ""), "missing_key")
    )
    accepted_fields = when(isnull("reject_reason"), transform("fields", empty_as_null))
    typed_cols = [
        fields[name].cast(dtype).alias(name) for name, dtype in column_types.items()
    ]
    return (
        lines_df.where(_IS_RECORD)
        .withColumn("fields", split_csv_line(col("line_text")))
        .withColumn("reject_reason", reject_reason)
        .withColumn("fields", accepted_fields)
        .select(*LINEAGE_COLUMNS, "line_text", "reject_reason", *typed_cols)
    )


def select_accepted_reports(validated_df: DataFrame) -> DataFrame:
    """Return the valid, typed account reports with their lineage columns."""
    return validated_df.where(isnull("reject_reason")).select(
        *BUREAU.names, *LINEAGE_COLUMNS
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and reject reason."""
    return validated_df.where(isnotnull("reject_reason")).select(
        *LINEAGE_COLUMNS, "line_text", "reject_reason"
    )
