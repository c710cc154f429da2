"""Helpers for building small test inputs and comparing results."""

import csv
import math
from pathlib import Path

import duckdb

from loanlens.operators.lookups import create_local_df
from tests.awkward_tables import TABLES

SCORED_SCHEMA = "sk_id_curr bigint, target bigint, predicted_probability double"


def scored(spark, labels, scores):
    """Create a DataFrame of labelled scores with sequential IDs."""
    rows = [
        (i, int(y), float(p))
        for i, (y, p) in enumerate(zip(labels, scores, strict=True))
    ]
    return create_local_df(spark, rows, SCORED_SCHEMA)


def collect_by_key(df, *key_cols):
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in key_cols) if len(key_cols) > 1 else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_csv_rows(folder):
    """Read all rows from a folder of CSV files with headers, in file name order."""
    rows = []
    for path in sorted(Path(str(folder).removeprefix("file:")).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def run_sql(sql, data_dir, **extra_tables):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=2e-7, abs_tol=1e-7)
    return left == right


def _sorted_rows(table):
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value:.9e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows.

    Row order is ignored and floats are compared with a tolerance.
    """
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        types = [
            getattr(field.type, "value_type", field.type)
            for field in (actual_field, expected_field)
        ]
        assert types[0] == types[1], actual_field.name
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        fields = zip(actual.column_names, actual_row, expected_row)
        differences = [(name, a, b) for name, a, b in fields if not _values_match(a, b)]
        assert not differences, f"row {actual_row[:3]}: {differences}"
