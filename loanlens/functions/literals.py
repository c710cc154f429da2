"""Helpers for embedding identifiers and fitted values in a plan without a JVM call per element."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array, which the optimizer folds into a single literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a SQL string literal, for clauses that do not support parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def typed_array(expressions: Sequence[str], element_type: str) -> Column:
    """Build an array from SQL expressions, with the given element type even when it is empty."""
    return expr(f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)")
