"""Changes of shape that several reports share."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrays_zip, inline, row_number

from loanlens.functions.literals import array_literal, typed_array, quoted

# The value family of each column type, and the type that holds any value of a family.
_TYPE_FAMILIES = {
    "tinyint": "integer",
    "smallint": "integer",
    "int": "integer",
    "bigint": "integer",
    "float": "double",
    "double": "double",
    "boolean": "boolean",
}
_FAMILY_TYPES = {
    "integer": "bigint",
    "double": "double",
    "string": "string",
    "boolean": "boolean",
}


def _get_type_families(frame: DataFrame, skip: Sequence[str]) -> dict[str, str]:
    return {
        name: _TYPE_FAMILIES.get(kind, "string")
        for name, kind in frame.dtypes
        if name not in skip
    }


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of tables that have the same columns."""
    return reduce(DataFrame.unionByName, frames)


def pack_by_type(frame: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Keep some columns and list the others, in table order, in one array per value family."""
    families = _get_type_families(frame, keep)
    arrays = []
    for family, kind in _FAMILY_TYPES.items():
        if members := [quoted(name) for name in families if families[name] == family]:
            values = [f"CAST({member} AS {kind})" for member in members]
            arrays.append(typed_array(values, kind).alias(f"{family}_values"))
    return frame.select(*keep, *arrays)


def unpivot_fields(frame: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per field: its ``column_name`` and its value in the column of its value family."""
    families = _get_type_families(frame, keep)
    columns = [array_literal(families, "string").alias("column_name")]
    for family, kind in _FAMILY_TYPES.items():
        values = [
            quoted(name) if families[name] == family else "NULL" for name in families
        ]
        columns.append(typed_array(values, kind).alias(f"{family}_value"))
    return frame.select(*keep, inline(arrays_zip(*columns)))


def top_n_rows(
    frame: DataFrame, order: Sequence[Column | str], count: int, rank: str
) -> DataFrame:
    """The first ``count`` rows along ``order``, numbered from 1, without sorting the table."""
    position = row_number().over(Window.orderBy(*order))
    return frame.orderBy(*order).limit(count).select(position.alias(rank), "*")
