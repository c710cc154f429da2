"""Exact ranks and running totals over groups of any size.

An ordered window over a whole group would sort that group in a single task. Instead, rows are
range-partitioned on the full sort key, so a large group or a run of tied values can span multiple
tasks. The sorted rows are split into blocks of bounded size. Only one summary row per block goes
through a per-group window, and the resulting block offsets are joined back to the rows.

This takes several Spark jobs. Callers can pass ``at_most``, an upper bound on rows per group: if
every group fits in one block, a plain window is used instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from loanlens.operators.lookups import lookup_join
from loanlens.session import checkpoint

BLOCK_BITS = 18  # Each block holds at most 2 ** BLOCK_BITS rows


def _range_partition_and_sort(
    df: DataFrame, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Sort by ``sort_keys`` and add an increasing ``_position``, consecutive within a ``_block``.

    Range boundaries are sampled and can differ between evaluations. Checkpointing freezes them,
    so the block summaries stay consistent with the rows even after an executor is lost.
    """
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = checkpoint(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    return indexed_df.withColumn("_block", shiftright("_position", BLOCK_BITS))


def _block_offset(name: str, by: Sequence[str]) -> Column:
    return F.sum(name).over(Window.partitionBy(*by).orderBy("_block")) - col(name)


def _running_window(by: Sequence[str], order_by: Sequence[Column | str]) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _full_group_window(
    by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return _running_window(by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _sum_over_blocks(name: str, by: Sequence[str]) -> Column:
    return F.sum(name).over(_full_group_window(by, ["_block"]))


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    rank: str = "rank",
    size: str = "group_size",
    at_most: float = math.inf,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``, and the group size.

    ``order_by`` must be unique within a group for the ranks to be deterministic.
    """
    if at_most <= 2**BLOCK_BITS:
        row_number = F.row_number().over(_running_window(by, order_by)).cast("bigint")
        return df.withColumns(
            {rank: row_number, size: count("*").over(_full_group_window(by, order_by))}
        )
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    block_counts = sorted_df.groupBy(*by, "_block").agg(
        count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    offsets = block_counts.select(
        *by,
        "_block",
        (_block_offset("_rows", by) - col("_first") + 1).alias("_offset"),
        _sum_over_blocks("_rows", by).alias(size),
    )
    return lookup_join(sorted_df, offsets, [*by, "_block"]).select(
        *df.columns, (col("_position") + col("_offset")).alias(rank), size
    )


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    at_most: float = math.inf,
) -> DataFrame:
    """Add ``running_<col>`` (including the current row) and ``total_<col>`` for each value column.

    ``value_cols`` must not contain nulls, and ``order_by`` must be unique within a group.
    """
    if at_most <= 2**BLOCK_BITS:
        windows = {
            "running": _running_window(by, order_by),
            "total": _full_group_window(by, order_by),
        }
        return df.withColumns(
            {
                f"{prefix}_{name}": F.sum(name).over(windows[prefix])
                for prefix in windows
                for name in value_cols
            }
        )
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    block_sums = sorted_df.groupBy(*by, "_block").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = block_sums.select(
        *by,
        "_block",
        *[_block_offset(name, by).alias(f"_before_{name}") for name in value_cols],
        *[_sum_over_blocks(name, by).alias(f"total_{name}") for name in value_cols],
    )
    block_window = _running_window([*by, "_block"], ["_position"])
    partial_sums = sorted_df.withColumns(
        {f"_local_{name}": F.sum(name).over(block_window) for name in value_cols}
    )
    return lookup_join(partial_sums, offsets, [*by, "_block"]).select(
        *df.columns,
        *[
            expr(f"_before_{name} + _local_{name} AS running_{name}")
            for name in value_cols
        ],
        *[f"total_{name}" for name in value_cols],
    )
