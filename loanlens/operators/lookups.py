"""Size-checked collect and broadcast helpers, and joins that handle data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from loanlens.errors import SizeLimitExceededError
from loanlens.functions.literals import quoted

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALTS = 64
HOT_KEY_ROWS = 100_000
_SHORT_ROW_BYTES = 256
_HOT_KEY_MIN_COUNT = 50
_MAX_HOT_KEYS = 1_000  # Any key outside the top 1,000 has less than 0.1% of the rows


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising instead of truncating if they exceed ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise SizeLimitExceededError(f"found more than {max_rows:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that the optimizer treats as a local relation of known size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _sample_hot_keys(rows: DataFrame, key: Column) -> list:
    """Estimate the hot keys from a sample. Join correctness does not depend on the estimate."""
    sample_df = (
        rows.select(key.alias("key"))
        .dropna()
        .sample(_HOT_KEY_MIN_COUNT / HOT_KEY_ROWS, seed=0)
    )
    hot_keys_df = (
        sample_df.groupBy("key").count().where(col("count") >= _HOT_KEY_MIN_COUNT)
    )
    return [row.key for row in hot_keys_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (non-hot, hot) DataFrames by key. Null can be a hot key.

    Hot keys are detected by sampling, but all rows of a key always go to exactly one output.
    """
    key_hash = xxhash64(key)
    is_hot = key_hash.isin(_sample_hot_keys(rows, key_hash))
    return rows.where(~is_hot), rows.where(is_hot)


def _collect_if_small(lookup_df: DataFrame) -> pa.Table | None:
    """Collect ``lookup_df`` as an Arrow table, or return None if it is too large to broadcast.

    The first pass fetches only the size of large rows. Their values are collected in a second pass
    once the table is known to fit.
    """
    non_numeric_cols = [
        quoted(f.name)
        for f in lookup_df.schema
        if not isinstance(f.dataType, NumericType)
    ]
    size_expr = " + ".join(
        [
            "0",
            *[f"zeroifnull(octet_length(string({name})))" for name in non_numeric_cols],
        ]
    )
    select_exprs = [
        (
            f"if({size_expr} <= {_SHORT_ROW_BYTES}, {name}, NULL) AS {name}"
            if name in non_numeric_cols
            else name
        )
        for name in map(quoted, lookup_df.columns)
    ]
    table = (
        lookup_df.selectExpr(*select_exprs, f"{size_expr} AS _bytes")
        .limit(BROADCAST_ROWS + 1)
        .toArrow()
    )
    row_sizes = table["_bytes"]
    table = table.drop_columns("_bytes")
    deferred_bytes = pc.sum(
        row_sizes.filter(pc.greater(row_sizes, _SHORT_ROW_BYTES)), min_count=0
    ).as_py()
    if (
        table.num_rows > BROADCAST_ROWS
        or table.nbytes + deferred_bytes > BROADCAST_BYTES
    ):
        return None
    return lookup_df.toArrow() if deferred_bytes else table


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` on keys that may all be hot, such as model names or categories.

    A small lookup is broadcast. Otherwise, hot keys are salted to spread their rows across tasks,
    and only the matching lookup rows are replicated. The join is null-safe. With no join keys, the
    lookup must have at most one row. ``how`` is ``inner`` or ``left``.
    """
    lookup_table = _collect_if_small(lookup_df)
    if not on and (lookup_table is None or lookup_table.num_rows > 1):
        raise SizeLimitExceededError(
            "a lookup without keys must be a single, small row"
        )
    if lookup_table is not None:
        lookup_df = broadcast(
            rows.sparkSession.createDataFrame(lookup_table, lookup_df.schema)
        )
    else:
        key_hash = xxhash64(lit(0), *[col(name).cast("string") for name in on])
        salt_count = when(
            key_hash.isin(_sample_hot_keys(rows, key_hash)), NUM_SALTS
        ).otherwise(1)
        rows = rows.withColumn("_salt", pmod(F.hash("*"), salt_count))
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
        on = [*on, "_salt"]
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions or lit(True), how
    )
    return joined_df.drop("_salt", *key_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit. Assumes a few fixed-width columns."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def prefilter_by_ids(ids: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Semi-join each table to ``ids`` if they fit in a broadcast; otherwise return the tables as is.

    This is only an optimization ahead of a join that would drop the unmatched rows anyway.
    """
    if ids.count() > BROADCAST_ROWS:
        return list(tables)
    return [df.join(broadcast(ids), ids.columns, "left_semi") for df in tables]


def skew_join(
    rows: DataFrame, dimension_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join a large table with one row per key to ``rows``, which may be skewed on a few hot keys.

    Hot keys are detected by sampling. Their matches, at most one per key, are broadcast so that the
    hot rows are not shuffled. All other rows use a regular join, so the result is exact regardless
    of the sample. ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    hot_keys = _sample_hot_keys(rows, col(key))
    if not hot_keys:
        return rows.join(dimension_df, key, how)
    is_hot = col(key).isin(hot_keys)
    non_hot_df = rows.where(~is_hot | isnull(key)).join(dimension_df, key, how)
    hot_df = rows.where(is_hot).join(broadcast(dimension_df.where(is_hot)), key, how)
    return non_hot_df.unionByName(hot_df)
