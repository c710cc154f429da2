"""Shared helpers for corpus operators: input columns, salted joins and filtering by decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from loanlens.operators.lookups import broadcast_if_small
from loanlens.session import checkpoint

_ROWS_PER_SALT = 128
_MAX_SALTED_GROUPS = (
    10_000  # any group beyond this limit has under 1/10,000 of the rows
)


def coalesce_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(col("doc_id").cast("long"), coalesce_empty("text").alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ``doc_id`` if their texts differ."""
    return struct(
        col("doc_id").cast("long"), xxhash64(coalesce_empty("text")).alias("text_hash")
    )


def salted_join_groups(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    """Inner-join each row to its group's attributes, salting hot keys to handle skew.

    ``groups`` has one row per fixed-width ``join_key``, with its ``group_size``, and should be
    materialized because it is read twice. The largest groups are salted across many tasks. Rows
    without a matching group are dropped.
    """
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_size = col("group_size")
    required_salts = least(ceil(group_size / _ROWS_PER_SALT), lit(max_salts))
    skewed_groups = groups.where(group_size > _ROWS_PER_SALT).orderBy(
        group_size.desc(), join_key
    )
    salt_counts = skewed_groups.limit(_MAX_SALTED_GROUPS).select(
        join_key, required_salts.alias("salts")
    )
    num_salts = coalesce("salts", lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(broadcast(salt_counts), join_key, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    df = with_salt(df, pmod(xxhash64(*df.columns), num_salts))
    groups = with_salt(groups, explode(sequence(lit(0), num_salts - 1)))
    return df.join(groups, [join_key, "salt"]).drop("salt")


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged as kept, with all their columns.

    ``decisions`` has a ``row_key`` and a ``kept`` flag for each row. Kept rows are deduplicated by
    key. Only dropped or duplicate keys are joined to the documents, so texts are not shuffled as
    long as those keys are few enough to broadcast.
    """
    key_stats = decisions.groupBy("row_key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    key_col = unique_column_name(docs, "row_key")
    excluded_keys = checkpoint(
        key_stats.where("NOT kept OR rows > 1").withColumnRenamed("row_key", key_col)
    )
    keyed_docs = docs.withColumn(key_col, row_key())
    result = keyed_docs.join(
        broadcast_if_small(excluded_keys.select(key_col)), key_col, "left_anti"
    )
    duplicate_keys = excluded_keys.where("kept").select(key_col)
    if not duplicate_keys.isEmpty():
        duplicates = keyed_docs.join(
            broadcast_if_small(duplicate_keys), key_col, "left_semi"
        )
        result = result.unionByName(duplicates.dropDuplicates([key_col]))
    return result.drop(key_col)
