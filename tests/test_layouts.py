"""Tests for table layouts: write-time statistics, bucketing and row group pruning."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif
from loanlens.sources.layouts import (
    TableLayout,
    open_table,
    register_table,
    store_table,
)
from loanlens.sources.tables import read_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def count_scanned_rows(df):
    """Return the number of rows output by the Parquet scan, before Spark's own filter."""
    df.collect()
    return (
        get_executed_plan(df)
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_bucketing_is_preserved_after_catalog_entry_is_dropped(spark, tmp_path):
    path = f"{tmp_path}/table.parquet"
    store_table(spark.range(999), path, TableLayout("id", buckets=5))
    spark.sql(f"DROP TABLE {register_table(spark, path)}")
    df = open_table(spark, path)
    assert df.count() == 999
    assert "Exchange" not in get_executed_plan(df.groupBy("id").count()).toString()


def test_point_lookup_prunes_row_groups(spark, tmp_path):
    df = spark.range(200_000, numPartitions=2).selectExpr(
        "2 * pmod(hash(id), 9000) AS key", "id"
    )
    layouts = {
        "sorted": TableLayout("key", row_group_bytes=64 * 1024),
        "plain": TableLayout(),
    }
    stored = {
        name: store_table(df, f"{tmp_path}/{name}", layouts[name]).rows
        for name in layouts
    }
    num_row_groups = sum(
        pq.read_metadata(file).num_row_groups for file in tmp_path.glob("sorted/part-*")
    )
    assert num_row_groups >= 20

    matches = [stored[name].where("key = 5000") for name in layouts]
    assert sorted(matches[0].collect()) == sorted(matches[1].collect()) != []
    assert count_scanned_rows(stored["plain"].where("key = 5000")) == 200_000
    assert (
        count_scanned_rows(stored["sorted"].where("key = 5000"))
        <= 3 * 200_000 / num_row_groups
    )
    # Odd keys are absent but within a row group's min/max range, so only a Bloom filter prunes it.
    assert count_scanned_rows(stored["sorted"].where("key = 5001")) == 0
    no_bloom_reader = spark.read.option("parquet.filter.bloom.enabled", False)
    assert (
        count_scanned_rows(
            no_bloom_reader.parquet(f"{tmp_path}/sorted").where("key = 5001")
        )
        > 0
    )


@pytest.mark.parametrize("layout", [TableLayout("key"), TableLayout("key", buckets=3)])
def test_store_table_collects_stats_in_a_single_pass(spark, tmp_path, layout):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(-5, 95, numPartitions=4).select(nullif("id", lit(7)).alias("key"))
    stored = store_table(
        df.mapInArrow(count_rows, df.schema), f"{tmp_path}/full", layout
    )
    stats = stored.row_count, stored.null_keys, stored.lowest_key, stored.highest_key
    assert stats == (100, 1, -5, 94) and row_counter.value == 100
    for i, empty_df in enumerate([df.limit(0), df.where("key > 999").distinct()]):
        empty_table = store_table(empty_df, f"{tmp_path}/empty-{i}", layout)
        assert (
            empty_table.row_count,
            empty_table.lowest_key,
            empty_table.rows.count(),
        ) == (0, None, 0)
        assert open_table(spark, empty_table.path).columns == ["key"]
