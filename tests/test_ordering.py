"""Tests for distributed ranking, running totals and lookup joins."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number, spark_partition_id

from loanlens.errors import SizeLimitExceededError
from loanlens.operators import lookups, ordering
from loanlens.operators.lookups import (
    lookup_join,
    collect_bounded,
    prefilter_by_ids,
    skew_join,
    create_local_df,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a mostly tied hot key, small groups, and null keys and values."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "b", None]
    values = [0.5] * 6 + [0.1, 0.9, None]
    records = [(rng.choice(groups), rng.choice(values), i, i % 7) for i in range(900)]
    return create_local_df(
        spark, [*records, ("single", 0.3, -1, 5)], "g string, v double, id int, n int"
    )


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)
    if request.param == "salted":
        monkeypatch.setattr(lookups, "BROADCAST_ROWS", 1)
        monkeypatch.setattr(lookups, "HOT_KEY_ROWS", 60)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("by", [[], ["g"]])
def test_ranks_and_running_totals_match_window_functions(rows, by):
    order = [desc("v"), "id"]
    window = Window.partitionBy(*by)
    expected_ranks = rows.select(
        "*", row_number().over(window.orderBy(order)), count("*").over(window)
    )
    expected_totals = rows.select(
        "*", F.sum("n").over(window.orderBy(order)), F.sum("n").over(window)
    )

    assert set(ordering.with_rank(rows, order, by).collect()) == set(
        expected_ranks.collect()
    )
    actual_totals = ordering.with_running_totals(rows, ["n"], order, by)
    assert set(actual_totals.collect()) == set(expected_totals.collect())


def test_hot_key_with_ties_is_ranked_across_partitions(rows):
    ranked_df = ordering.with_rank(rows, [desc("v"), "id"], ["g"]).where(
        "g = 'hot' AND v = 0.5"
    )
    partition_sizes = [
        row["count"]
        for row in ranked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1 and max(partition_sizes) < 0.8 * sum(
        partition_sizes
    )


def test_ranks_and_running_totals_handle_empty_input(rows):
    empty_df = rows.where("false")
    assert ordering.with_rank(empty_df, ["id"], ["g"]).count() == 0
    assert ordering.with_running_totals(empty_df, ["n"], ["id"]).count() == 0


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_null_safe_join(spark, rows, how):
    lookup_df = create_local_df(
        spark, [("hot", 1), (None, 2), ("a", 3), ("a", 4)], "g string, found int"
    )
    expected_df = rows.join(lookup_df, rows.g.eqNullSafe(lookup_df.g), how).select(
        rows["*"], "found"
    )
    assert sorted(
        lookup_join(rows, lookup_df, ["g"], how).collect(), key=str
    ) == sorted(expected_df.collect(), key=str)


@pytest.mark.parametrize("allowed", [10_000, 100_000])
def test_lookup_join_collects_large_values_only_within_byte_limit(
    spark, rows, monkeypatch, allowed
):
    collected, to_arrow = [], type(rows).toArrow

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", allowed)
    monkeypatch.setattr(type(rows), "toArrow", spy_to_arrow)
    notes = {"a": "long " * 10_000, "b": "short", None: None}
    joined_df = lookup_join(
        rows, create_local_df(spark, notes.items(), "g string, note string"), ["g"]
    )
    assert {row.g: row.note for row in joined_df.collect()} == notes
    assert max(table.nbytes for table in collected) <= allowed


def test_lookup_join_without_keys_rejects_multiple_rows(spark, rows):
    assert lookup_join(rows, spark.range(1).toDF("only"), []).count() == rows.count()
    with pytest.raises(SizeLimitExceededError, match="without keys"):
        lookup_join(rows, spark.range(2).toDF("several"), [])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_plain_join_and_keeps_hot_keys_distributed(
    spark, rows, monkeypatch, how
):
    monkeypatch.setattr(lookups, "HOT_KEY_ROWS", 300)
    right_df = create_local_df(
        spark, [("hot", 1), (None, 2), ("a", 3)], "g string, found int"
    )
    joined_df = skew_join(rows, right_df.hint("merge"), "g", how)
    assert set(joined_df.collect()) == set(rows.join(right_df, "g", how).collect())
    assert (
        joined_df.where("g = 'hot'").select(spark_partition_id()).distinct().count() > 1
    )


def test_prefilter_applies_only_to_small_key_sets(rows, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 3)
    few_keys, many_keys = (rows.where(f"id < {limit}").select("id") for limit in (2, 3))
    assert [
        prefilter_by_ids(keys, rows)[0].count() for keys in (few_keys, many_keys)
    ] == [3, rows.count()]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(SizeLimitExceededError, match="more than 4 ids"):
        collect_bounded(spark.range(5), 4, "ids")


def test_group_size_hint_does_not_change_results(spark):
    df = spark.range(500, numPartitions=3).selectExpr(
        "id % 3 AS g", "hash(id) AS x", "id AS m"
    )

    def collect_results(**kwargs):
        ranked_df = ordering.with_rank(df, ["x"], ["g"], **kwargs)
        totals_df = ordering.with_running_totals(df, ["m", "x"], ["x"], ["g"], **kwargs)
        return [
            (result.dtypes, sorted(result.collect()))
            for result in (ranked_df, totals_df)
        ]

    assert collect_results(at_most=500) == collect_results()
