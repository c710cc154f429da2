"""Tests that data splits are exactly sized, deterministic and independent of row order."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.operators import splits
from loanlens.queries import sampling
from loanlens.sources.tables import read_table
from tests import brute_force
from tests.helpers import collect_by_key


@settings(database=None)
@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=5), st.fractions(0, 1))
def test_quotas_sum_to_sample_size_and_are_within_one_of_exact_share(sizes, fraction):
    sample_size = int(sum(sizes) * fraction)
    quotas = splits.allocate_proportionally(sample_size, dict(enumerate(sizes)))
    assert sum(quotas.values()) == sample_size
    for label, size in enumerate(sizes):
        assert abs(quotas[label] * sum(sizes) - sample_size * size) < max(sum(sizes), 1)


def test_split_sizes_are_exact_on_large_dataset(spark):
    labelled_df = spark.range(307_511).selectExpr(
        "id AS sk_id_curr", "bigint(id < 24825) AS target"
    )
    split_df = splits.early_stopping_split(labelled_df)
    sizes = collect_by_key(
        split_df.groupBy("split_role").agg({"*": "count", "target": "sum"}),
        "split_role",
    )
    assert (sizes["holdout"]["count(1)"], sizes["holdout"]["sum(target)"]) == (
        61_503,
        4_965,
    )
    assert (sizes["fit"]["count(1)"], sizes["early_stopping"]["count(1)"]) == (
        221_407,
        24_601,
    )

    sample_df = splits.tuning_folds(split_df.where("split_role != 'holdout'")).join(
        split_df, "sk_id_curr"
    )
    fold_stats = (
        sample_df.groupBy("fold").agg({"*": "count", "target": "sum"}).toPandas()
    )
    assert list(fold_stats["count(1)"]) == [40_000] * 3
    assert (
        list(fold_stats["sum(target)"]) == [round(120_000 * 19_860 / 246_008) / 3] * 3
    )


def test_all_splits_share_the_same_holdout(spark, small_dir):
    def get_holdout_ids(rows):
        return {row.sk_id_curr for row in rows if row.split_role == "holdout"}

    holdout_ids = get_holdout_ids(
        sampling.stratified_holdout(spark, small_dir).collect()
    )
    tuning_rows = sampling.tuning_sample_folds(spark, small_dir).collect()
    assert len(holdout_ids) == -(-len(tuning_rows) // 5)
    assert holdout_ids == get_holdout_ids(
        sampling.early_stopping_split(spark, small_dir).collect()
    )
    assert (
        holdout_ids
        == get_holdout_ids(tuning_rows)
        == {row.sk_id_curr for row in tuning_rows if row.fold is None}
    )
    assert holdout_ids == set(
        collect_by_key(sampling.importance_sample(spark, small_dir), "sk_id_curr")
    )
    for label in (0, 1):
        fold_sizes = Counter(
            row.fold for row in tuning_rows if row.fold and row.target == label
        )
        assert set(fold_sizes) == {1, 2, 3} and np.ptp(list(fold_sizes.values())) <= 1


def test_split_assignment_depends_on_seed_not_partitioning_or_id_order(
    spark, small_dir
):
    labelled_df = read_table(spark, small_dir, "application_train")
    assignments = set(splits.holdout_split(labelled_df).collect())
    assert assignments == set(
        splits.holdout_split(labelled_df.repartition(5, "amt_credit")).collect()
    )
    assert assignments != set(splits.holdout_split(labelled_df, seed=43).collect())
    ids, _, split_roles = zip(*assignments)
    assert abs(brute_force.auc(np.array(split_roles) == "holdout", ids) - 0.5) < 0.06


def test_random_sample_is_exactly_sized_and_deterministic(spark):
    ids_df = spark.range(1_000).toDF("sk_id_curr")
    first, second = (
        set(splits.random_sample(df, 70, "test").collect())
        for df in (ids_df, ids_df.repartition(3))
    )
    assert first == second and len(first) == 70 and max(first)[0] > 800
