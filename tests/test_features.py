"""Tests for feature cleaning, numeric preprocessing and encoding on hand-computed cases."""

import math

import numpy as np
import pytest
from pytest import approx

from loanlens.errors import DataQualityError
from loanlens.operators import encoding, lookups
from loanlens.operators.encoding import Vocabulary
from loanlens.operators.lookups import create_local_df
from loanlens.operators.model_input import FeatureRoles, clean_features
from loanlens.operators.numeric_preparation import NumericPreparation
from loanlens.queries import features, features_sql
from tests.helpers import collect_by_key, run_sql


def test_clean_features(spark):
    schema = "sk_id_curr int, days_employed bigint, amount double, job string, urgent boolean"
    rows = [
        (1, 365243, math.inf, None, None),
        (2, -1000, 365243.0, "Working ", True),
        (3, None, math.nan, "", False),
        (4, 16_777_217, -1e300, "é", False),
    ]
    cleaned = clean_features(create_local_df(spark, rows, schema))
    assert cleaned.roles == FeatureRoles(["days_employed", "amount"], ["job", "urgent"])
    assert dict(cleaned.rows.dtypes)["numeric_values"] == "array<float>"
    assert sorted(cleaned.rows.collect()) == [
        (1, [None, None], ["__MISSING__", "__MISSING__"]),
        (2, [-1000, 365243], ["Working ", "True"]),
        (3, [None, None], ["", "False"]),
        (4, [16_777_216, np.finfo("f4").min], ["é", "False"]),
    ]


def test_clean_features_applies_fitted_roles_to_new_rows(spark):
    df = create_local_df(
        spark, [(1, "2.5", 7), (2, "junk", 8)], "sk_id_curr int, a string, b int"
    )
    cleaned_df = clean_features(df, FeatureRoles(["a"], ["b"])).rows
    assert sorted(cleaned_df.collect()) == [(1, [2.5], ["7"]), (2, [None], ["8"])]
    with pytest.raises(DataQualityError, match="'c'"):
        clean_features(df, FeatureRoles(["a", "c"], []))


def test_numeric_preparation(spark, tmp_path):
    rows = [
        (1, None, 0.1),
        (2, None, 0.1),
        (3, None, 0.1),
        (10, None, 0.1),
        (None, None, 0.1),
    ]
    schema = "even double, empty double, constant double"
    fitted = NumericPreparation.fit(
        clean_features(create_local_df(spark, rows, schema))
    )
    assert [row[:3] for row in fitted.table(spark).collect()] == [
        ("even", 1, 2.5),
        ("empty", 5, 0),
        ("constant", 0, approx(0.1)),
        ("missingindicator_even", 1, None),
        ("missingindicator_empty", 5, None),
    ]
    stddev = np.std([1, 2, 3, 10, 2.5])
    assert [column.scale_value for column in fitted.columns] == approx(
        [stddev, 1, 1, 0.4, 1]
    )

    fitted.save(spark, str(tmp_path))
    assert NumericPreparation.load(spark, str(tmp_path)) == fitted
    unseen = clean_features(create_local_df(spark, [(None, 4, None)], schema))
    weights = [1, 2, 3, 4, 5]
    scaled, terms = unseen.rows.select(
        fitted.scaled_values(), fitted.weighted_terms(weights)
    ).first()
    assert scaled == approx([(2.5 - 3.7) / stddev, 4, 0, 2, -1])
    assert sum(terms) == approx(np.dot(scaled, weights))


@pytest.mark.parametrize("way", ["inline", "broadcast", "salted"])
def test_vocabulary_codes_match_across_lookup_strategies(
    spark, tmp_path, monkeypatch, way
):
    if way != "inline":
        monkeypatch.setattr(encoding, "INLINE_LEVELS", 2)
    if way == "salted":
        monkeypatch.setattr(lookups, "BROADCAST_ROWS", 1)
    schema = "sk_id_curr int, job string, owner boolean"
    train = [(1, "b", True), (2, "B", False), (3, "\U0001f600", True), (4, "～", True)]
    Vocabulary.fit(clean_features(create_local_df(spark, train, schema))).save(
        str(tmp_path)
    )
    vocabulary = Vocabulary.load(spark, str(tmp_path))

    cleaned = clean_features(
        create_local_df(spark, [*train, (5, "new", False), (6, None, None)], schema)
    )
    encoded_df = vocabulary.with_codes(cleaned).orderBy("sk_id_curr")
    assert vocabulary.slot_count == 6
    assert encoded_df.select("job", "owner", vocabulary.active_slots()).collect() == [
        (1, 1, [1, 5]),
        (0, 0, [0, 4]),
        (3, 1, [3, 5]),
        (2, 1, [2, 5]),
        (-1, 0, [4]),
        (-1, -1, []),
    ]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approx_medians_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_by_key(
        features.approx_feature_medians(spark, data_dir), "feature"
    )
    train_sql = f"SELECT feature, value FROM ({features_sql.UNPIVOTED_NUMERIC_FEATURES}) WHERE dataset_split = 'train'"
    assert set(estimates) == set(features_sql.NUMERIC)
    for feature, values in (
        run_sql(train_sql, data_dir).to_pandas().groupby("feature").value
    ):
        _, non_null_count, null_count, median = estimates[feature]
        assert (non_null_count, null_count) == (values.count(), values.isna().sum())
        assert (values == median).any() if non_null_count else median == 0
        assert (
            max((values < median).sum(), (values > median).sum())
            <= 0.501 * non_null_count + 1
        )
