"""Tests for hard negative mining.

Mined triples match a brute-force search because the bit-code bounds always contain the true score.
"""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import col

from loanlens.llm import vectors
from loanlens.llm.bit_codes import BitCodes, random_rotation
from loanlens.llm.hard_negatives import MiningConfig, mine_hard_negatives
from loanlens.llm.queries import training_triples
from loanlens.llm.queries_sql import TRAINING_TRIPLES
from tests.helpers import assert_same_table
from tests.llm.samples import run_corpus_sql
from tests.llm.vector_samples import (
    EDGE_CASE_VECTORS,
    generate_clustered_rows,
    make_embeddings_df,
    brute_force_rankings,
)


def run_mining(spark, rows, config=MiningConfig()):
    is_anchor = col("vec_id") % 10 == 0
    return Counter(
        mine_hard_negatives(
            make_embeddings_df(spark, rows), is_anchor, config
        ).collect()
    )


def brute_force_triples(rows, config=MiningConfig()):
    triples = Counter()
    for anchor, label, ranking in brute_force_rankings(
        [row for row in rows if row[2] is not None], config.scale
    ):
        for positive, positive_score, _ in [row for row in ranking if row[2] == label][
            : config.positives
        ]:
            lower, upper = (
                config.least_percent * positive_score,
                config.most_percent * positive_score,
            )
            candidates = [
                row
                for row in ranking
                if row[2] != label and lower <= 100 * row[1] <= upper
            ]
            for rank, (negative, negative_score, _) in enumerate(
                candidates[: config.negatives], start=1
            ):
                triples[
                    anchor, positive, rank, negative, positive_score, negative_score
                ] += 1
    return triples


SHAPES = array_shapes(min_dims=2, max_dims=2, max_side=70)


@given(arrays(np.int64, SHAPES, elements=st.integers(-(10**6), 10**6)))
def test_bounds_always_contain_inner_product(points):
    rotated = points @ random_rotation(points.shape[1], seed=1)
    lower, upper = BitCodes.of(rotated).intervals(rotated[0])
    assert (lower <= points @ points[0]).all() and (points @ points[0] <= upper).all()


def test_bounds_prune_most_rows_at_high_similarity_threshold():
    points = np.random.default_rng(0).normal(size=(2_000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    _, upper = BitCodes.of(points).intervals(points[0])
    assert np.mean(upper >= 0.8) < 0.15


@pytest.mark.parametrize(
    ("length", "rule"),
    [(1, MiningConfig()), (8e6, MiningConfig(2, 7, 95, 105, seed=1))],
)
def test_matches_brute_force_across_tiles_with_ties_and_edge_cases(
    spark, monkeypatch, length, rule
):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 70 * 16)
    rows = generate_clustered_rows(150, length) + EDGE_CASE_VECTORS
    assert run_mining(spark, rows, rule) == brute_force_triples(rows, rule) != Counter()


def test_score_range_is_inclusive_and_empty_for_scores_below_zero(spark):
    scores = {
        1: (100, 0),
        2: (-50, 0),
        3: (101, 1),
        4: (100, 1),
        5: (80, 1),
        6: (79, 1),
    }
    rows = [
        (vec_id, [float(score)], label) for vec_id, (score, label) in scores.items()
    ]
    triples = run_mining(
        spark, [(0, [1.0], 0), *rows, (7, [-45.0], 1)], MiningConfig(scale=1)
    )
    assert sorted(triples) == [(0, 1, 1, 4, 100, 100), (0, 1, 2, 5, 100, 80)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0), (1, [1.0], 1)]])
def test_returns_no_triples_without_positives(spark, rows):
    assert not run_mining(spark, rows)


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(TRAINING_TRIPLES, small_dir)
    assert expected.num_rows
    assert_same_table(training_triples(spark, small_dir).toArrow(), expected)
