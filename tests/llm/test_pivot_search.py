"""Tests that pivot-based top-k search matches brute force and prunes candidates where possible."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from loanlens.errors import SizeLimitExceededError
from loanlens.llm import vectors
from loanlens.llm.pivot_search import PivotTable, top_k_neighbours
from loanlens.llm.queries import nearest_neighbours
from loanlens.llm.queries_sql import NEAREST_NEIGHBOURS
from tests.helpers import assert_same_table
from tests.llm.samples import run_corpus_sql, get_executed_plan
from tests.llm.vector_samples import (
    EDGE_CASE_VECTORS,
    generate_clustered_rows,
    make_embeddings_df,
    brute_force_rankings,
)


def run_search(spark, rows, **options):
    return top_k_neighbours(
        make_embeddings_df(spark, rows), col("vec_id") % 10 == 0, **options
    )


def brute_force_top_k(rows, k=10):
    return Counter(
        (query_id, rank, vec_id, score)
        for query_id, _, ranking in brute_force_rankings(rows, 1024)
        for rank, (vec_id, score, _) in enumerate(ranking[:k], start=1)
    )


# Exact scores at these vector norms require float32, float64 and int64, respectively.
@pytest.mark.parametrize("length", [1, 300, 2e6])
def test_matches_brute_force_across_tiles_with_ties_and_edge_cases(
    spark, monkeypatch, length
):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 70 * 16)
    rows = generate_clustered_rows(150, length) + EDGE_CASE_VECTORS
    assert Counter(run_search(spark, rows).collect()) == brute_force_top_k(rows)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_VECTORS[:5], EDGE_CASE_VECTORS])
def test_handles_fewer_than_k_rows(spark, rows):
    assert Counter(
        run_search(spark, rows, k=50, pivots=2).collect()
    ) == brute_force_top_k(rows, 50)


def test_raises_when_scores_overflow_int64(spark):
    with pytest.raises(SizeLimitExceededError):
        run_search(spark, [(10, [1e200], 0)])


def test_upper_bounds_hold_and_prune_most_clustered_rows():
    points = np.floor(
        1024 * np.array([vector for _, vector, _ in generate_clustered_rows(3_000)])
    )
    distances = np.linalg.norm(points[:, None] - points[1:9], axis=2).astype(np.float32)
    table = PivotTable(points, distances, 1030)
    queries = range(1, 300, 3)
    for query in queries:
        exact_scores = points @ points[query]
        assert (
            table.upper_bounds(points[query], distances[query]) >= exact_scores
        ).all()
        _, scores = table.best(
            points[query], distances[query], np.full(3_000, True), 10
        )
        assert list(scores) == sorted(exact_scores, reverse=True)[:10]
    assert table.scored < 0.15 * 3_000 * len(queries)


def test_job_matches_reference_sql_without_join_or_broadcast(spark, small_dir):
    result_df = nearest_neighbours(spark, small_dir)
    assert_same_table(
        result_df.toArrow(), run_corpus_sql(NEAREST_NEIGHBOURS, small_dir)
    )
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Broadcast" not in get_executed_plan(result_df)
