"""Exact top-k inner product search using a pivot distance table (LAESA).

Each row stores its distances to a few pivots. By the triangle inequality, the largest difference
between a row's and a query's pivot distances is a lower bound on the distance between them, which
gives an upper bound on their inner product. Rows are scored in descending order of that bound until
it falls below the k-th best score. The choice of pivots affects only pruning, never the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from loanlens.llm.vectors import (
    QuantizedVectors,
    merge_tile_top_k,
    top_k_indices,
    serialize_rows,
    squared_norms,
    deserialize_rows,
    select_valid_vectors,
)

NUM_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 1_024  # maximum number of rows sampled for pivot selection
_ROUNDING_TOLERANCE = 1e-6  # well above the relative error of a float32 distance
_INITIAL_STEP_SIZE = 32


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        squared_norms(vectors)[:, None] + squared_norms(pivots) - 2 * vectors @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _select_farthest_pivots(
    valid_df: DataFrame, quantizer: QuantizedVectors, num_pivots: int
) -> np.ndarray:
    """Select pivots by farthest-first traversal of a deterministic sample."""
    row_hash = xxhash64("vec_id", "embedding")
    sampled_df = valid_df.where(
        pmod(row_hash, lit(max(quantizer.rows // PIVOT_SAMPLE_SIZE, 1))) == 0
    )
    embeddings = (
        sampled_df.orderBy(row_hash)
        .limit(PIVOT_SAMPLE_SIZE)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = np.vstack(
        [quantizer.quantised(embeddings), np.zeros(quantizer.dimensions)]
    )
    min_distances = np.full(len(sample), np.inf)
    pivot_indices = []
    for _ in range(num_pivots):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pivot_distances(sample, sample[pivot_indices[-1:]])[:, 0]
        )
    return sample[pivot_indices]


class PivotTable:
    """A tile's vectors and their pivot distances, with one row of ``distances`` per vector."""

    def __init__(self, vectors: np.ndarray, distances: np.ndarray, max_norm: float):
        self._vectors = vectors
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._squares = squared_norms(vectors)
        self._longest = max_norm
        self.scored = 0

    def upper_bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each row's inner product with the query."""
        min_distances = np.zeros(len(self._vectors), np.float32)
        for row_distances, query_distance in zip(
            self._by_pivot, distances, strict=True
        ):
            np.maximum(
                min_distances, np.abs(row_distances - query_distance), out=min_distances
            )
        min_distances = np.maximum(
            min_distances.astype(np.float64) - _ROUNDING_TOLERANCE * self._longest, 0
        )
        margin = (_ROUNDING_TOLERANCE * self._longest) ** 2
        return (
            self._squares + squared_norms(query[None]) - min_distances**2
        ) / 2 + margin

    def best(
        self, query: np.ndarray, distances: np.ndarray, mask: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` rows among those selected by ``mask``.

        A row whose bound equals the k-th score is still scored, as it may win the tie-break.
        """
        bounds = self.upper_bounds(query, distances)
        pending = np.argsort(-bounds)
        pending = pending[mask[pending]]
        batch_size = max(k, _INITIAL_STEP_SIZE)
        indices, scores = np.zeros((2, 0), np.int64)
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.scored += len(batch)
            indices = np.concatenate([indices, batch])
            scores = np.concatenate(
                [scores, (self._vectors.take(batch, 0) @ query).astype(int)]
            )
            top_k = top_k_indices(indices, scores, k)
            indices, scores = indices[top_k], scores[top_k]
            pending = pending[bounds[pending] >= scores[-1]]
        return indices, scores


def top_k_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: float = 1024,
    pivots: int = NUM_PIVOTS,
) -> DataFrame:
    """Find the top ``k`` other rows by inner product for each row matching ``is_query``.

    Each component x is quantized to floor(``scale`` * x). Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the integer ``score``. Ties are broken by the smaller id. If there are fewer than
    ``k`` other rows, all are returned. See :mod:`loanlens.llm.vectors` for edge cases.
    """
    if min(k, pivots) < 1:
        raise ValueError("k and the number of pivots must be positive")
    valid_df = select_valid_vectors(embeddings, is_query.alias("is_query"))
    quantizer = QuantizedVectors.of(valid_df, scale)
    pivot_vectors = _select_farthest_pivots(valid_df, quantizer, pivots)

    def build_index_columns(vectors: np.ndarray) -> dict:
        return {
            "distances": serialize_rows(
                _pivot_distances(vectors, pivot_vectors).astype(np.float32)
            )
        }

    def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return quantizer.vectors(rows), deserialize_rows(rows["distances"], np.float32)

    def search_tile(tile: pa.Table, queries: pa.Table) -> pa.Table:
        table = PivotTable(*unpack(tile), quantizer.longest)
        row_ids = tile["serial"].to_numpy()
        query_rows = zip(*unpack(queries), queries["serial"].to_numpy())
        indices, scores = zip(
            *[table.best(*query, row_ids != row_id, k) for *query, row_id in query_rows]
        )
        query_indices = np.repeat(
            np.arange(len(queries)), [len(neighbours) for neighbours in indices]
        )
        columns = {
            "query": queries["serial"].take(query_indices),
            "query_id": queries["vec_id"].take(query_indices),
            "vec_id": tile["vec_id"].take(np.concatenate(indices)),
            "score": np.concatenate(scores),
        }
        return pa.table(columns)

    index = quantizer.index(valid_df, build_index_columns, "distances binary")
    schema = "query long, query_id long, vec_id long, score long"
    candidates = quantizer.search_tiles(
        index, index.where("is_query"), search_tile, schema
    )
    return merge_tile_top_k(candidates, ["query"], k).select(
        "query_id", "rank", "vec_id", "score"
    )
