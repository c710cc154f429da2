"""Hard negative mining: find rows with a different label that score close to a true positive.

Two passes over the same materialized index find the positives and then the negatives. Both use
one-bit codes to compute lower and upper bounds on each row's score. Only rows whose bounds overlap
the target score range are scored, using integer values, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, struct

from loanlens.llm.bit_codes import BitCodes, random_rotation
from loanlens.llm.vectors import (
    QuantizedVectors,
    merge_tile_top_k,
    top_k_indices,
    serialize_rows,
    deserialize_rows,
    select_valid_vectors,
)
from loanlens.session import checkpoint_to_parquet

_CANDIDATE_SCHEMA = "anchor long, anchor_id long, slot int, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives and negatives to mine, and the score range for negatives.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score,
    inclusive. Each component x is quantized to floor(``scale`` * x). The rotation ``seed`` does not
    affect the result.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    most_percent: int = 100
    scale: float = 256
    seed: int = 42

    def __post_init__(self):
        if min(self.positives, self.negatives) < 1:
            raise ValueError("the numbers of positives and negatives must be positive")

    def band(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score allowed for a negative."""
        min_score = -(-self.least_percent * positive_score // 100)
        return min_score, self.most_percent * positive_score // 100


@dataclass(frozen=True)
class _AnchorView:
    """A tile's vectors, with label masks and score bounds relative to a single anchor."""

    vectors: np.ndarray
    anchor: np.ndarray
    is_same_label: np.ndarray
    is_other_row: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    def _scores(self, indices: np.ndarray) -> np.ndarray:
        return (self.vectors.take(indices, 0) @ self.anchor).astype(np.int64)

    def positives(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k positives, using the best-estimated rows to set a pruning threshold."""
        indices = np.flatnonzero(self.is_same_label & self.is_other_row)
        if len(indices) > k:
            approx_top_k = top_k_indices(
                indices, self.lower[indices] + self.upper[indices], k
            )
            indices = indices[
                self.upper[indices] >= self._scores(indices[approx_top_k]).min()
            ]
        scores = self._scores(indices)
        top_k = top_k_indices(indices, scores, k)
        return indices[top_k], scores[top_k]

    def negatives(self, bands: list[tuple[int, int]], k: int) -> Iterator[tuple]:
        """Yield the top-k negatives per band. Rows whose bounds overlap a band are scored once."""
        overlaps = [(self.upper >= low) & (self.lower <= high) for low, high in bands]
        indices = np.flatnonzero(np.any(overlaps, axis=0) & ~self.is_same_label)
        scores = self._scores(indices)
        for low, high in bands:
            in_band = np.flatnonzero((scores >= low) & (scores <= high))
            top_k = in_band[top_k_indices(indices[in_band], scores[in_band], k)]
            yield indices[top_k], scores[top_k]


@dataclass(frozen=True)
class _HardNegativeMiner:
    """The indexing and search steps that run on executors."""

    rule: MiningConfig
    lattice: QuantizedVectors
    rotation: np.ndarray

    def describe(self, vectors: np.ndarray) -> dict:
        codes = BitCodes.of(vectors @ self.rotation)
        return vars(codes) | {"words": serialize_rows(codes.words)}

    def _views(self, tile: pa.Table, anchors: pa.Table) -> Iterator[_AnchorView]:
        code_stats = (tile[name].to_numpy() for name in ("alignment", "residual"))
        codes = BitCodes(deserialize_rows(tile["words"], np.uint64), *code_stats)
        vectors = self.lattice.vectors(tile)
        row_ids = tile["serial"].to_numpy()
        labels, anchor_labels = (
            pc.index_in(table["label"], anchors["label"].unique())
            .fill_null(-1)
            .to_numpy()
            for table in (tile, anchors)
        )
        anchor_rows = zip(
            self.lattice.vectors(anchors), anchor_labels, anchors["serial"].to_numpy()
        )
        for anchor, label, row_id in anchor_rows:
            bounds = codes.intervals(anchor @ self.rotation)
            yield _AnchorView(
                vectors, anchor, labels == label, row_ids != row_id, *bounds
            )

    def positives(self, tile: pa.Table, anchors: pa.Table) -> pa.Table:
        results = [
            [view.positives(self.rule.positives)] for view in self._views(tile, anchors)
        ]
        return _build_candidate_table(tile, anchors, results)

    def negatives(self, tile: pa.Table, anchors: pa.Table) -> pa.Table:
        positives = anchors["positives"].combine_chunks()
        all_bands = [
            [self.rule.band(pos["score"]) for pos in row]
            for row in positives.to_pylist()
        ]
        views = zip(self._views(tile, anchors), all_bands, strict=True)
        results = [
            list(view.negatives(bands, self.rule.negatives)) for view, bands in views
        ]
        sizes = [len(indices) for groups in results for indices, _ in groups]
        paired_positives = positives.flatten().take(
            np.repeat(np.arange(len(sizes)), sizes)
        )
        return _build_candidate_table(tile, anchors, results).append_column(
            "positive", paired_positives
        )


def _build_candidate_table(
    tile: pa.Table, anchors: pa.Table, results: list[list[tuple]]
) -> pa.Table:
    """Flatten each anchor's (indices, scores) groups into rows; ``slot`` is the group index."""
    keys = [
        (anchor, slot)
        for anchor, groups in enumerate(results)
        for slot in range(len(groups))
    ]
    indices, scores = zip(*[group for groups in results for group in groups])
    anchor_indices, slots = np.repeat(keys, [len(group) for group in indices], axis=0).T
    columns = {
        "anchor": anchors["serial"].take(anchor_indices),
        "anchor_id": anchors["vec_id"].take(anchor_indices),
        "slot": slots.astype(np.int32),
        "vec_id": tile["vec_id"].take(np.concatenate(indices)),
        "score": np.concatenate(scores),
    }
    return pa.table(columns)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets from labelled embeddings for each row matching ``is_anchor``.

    Rows are ranked by descending inner product with the anchor, with ties broken by the smaller id.
    Positives are the top-ranked rows with the anchor's ``label``, excluding the anchor itself. For
    each positive, negatives are the top-ranked rows with a different label within the configured
    score band. The band is empty if the positive's score is below 0.

    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null label are ignored; see
    :mod:`loanlens.llm.vectors` for other edge cases.
    """
    columns = col("label").cast("string"), is_anchor.alias("is_anchor")
    valid_df = select_valid_vectors(embeddings, *columns).where("label IS NOT NULL")
    quantizer = QuantizedVectors.of(valid_df, config.scale)
    miner = _HardNegativeMiner(
        config, quantizer, random_rotation(quantizer.dimensions, config.seed)
    )
    index = quantizer.index(
        valid_df, miner.describe, "words binary, alignment double, residual double"
    )

    anchors = index.where("is_anchor")
    candidates = quantizer.search_tiles(
        index, anchors, miner.positives, _CANDIDATE_SCHEMA
    )
    positives = merge_tile_top_k(candidates, ["anchor"], config.positives)
    positives_agg = collect_list(struct("vec_id", "score")).alias("positives")
    positives = positives.groupBy(col("anchor").alias("serial")).agg(positives_agg)
    anchors = checkpoint_to_parquet(
        anchors.join(positives.hint("merge"), "serial"), "anchors"
    )

    schema = f"{_CANDIDATE_SCHEMA}, positive struct<vec_id: long, score: long>"
    candidates = quantizer.search_tiles(index, anchors, miner.negatives, schema)
    return merge_tile_top_k(
        candidates, ["anchor", "slot"], config.negatives
    ).selectExpr(
        "anchor_id",
        "positive.vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive.score AS positive_score",
        "score AS negative_score",
    )
