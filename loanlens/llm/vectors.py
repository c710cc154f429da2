"""Shared utilities for exact vector search: integer quantization and tile-based partitioning.

Indexed rows and queries are each partitioned into blocks. A tile pairs one row block with one query
block. Blocks are assigned by hashing a unique serial number rather than the id, label or content,
so duplicate values cannot skew tile sizes. Nothing that grows with the table is broadcast or
collected.

The searches take a DataFrame with an integer ``vec_id`` and an array ``embedding``:

- null vectors and vectors with a null or non-finite component are excluded;
- shorter vectors are zero-padded;
- all other rows are treated independently, including duplicates and null ids (which sort first);
- a table with no valid rows gives an empty result, and other columns are not read;
- a vector whose norm could overflow a 64-bit score is rejected, since results would be inexact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from loanlens.errors import SizeLimitExceededError
from loanlens.llm.arrow_batches import (
    Batches,
    to_binary_array,
    map_batches,
    get_utf8_buffers,
)
from loanlens.session import checkpoint_to_parquet

BLOCK_COMPONENTS = 2**21  # approximate number of vector components per block
_MIN_BLOCK_ROWS = 4_096


def select_valid_vectors(embeddings: DataFrame, *more: Column) -> DataFrame:
    """Select ``vec_id``, ``embedding`` as doubles and ``more`` from rows with a valid vector."""
    vector = col("embedding").cast("array<double>")
    rows = embeddings.select(col("vec_id").cast("long"), vector, *more)
    return rows.where(
        forall("embedding", lambda component: F.abs(component) < math.inf)
    )


def serialize_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to one binary value."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return to_binary_array(np.ascontiguousarray(matrix).ravel(), offsets)


def deserialize_rows(column: pa.ChunkedArray, kind: type | np.dtype) -> np.ndarray:
    """Rebuild a matrix from the output of :func:`serialize_rows`. Requires at least one row."""
    return (
        get_utf8_buffers(column.combine_chunks())[0].view(kind).reshape(len(column), -1)
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row in double precision."""
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


@dataclass(frozen=True)
class QuantizedVectors:
    """Quantization of a table's vectors, mapping each component x to floor(``scale`` * x)."""

    scale: float
    rows: int
    dimensions: int
    longest: float  # upper bound on the L2 norm of the quantized vectors

    @classmethod
    def of(cls, valid_df: DataFrame, scale: float) -> QuantizedVectors:
        """Compute statistics for the output of :func:`select_valid_vectors` in one pass."""
        squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
        aggregates = count("*"), F.max(size("embedding")), sqrt(F.max(squared_norm))
        row_count, dimensions, max_norm = valid_df.agg(*aggregates).first()
        norm_bound = abs(scale) * (max_norm or 0) + math.sqrt(dimensions or 0) + 1
        if norm_bound >= 2**31.5:
            raise SizeLimitExceededError(
                f"at the scale {scale}, scores would not fit in 64 bits"
            )
        return cls(scale, row_count, dimensions or 1, norm_bound)

    @property
    def _stored_as(self) -> np.dtype:
        return np.min_scalar_type(-math.ceil(self.longest))

    def quantised(self, embeddings: pa.Array) -> np.ndarray:
        """Quantize embeddings to the smallest integer dtype that holds them."""
        matrix = np.zeros((len(embeddings), self.dimensions), self._stored_as)
        value_mask = (
            np.arange(self.dimensions) < embeddings.value_lengths().to_numpy()[:, None]
        )
        matrix[value_mask] = np.floor(self.scale * embeddings.flatten().to_numpy())
        return matrix

    def vectors(self, rows: pa.Table) -> np.ndarray:
        """Deserialize the stored vectors to the fastest dtype that keeps inner products exact."""
        exact_limits = {np.float32: 2**24, np.float64: 2**53, np.int64: 2**63}
        dtype = next(
            dtype for dtype, limit in exact_limits.items() if self.longest**2 < limit
        )
        return deserialize_rows(rows["vector"], self._stored_as).astype(dtype)

    def index(
        self,
        valid_df: DataFrame,
        derive_columns: Callable[[np.ndarray], Mapping],
        derived_schema: str,
    ) -> DataFrame:
        """Checkpoint each row's quantized ``vector``, a unique ``serial`` and derived columns."""

        def add_columns(batches: Batches) -> Batches:
            for batch in batches:
                vectors = self.quantised(batch["embedding"])
                new_columns = {
                    "vector": serialize_rows(vectors),
                    **derive_columns(vectors.astype(np.float64)),
                }
                yield pa.record_batch(
                    {name: batch[name] for name in passthrough_types} | new_columns
                )

        passthrough_types = dict(valid_df.drop("embedding").dtypes)
        schema = ", ".join(
            [*map(" ".join, passthrough_types.items()), "vector binary", derived_schema]
        )
        rows = map_batches(valid_df, add_columns, schema)
        return checkpoint_to_parquet(
            rows.withColumn("serial", monotonically_increasing_id()), "vector-index"
        )

    def search_tiles(
        self,
        index: DataFrame,
        queries: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``search_fn`` to each tile's rows (sorted by id) and queries."""
        rows_per_block = max(BLOCK_COMPONENTS // self.dimensions, 1)
        cores = index.sparkSession.sparkContext.defaultParallelism
        min_row_blocks = min(cores, self.rows // _MIN_BLOCK_ROWS)
        block_counts = {
            "row_block": max(math.ceil(self.rows / rows_per_block), min_row_blocks, 1),
            "query_block": max(math.ceil(queries.count() / rows_per_block), 1),
        }
        tile_id = col("row_block") * block_counts["query_block"] + col("query_block")
        shuffle_partitions = int(
            index.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
        num_partitions = min(
            4 * math.prod(block_counts.values()), max(shuffle_partitions, 4 * cores)
        )

        def group_by_tile(df: DataFrame, hash_col: str, explode_col: str):
            df = df.withColumn(
                hash_col, pmod(xxhash64("serial"), lit(block_counts[hash_col]))
            )
            df = df.withColumn(
                explode_col,
                explode(sequence(lit(0), lit(block_counts[explode_col] - 1))),
            )
            df = df.withColumn("tile", tile_id).drop(*block_counts)
            return (
                df.toDF(*df.columns).repartition(num_partitions, "tile").groupBy("tile")
            )

        def search_tile(rows: pa.Table, tile_queries: pa.Table) -> pa.Table:
            if not (len(rows) and len(tile_queries)):
                return pa.table({})
            return search_fn(
                rows.sort_by("vec_id", null_placement="at_start"), tile_queries
            )

        tiles = group_by_tile(index, *block_counts).cogroup(
            group_by_tile(queries, *reversed(block_counts))
        )
        return tiles.applyInArrow(search_tile, schema)


def top_k_indices(positions: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lower position (and id)."""
    candidates = np.arange(len(scores))
    if len(scores) > k:
        candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidates[np.lexsort((positions[candidates], -scores[candidates]))[:k]]


def merge_tile_top_k(tile_results: DataFrame, by: list[str], k: int) -> DataFrame:
    """Merge per-tile results into one ``rank``. Spark applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(desc("score"), "vec_id"))
    return tile_results.withColumn("rank", rank).where(col("rank") <= k)
