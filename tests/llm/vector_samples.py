"""Small embedding datasets with edge cases, and an integer-arithmetic reference ranking."""

import math

import numpy as np

from loanlens.operators.lookups import create_local_df

CLASHING_COLUMNS = (
    "serial vector score rank tile query is_query is_anchor anchor words".split()
)

# Synthetic edge-case rows of (vec_id, embedding, label).
EDGE_CASE_VECTORS = [
    (1000, None, 1),
    (1010, [0.5, None], 1),
    (1020, [math.nan, 1.0], 1),
    (1030, [math.inf], 2),
    (1040, [], 2),
    (1050, [0.0] * 6, 0),
    (1060, [0.9, -0.2], 0),
    (1060, [0.9, -0.2], 0),
    (1060, [-0.9, 0.3], 1),
    (1070, [0.4] * 70, 1),
    (1080, [0.4] * 6, None),
    (None, [0.9, -0.2], 2),
    (-10, [-1e-9] * 6, 0),
    (2**40 * 10, [0.3] * 6, 2),
]


def generate_clustered_rows(num_rows, norm=1.0):
    """Generate vectors clustered around a few centroids; a third are exact duplicates."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(5, 6))
    vectors = centroids[rng.integers(5, size=num_rows)] + 0.2 * rng.normal(
        size=(num_rows, 6)
    )
    vectors *= norm / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    return [
        (i, vector.tolist(), int(rng.integers(3))) for i, vector in enumerate(vectors)
    ]


def make_embeddings_df(spark, rows):
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>, label int")
    return df.repartition(3).selectExpr(
        "*", *[f"'extra' AS {c}" for c in CLASHING_COLUMNS]
    )


def brute_force_rankings(rows, scale):
    """Yield (id, label, neighbours) for each valid row whose id is a multiple of 10.

    The neighbours are all other valid rows, sorted by descending quantized dot product.
    """
    quantized = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for index, (query_id, query, label) in enumerate(quantized):
        if query_id is not None and query_id % 10 == 0:
            candidates = quantized[:index] + quantized[index + 1 :]
            scored = [
                (c_id, sum(a * b for a, b in zip(query, v)), c_label)
                for c_id, v, c_label in candidates
            ]
            scored.sort(
                key=lambda row: (-row[1], -math.inf if row[0] is None else row[0])
            )
            yield query_id, label, scored
