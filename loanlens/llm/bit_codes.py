"""One-bit quantization of rotated vectors, with guaranteed bounds on inner products.

After a random rotation, a vector x is close to its normalized sign vector c (Gao and Long, 2024).
Given the stored alignment a = <x, c>, x equals a * c plus a residual orthogonal to c. Therefore

    <q, x> = a * <q, c> + <q's residual, x's residual>.

<q, c> is estimated using popcounts against the bit planes of q, quantized to a few bits. By
Cauchy-Schwarz, the last term is bounded by the product of the two residual norms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loanlens.llm.vectors import squared_norms

QUERY_BITS = 4
_ROUNDING_TOLERANCE = (
    1e-6  # relative to the product of the norms; covers sqrt error on small differences
)


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a random orthogonal matrix, which spreads a vector roughly evenly across dimensions."""
    return np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(
        np.uint64
    )


@dataclass(frozen=True)
class BitCodes:
    """Quantized vectors: packed sign bits (``words``), ``alignment`` and ``residual`` norm."""

    words: np.ndarray
    alignment: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray) -> BitCodes:
        """Encode rotated vectors."""
        alignment = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        residual = np.sqrt(np.maximum(squared_norms(rotated) - alignment**2, 0))
        return cls(_pack_bits(rotated > 0), alignment, residual)

    def _ones_under(self, mask: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.words & mask).sum(axis=1, dtype=np.int64)

    def _along_codes(self, query: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the estimated projection of the query onto each code, and an error bound."""
        min_value = query.min()
        sqrt_dim = np.sqrt(len(query))
        step = (query.max() - min_value) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((query - min_value) / step).astype(np.int64)
        planes = _pack_bits(levels >> np.arange(QUERY_BITS)[:, None] & 1)
        masked_sum = sum(
            self._ones_under(plane) << bit for bit, plane in enumerate(planes)
        )
        masked_sum = step * masked_sum + min_value * self._ones_under(~np.uint64(0))
        quantized = min_value + step * levels
        return (2 * masked_sum - quantized.sum()) / sqrt_dim, np.abs(
            query - quantized
        ).sum() / sqrt_dim

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each vector's inner product with a rotated query."""
        (projection, error), squared_norm = self._along_codes(query), query @ query
        query_residual = np.sqrt(
            np.maximum(squared_norm - np.maximum(np.abs(projection) - error, 0) ** 2, 0)
        )
        tolerance = _ROUNDING_TOLERANCE * np.sqrt(squared_norm)
        radius = self.alignment * (error + tolerance) + self.residual * (
            query_residual + tolerance
        )
        return (
            self.alignment * projection - radius,
            self.alignment * projection + radius,
        )
