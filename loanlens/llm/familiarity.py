"""Score texts by n-gram coverage: the fraction of their byte 4-grams that occur in sample texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_HASH_BITS = 23
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BYTE_REPEAT_MULTIPLIER = np.uint32(0x01010101)
_CHUNK_BYTES = 2**18


def _byte_ngrams(text: bytes) -> np.ndarray:
    """Return each byte 4-gram of the ASCII-lowercased text as a uint32."""
    return np.ndarray(max(len(text) - 3, 0), "<u4", text.lower(), strides=1)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return ngrams * _HASH_MULTIPLIER >> 32 - _HASH_BITS


@dataclass(frozen=True)
class NgramProfile:
    """The samples' hashed n-grams and the expected coverage (``usual_share``) of similar text.

    Expected coverage is a leave-one-out estimate on the samples, so it is low when there are few.
    """

    slots: np.ndarray
    usual_share: float

    @classmethod
    def of(cls, samples: Sequence[bytes]) -> NgramProfile:
        """Build a profile from a bounded sample, excluding n-grams of a single repeated byte."""
        ngrams = np.concatenate(
            [np.unique(_byte_ngrams(sample)) for sample in [b"", *samples]]
        )
        non_uniform_ngrams = ngrams[ngrams % _BYTE_REPEAT_MULTIPLIER > 0]
        slots, counts = np.unique(_hash_ngrams(non_uniform_ngrams), return_counts=True)
        return cls(slots, counts[counts > 1].sum() / max(len(ngrams), 1))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of known n-grams in each non-null text, or 1 if it has no n-grams."""
        is_known = np.zeros(2**_HASH_BITS, bool)
        coverage = np.ones(len(texts))
        is_known[self.slots] = True
        for i, text in enumerate(texts):
            content = text.as_buffer().to_pybytes()
            if (num_ngrams := len(content) - 3) > 0:
                offsets = range(0, num_ngrams, _CHUNK_BYTES)
                chunks = (
                    _byte_ngrams(content[start : start + _CHUNK_BYTES + 3])
                    for start in offsets
                )
                coverage[i] = (
                    sum(
                        np.count_nonzero(is_known[_hash_ngrams(chunk)])
                        for chunk in chunks
                    )
                    / num_ngrams
                )
        return coverage
