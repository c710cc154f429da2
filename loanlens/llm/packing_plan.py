"""Bin packing of chunks into sequences, planned from a histogram of chunk lengths.

Sequences with the same layout are handled in bulk, so the size and cost of the plan depend on the
sequence capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product
from typing import NamedTuple

import numpy as np

MAX_EXACT_FILL_CHUNKS = 3  # maximum number of chunks combined to fill a gap exactly


class SlotRange(NamedTuple):
    """Slots for ``per_sequence`` equal-length chunks from ``offset``, in consecutive sequences."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


class SubsetSumIndex:
    """Tracks the remaining chunks and the sums reachable with up to three of their lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = Counter(
            {length: count for length, count in counts.items() if count}
        )
        singles = np.zeros(capacity + 1, np.int64)
        singles[list(self.counts)] = 1
        # _ways[k][total] is the number of ordered k-tuples of lengths that sum to total.
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(MAX_EXACT_FILL_CHUNKS):
            self._ways.append(np.convolve(self._ways[-1], singles)[: capacity + 1])

    def consume(self, length: int, num_chunks: int) -> None:
        """Remove chunks of the given length. An exhausted length is removed from all sums."""
        self.counts[length] -= num_chunks
        if not self.counts[length]:
            del self.counts[length]
            empty, singles, pairs, triples = self._ways

            def shift(ways: np.ndarray, multiple: int) -> np.ndarray:
                return np.concatenate([np.zeros(multiple * length, np.int64), ways])[
                    : len(ways)
                ]

            singles -= shift(empty, 1)
            pairs -= 2 * shift(singles, 1) + shift(empty, 2)
            triples -= 3 * shift(pairs, 1) + 3 * shift(singles, 2) + shift(empty, 3)

    def complete(
        self, length: int, gap: int, max_parts: int = MAX_EXACT_FILL_CHUNKS
    ) -> Counter | None:
        """Return counts by length for a chunk plus available chunks that fill ``gap`` exactly.

        Prefers the fewest chunks, then the most even split. Returns None if there is no exact fill.
        """
        for num_parts in range(max_parts + 1):
            for fill_lengths in self._choices(gap, num_parts, shortest=1):
                required = Counter([length, *fill_lengths])
                if all(self.counts[size] >= count for size, count in required.items()):
                    return required
        return None

    def _choices(
        self, total: int, num_parts: int, shortest: int
    ) -> Iterator[list[int]]:
        if not self._ways[num_parts][total]:
            return
        if not num_parts:
            yield []
            return
        candidates = np.arange(total // num_parts, shortest - 1, -1)
        is_feasible = (
            self._ways[1][candidates] * self._ways[num_parts - 1][total - candidates]
            > 0
        )
        for first in candidates[is_feasible].tolist():
            for rest in self._choices(total - first, num_parts - 1, first):
                yield [first, *rest]


class _PackingPlanner:
    def __init__(self, capacity: int):
        self.capacity = capacity
        self.slots: list[SlotRange] = []
        self.sequences = 0
        self._gaps: list[tuple[int, int, int]] = (
            []
        )  # sorted (gap, first sequence, sequence count)

    def _open(self, num_sequences: int) -> int:
        self.sequences += num_sequences
        return self.sequences - num_sequences

    def fill_exactly(
        self, counts: Counter, min_first_length: int, max_parts: int
    ) -> Counter:
        """Build full sequences, longest chunks first. Return the remaining chunk counts."""
        index = SubsetSumIndex(counts, self.capacity)
        unassigned = Counter()
        for length in range(self.capacity, min_first_length - 1, -1):
            while index.counts[length]:
                required = index.complete(length, self.capacity - length, max_parts)
                if required is None:
                    unassigned[length] = index.counts[length]
                    index.consume(length, unassigned[length])
                    break
                num_sequences = min(
                    index.counts[size] // count for size, count in required.items()
                )
                first_sequence = self._open(num_sequences)
                offset = 0
                for size, count in sorted(required.items(), reverse=True):
                    self.slots.append(
                        SlotRange(size, first_sequence, num_sequences, count, offset)
                    )
                    index.consume(size, num_sequences * count)
                    offset += size * count
        return unassigned + index.counts

    def fit_best(self, counts: Counter, min_first_length: int) -> Counter:
        """Assign chunks using best-fit decreasing. Return the remaining chunk counts."""
        counts = +counts
        for length in sorted(counts, reverse=True):
            while counts[length]:
                best_fit_index = bisect_left(self._gaps, (length,))
                if best_fit_index < len(self._gaps):
                    gap, first_sequence, num_sequences = self._gaps.pop(best_fit_index)
                elif length >= min_first_length:
                    gap = self.capacity
                    num_sequences = -(-counts[length] // (self.capacity // length))
                    first_sequence = self._open(num_sequences)
                else:
                    break
                per_sequence = min(gap // length, counts[length])
                num_used = min(num_sequences, counts[length] // per_sequence)
                self.slots.append(
                    SlotRange(
                        length,
                        first_sequence,
                        num_used,
                        per_sequence,
                        self.capacity - gap,
                    )
                )
                counts[length] -= num_used * per_sequence
                insort(
                    self._gaps, (gap - per_sequence * length, first_sequence, num_used)
                )
                if num_used < num_sequences:
                    insort(
                        self._gaps,
                        (gap, first_sequence + num_used, num_sequences - num_used),
                    )
        return counts


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan slots for all chunks from their counts by length: exact fills first, then best fit.

    Chunks longer than half the capacity go through both steps first. Each needs its own sequence
    anyway, so their gaps should be filled before shorter chunks open new sequences. When chunks are
    scarce, pairs and triples can consume short chunks that best fit needs later, so smaller
    combination limits are also tried, and the first plan with the fewest sequences is returned.
    """

    def build_plan(part_limits: tuple[int, int]) -> _PackingPlanner:
        planner = _PackingPlanner(capacity)
        remaining = Counter(counts)
        for min_first_length, max_parts in zip((capacity // 2 + 1, 1), part_limits):
            remaining = planner.fill_exactly(remaining, min_first_length, max_parts)
            remaining = planner.fit_best(remaining, min_first_length)
        return planner

    plans = map(build_plan, product(range(MAX_EXACT_FILL_CHUNKS, 0, -1), repeat=2))
    return min(plans, key=lambda plan: plan.sequences).slots
