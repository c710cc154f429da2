"""Tests that packing keeps all tokens, respects capacity and uses no more sequences than best fit."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from loanlens.llm.packing_plan import SubsetSumIndex, plan_sequences
from loanlens.llm.queries import TOKENIZER_FILE, packed_pieces
from loanlens.llm.tokenization import get_tokenizer_path
from loanlens.operators.lookups import create_local_df
from loanlens.sources.tables import read_table
from tests.llm.samples import make_documents_df, reference_token_ids, load_sample_rows


def validate_and_get_fills(placements, capacity):
    """Validate (sequence, offset, length) placements and return each sequence's token count."""
    fills = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fills[sequence]
        fills[sequence] += length
    assert sorted(fills) == list(range(len(fills))) and all(
        n <= capacity for n in fills.values()
    )
    return list(fills.values())


def planned_fills(counts, capacity):
    placements = [
        (
            slots.first_sequence + sequence,
            slots.offset + slot_index * slots.length,
            slots.length,
        )
        for slots in plan_sequences(counts, capacity)
        for sequence in range(slots.sequences)
        for slot_index in range(slots.per_sequence)
    ]
    assert Counter(length for *_, length in placements) == Counter(counts)
    return validate_and_get_fills(placements, capacity)


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, end in enumerate(ends):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_places_each_chunk_exactly_once(counts):
    assert sum(fill <= 15 for fill in planned_fills(counts, 30)) <= 1


def test_exact_fit_packing_uses_fewer_sequences_than_best_fit():
    lengths = [51, 27, 26, 23, 23] * 6 + [27, 23] * 3 + [40, 30, 30] * 4
    assert len(planned_fills(Counter(lengths), 100)) < best_fit_decreasing(lengths, 100)


def test_subset_sum_respects_available_chunk_counts():
    assert SubsetSumIndex({4: 1, 2: 3}, 10).complete(4, 6) == {4: 1, 2: 3}
    assert SubsetSumIndex({4: 1, 2: 2}, 10).complete(4, 6) is None


def test_plan_stays_small_for_trillions_of_chunks():
    assert len(plan_sequences({n: 10**12 // n for n in range(1, 1025)}, 1024)) < 10_000


@pytest.mark.parametrize("capacity", [64, 1024])
def test_packed_sequences_preserve_document_tokens(spark, tiny_dir, capacity):
    rows = load_sample_rows(tiny_dir)
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows), get_tokenizer_path(TOKENIZER_FILE), 2, capacity
    )
    packed_df = pack_chunks(chunks_df, capacity)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        expected_chunks(rows, capacity)
    )
    validate_and_get_fills(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], capacity
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_rows
    )


def test_handles_invalid_lengths_column_name_collisions_and_empty_input(spark):
    rows = [(1, 0, length, "mine", -1) for length in (None, 0, 11, 10)]
    chunks_df = create_local_df(
        spark, rows, "doc_id long, piece int, length int, row string, offset int"
    )
    packed_rows = (
        pack_chunks(chunks_df, 10)
        .orderBy("length")
        .select("row", "sequence_id", "offset")
        .collect()
    )
    assert packed_rows == [("mine", None, None)] * 2 + [
        ("mine", 0, 0),
        ("mine", None, None),
    ]
    assert (
        pack_chunks(
            tokenize_and_chunk(
                make_documents_df(spark, []), get_tokenizer_path(TOKENIZER_FILE), 2
            )
        ).count()
        == 0
    )


def test_job_uses_no_more_sequences_than_best_fit(spark, small_dir):
    packed_rows = packed_pieces(spark, small_dir).collect()
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = {
        (*chunk, zlib.crc32(ids)) for *chunk, ids in expected_chunks(docs, 1024)
    }
    assert {row[:5] for row in packed_rows} == expected
    fills = validate_and_get_fills(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 1024
    )
    assert len(fills) <= best_fit_decreasing([row.length for row in packed_rows], 1024)
