"""Tests that the filter audit matches applying the filters sequentially in every order."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from loanlens.llm.filter_audit import (
    FilterSet,
    audit_filters,
    positional_popcount,
    compute_survival_bitmasks,
)
from loanlens.llm.queries import filter_interactions
from loanlens.llm.queries_sql import FILTER_INTERACTIONS
from loanlens.operators.lookups import create_local_df
from tests.helpers import assert_same_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    make_documents_df,
    generate_text,
)

LABELS = [
    (1, 1, 0),
    (1, 1, 1),
    (2, None, 1),
    (5, 1, None),
    (1010, 1, 0),
    (None, 1, 1),
    (99, 1, 1),
]


def make_labels_df(spark, rows=LABELS):
    return create_local_df(spark, rows, "doc_id long, quality int, toxic int")


def failed_filters(doc_id, text, rows):
    words = text.encode().split()
    earlier_texts = [
        (t or "") for n, t in rows if None not in (n, doc_id) and n < doc_id
    ]
    filter_results = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= char <= "Z" for char in text) > 10 * len(text),
        "D": any(char in text for char in "#$%&*|"),
        "E": text in earlier_texts,
    }
    return {name for name, failed in filter_results.items() if failed}


def brute_force_audit(subset, subset_rows, all_rows):
    quality_ids, toxic_ids = (
        {row[0] for row in LABELS if row[n] == 1} - {None} for n in (1, 2)
    )
    docs = [
        (doc_id, failed_filters(doc_id, text or "", all_rows))
        for doc_id, text in subset_rows
    ]
    audit_rows, shapley = [], Counter()
    for order in permutations("ABCDE"):
        remaining = docs
        for step, name in enumerate(order, start=1):
            removed_ids = [doc_id for doc_id, failures in remaining if name in failures]
            remaining = [doc for doc in remaining if name not in doc[1]]
            failure_sets = [failures for _, failures in docs if name in failures]
            counts = (
                len(remaining),
                len(removed_ids),
                len(failure_sets) - len(removed_ids),
                failure_sets.count({name}),
            )
            removed_by_label = [
                sum(doc_id in label_ids for doc_id in removed_ids)
                for label_ids in (quality_ids, toxic_ids)
            ]
            audit_rows.append(
                (subset, "".join(order), step, *counts, *removed_by_label)
            )
            shapley[name] += len(removed_ids)
    return [(*row, shapley[row[1][row[2] - 1]]) for row in audit_rows]


@given(st.lists(st.integers(0, 2**32 - 1), max_size=300))
def test_positional_popcount_counts_each_bit_position(bitmasks):
    expected = [sum(bitmask >> bit & 1 for bitmask in bitmasks) for bit in range(32)]
    assert list(positional_popcount(np.array(bitmasks, np.uint32))) == expected


def test_handles_edge_cases_threshold_boundaries_and_skewed_duplicates(spark):
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        unique_words,
        unique_words[:99],
        unique_words[:80] + ["w0"] * 20,
        unique_words[:79] + ["w0"] * 21,
    ]
    texts = [
        *map(" ".join, texts),
        "A😀😀😀😀😀😀😀😀😀",
        "Aéééééééé",
        "a | b",
        generate_text(7, 200).upper(),
    ]
    rows = [
        *enumerate(texts, start=1),
        *EDGE_CASE_ROWS,
        *[(n, texts[0]) for n in range(2000, 2400)],
    ]
    subset_col = expr("CASE doc_id & 3 WHEN 0 THEN '' WHEN 1 THEN 'one' END")
    subset_rows = [row for row in rows if row[0] is not None and row[0] & 3 == 1]
    other_rows = [row for row in rows if row not in subset_rows]
    expected = brute_force_audit("", other_rows, rows) + brute_force_audit(
        "one", subset_rows, rows
    )
    assert (
        sorted(
            audit_filters(
                make_documents_df(spark, rows), make_labels_df(spark), subset_col
            ).collect()
        )
        == expected
    )


def test_handles_custom_filters_missing_labels_and_empty_input(spark):
    filters = FilterSet(
        {"x": lambda text, _: text.contains("x"), "y": lambda text, _: text == "y"}
    )
    docs = make_documents_df(spark, [(1, "x"), (2, "y"), (3, None)])
    subset_col = lit("all")
    bitmask_rows = (
        compute_survival_bitmasks(docs, make_labels_df(spark, []), subset_col, filters)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.word for row in bitmask_rows] == [0b0101, 0b0011, 0b1111]
    audit_rows = sorted(
        audit_filters(docs, make_labels_df(spark, []), subset_col, filters).collect()
    )
    assert len(audit_rows) == 4 and audit_rows[1] == (
        "all",
        "xy",
        2,
        1,
        1,
        0,
        1,
        0,
        0,
        2,
    )
    assert (
        audit_filters(
            make_documents_df(spark, []), make_labels_df(spark), subset_col
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        FilterSet(filters.rules, copy_filter="x")


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(FILTER_INTERACTIONS, small_dir)
    assert_same_table(filter_interactions(spark, small_dir).toArrow(), expected)
