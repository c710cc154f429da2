"""Audit filter interactions: what each filter removes in every ordering, and the quality impact.

Five filters have 32 subsets. Each document is encoded as a 32-bit mask (``word``) in which bit S is
set if it passes every filter in subset S. A positional popcount of the masks gives the survivor
count of each subset, and every metric for every ordering is derived from differences of those 32
counts. The texts are therefore scanned once, regardless of the number of orderings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_count,
    col,
    collect_list,
    count,
    expr,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from loanlens.functions.aggregates import alias_with_prefix, sum_or_zero
from loanlens.functions.literals import array_literal
from loanlens.llm.arrow_batches import Batches, map_batches
from loanlens.llm.corpus import salted_join_groups, coalesce_empty
from loanlens.llm.expressions import let
from loanlens.operators.lookups import skew_join
from loanlens.session import checkpoint_to_parquet

WORD_BITS = 32
_GROUP_KEYS = ["part", "is_good", "is_toxic"]

# Predicate on a text and its words; true if the document fails the filter.
Rule = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class FilterSet:
    """Up to five filters, each named by a letter: ``rules`` plus an optional duplicate filter.

    A document fails the ``copy_filter`` if any document with a smaller id has the same text.
    """

    rules: Mapping[str, Rule]
    copy_filter: str = ""

    def __post_init__(self):
        num_filters = len(self.rules) + bool(self.copy_filter)
        if not 1 < 2**num_filters <= WORD_BITS or not num_filters == len(
            self.names
        ) == len(set(self.names)):
            raise ValueError(
                "one to five filters are needed, each with a letter of its own"
            )

    @property
    def names(self) -> str:
        """The filter letters in order; filter n corresponds to bit n of a subset."""
        return "".join(self.rules) + self.copy_filter


def _count_uppercase(text: Column) -> Column:
    return octet_length(text) - octet_length(regexp_replace(text, "[A-Z]+", ""))


# A: too short, B: too repetitive, C: too much uppercase, D: markup characters, E: exact duplicate.
DEFAULT_FILTERS = FilterSet(
    {
        "A": lambda text, words: size(words) < 100,
        "B": lambda text, words: 100.0 * size(array_distinct(words))
        < 80.0 * size(words),
        "C": lambda text, words: 100.0 * _count_uppercase(text) > 10.0 * length(text),
        "D": lambda text, words: text.rlike("[#$%&*|]"),
    },
    copy_filter="E",
)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count the set bits at each of the 32 bit positions across ``words``.

    A carry-save adder reduces three words to a sum word and a carry word of twice the weight.
    This repeats until at most two words of each weight remain, and only those are unpacked.
    """
    counts, weight = np.zeros(WORD_BITS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while num_triples := len(words) // 3:
            a, b, c = words[: 3 * num_triples].reshape(3, num_triples)
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * num_triples :]])
        counts += weight * (words[:, None] >> np.arange(WORD_BITS) & 1).sum(axis=0)
        words = np.concatenate(carries)
        weight = 2 * weight
    return counts


def _evaluate_filters(docs: DataFrame, part: Column, filters: FilterSet) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and bitmask of failed filters (``fails``)."""
    text = col("text")
    rules = enumerate(filters.rules.values())

    def failure_mask(words: Column) -> Column:
        return sum(
            (when(rule(text, words), 1 << n).otherwise(0) for n, rule in rules), lit(0)
        )

    input_cols = alias_with_prefix(
        text=coalesce_empty("text"), part=coalesce_empty(part.cast("string"))
    )
    df = docs.select(col("doc_id").cast("long"), *input_cols)
    words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    df = df.withColumn("fails", let(words, failure_mask))
    if not filters.copy_filter:
        return checkpoint_to_parquet(df.drop("text"), "filter-verdicts")
    digest = unhex(sha2(text, 256))
    df = checkpoint_to_parquet(
        df.withColumn("digest", digest).drop("text"), "filter-verdicts"
    )
    digest_groups = df.groupBy("digest").agg(
        *alias_with_prefix(first_id=F.min("doc_id"), group_size=count("*"))
    )
    duplicate_bit = f"if(doc_id > first_id, {1 << len(filters.rules)}, 0)"
    df = salted_join_groups(
        df, checkpoint_to_parquet(digest_groups, "first-copies"), "digest"
    )
    return checkpoint_to_parquet(
        df.selectExpr("doc_id", "part", f"fails + {duplicate_bit} AS fails"),
        "with-copies",
    )


def compute_survival_bitmasks(
    docs: DataFrame,
    labels: DataFrame,
    part: Column,
    filters: FilterSet = DEFAULT_FILTERS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``part``, ``is_good``, ``is_toxic`` and bitmask (``word``)."""
    subsets = range(2 ** len(filters.names))
    truth_table = [
        sum(1 << subset for subset in subsets if not subset & fails)
        for fails in subsets
    ]
    bitmask_lookup = array_literal(
        np.array(truth_table, np.uint32).view(np.int32).tolist(), "int"
    )
    label_aggs = alias_with_prefix(
        is_good=expr("bool_or(quality = 1)"), is_toxic=expr("bool_or(toxic = 1)")
    )
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        *label_aggs
    )
    labeled_df = skew_join(
        _evaluate_filters(docs, part, filters), doc_labels, "doc_id", "left"
    )
    return labeled_df.fillna(False).select(
        "doc_id", *_GROUP_KEYS, bitmask_lookup[col("fails")].alias("word")
    )


def _count_survivors(batches: Batches) -> Batches:
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(_GROUP_KEYS, use_threads=False)
            .aggregate([("word", "list")])
        )
        bitmasks = (
            group.values.to_numpy().view(np.uint32) for group in groups["word_list"]
        )
        counts = pa.array(map(positional_popcount, bitmasks), pa.list_(pa.int64()))
        yield from groups.select(_GROUP_KEYS).append_column(
            "counts", counts
        ).to_batches()


def count_survivors_by_subset(words: DataFrame) -> DataFrame:
    """Count total, ``good`` and ``toxic`` ``survivors`` for each ``part`` and ``subset``."""
    schema = "part string, is_good boolean, is_toxic boolean, counts array<long>"
    counts = map_batches(words.select(*_GROUP_KEYS, "word"), _count_survivors, schema)
    label_aggs = {
        label: sum_or_zero(expr(f"if(is_{label}, n, 0)")) for label in ("good", "toxic")
    }
    by_subset = counts.select(*_GROUP_KEYS, posexplode("counts").alias("subset", "n"))
    return by_subset.groupBy("part", "subset").agg(
        *alias_with_prefix(survivors=F.sum("n"), **label_aggs)
    )


def _permutation_steps(names: str) -> Column:
    """List the steps of all orderings, with bitmasks of the ``own`` filter and those ``before`` it."""
    steps = [
        {
            "filter_order": "".join(names[n] for n in order),
            "step": step + 1,
            "own": 1 << order[step],
            "before": sum(1 << n for n in order[:step]),
        }
        for order in permutations(range(len(names)))
        for step in range(len(names))
    ]
    return array_literal(
        steps, "struct<filter_order: string, step: int, own: int, before: int>"
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    part: Column,
    filters: FilterSet = DEFAULT_FILTERS,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, with these document counts:

    - ``kept`` after the step and ``removed`` by it, including ``good_lost`` and ``toxic_lost``;
    - ``redundant``: documents that fail the step's filter but were removed earlier;
    - ``unique_fails``: documents that fail only the step's filter;
    - ``shapley``: documents removed by the step's filter, summed over all orderings.

    A null text or part is treated as empty. Duplicate rows are all counted. The duplicate filter
    compares ids strictly, so rows with null or equal ids are not duplicates of each other. A
    document is good or toxic if any of its rows in ``labels`` has ``quality`` or ``toxic`` equal
    to 1. Empty input produces no rows.
    """
    num_filters = len(filters.names)
    all_filters = lit(2**num_filters - 1)
    current_filter = col("own")
    prior_filters = col("before")
    # Number of orderings in which a filter directly follows a given subset, indexed by subset size.
    shapley_weights = array_literal(
        [factorial(n) * factorial(num_filters - 1 - n) for n in range(num_filters)],
        "long",
    )

    def count_removed(
        applied_filters: Column, count_field: str = "survivors"
    ) -> Column:
        return (
            col("subsets")[applied_filters][count_field]
            - col("subsets")[applied_filters.bitwiseOR(current_filter)][count_field]
        )

    def add_contribution(acc: Column, subset: Column) -> Column:
        return acc + count_removed(subset) * shapley_weights[bit_count(subset)]

    metrics = alias_with_prefix(
        kept=col("subsets")[prior_filters + current_filter]["survivors"],
        removed=count_removed(prior_filters),
        redundant=count_removed(lit(0)) - count_removed(prior_filters),
        unique_fails=count_removed(all_filters - current_filter),
        good_lost=count_removed(prior_filters, "good"),
        toxic_lost=count_removed(prior_filters, "toxic"),
        shapley=aggregate(
            sequence(lit(0), all_filters - 1), expr("0L"), add_contribution
        ),
    )
    subsets = sort_array(collect_list(struct("subset", "survivors", "good", "toxic")))
    by_part = count_survivors_by_subset(
        compute_survival_bitmasks(docs, labels, part, filters)
    ).groupBy("part")
    steps = by_part.agg(subsets.alias("subsets")).select(
        "*", inline(_permutation_steps(filters.names))
    )
    return steps.select("part", "filter_order", "step", *metrics)
