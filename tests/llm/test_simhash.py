"""Tests SimHash fingerprints against a reference, and ball hashing against all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from loanlens.llm.components import connected_components
from loanlens.llm.queries import near_duplicates
from loanlens.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_edges,
)
from loanlens.operators.lookups import create_local_df
from loanlens.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components([value for _, value in fingerprints], 2)

    def get_component_id(value):
        return min(
            (i for i, v in fingerprints if v in components[value] and i is not None),
            default=None,
        )

    return Counter(
        (doc_id, value, get_component_id(value)) for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_connect_fingerprints_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, -1}
    while len(fingerprints) < 120:
        flipped = rng.choice(sorted(fingerprints))
        for bit in rng.sample(
            [0, 1, 2, 17, 31, 32, 33, 40, 50, 61, 62, 63], rng.randint(1, 4)
        ):
            flipped ^= 1 << bit
        fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    edges_df = find_near_duplicate_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), distance
    )
    components = reference_components(fingerprints, distance)
    expected = {
        value: min(component)
        for value, component in components.items()
        if len(component) > 1
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(10**6), 200)
    edges_df = create_local_df(spark, zip(nodes, nodes[1:]), "left long, right long")
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        nodes, min(nodes)
    )


def test_handles_star_graphs_centred_on_min_or_max_id(spark):
    star_edges = [(0, node) for node in range(1, 600)] + [
        (node, 5000) for node in range(1000, 1600)
    ]
    edges_df = create_local_df(
        spark, [*star_edges, (7000, 7000), (None, 7001)], "left long, right long"
    )
    expected = dict.fromkeys(range(600), 0) | dict.fromkeys(
        [*range(1000, 1600), 5000], 1000
    )
    assert dict(connected_components(edges_df).collect()) == expected


def test_handles_edge_cases_and_skewed_duplicates(spark):
    rows = [*EDGE_CASE_ROWS, *[(i, "the very same words") for i in range(1, 400)]]
    docs = make_documents_df(spark, rows)
    expected = brute_force_clusters(rows)
    actual = cluster_near_duplicates(docs).collect()
    assert (
        Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual)
        == expected
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    representatives = Counter(
        {(component_id, value) for _, value, component_id in expected}
    )
    assert (
        Counter((r.doc_id, reference_fingerprint(r.text)) for r in deduped_df.collect())
        == representatives
    )


def test_job_matches_brute_force(spark, tiny_dir):
    rows = [doc[:2] for doc in read_table(spark, tiny_dir, "documents").collect()]
    expected = {
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_clusters(rows)
    }
    assert set(near_duplicates(spark, tiny_dir).collect()) == expected
