"""Test SimHash fingerprints, the pivot search and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df
from tests.llm.corpora import (
    documents,
    prose,
    records,
    with_conflicting_columns,
    random_words,
)
from tickvane.llm.components import find_connected_components
from tickvane.llm.pivot_tables import find_similarity_edges, find_close_pairs
from tickvane.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)


def reference_fingerprint(text: str) -> int:
    tokens = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [
            " ".join(tokens[start : start + 4])
            for start in range(max(len(tokens) - 3, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def is_within_hamming_distance(left: int, right: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= 4


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def generate_clustered_fingerprints() -> list[int]:
    """Return signed fingerprints clustered around a few centres, many near the Hamming distance threshold."""
    rng = random.Random(0)
    centres = [0] * 10 + [rng.getrandbits(64) for _ in range(20)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(600)
    )
    return sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})


@settings(deadline=None, database=None)
@given(st.text("aBÉ \t\n\x0b\x1c\xa0", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    assert fingerprint(
        b"a " * 40_000 + b"b " * 70_000, 4
    ) % 2**64 == reference_fingerprint("b b b b")


def test_pivot_search_finds_all_close_pairs():
    fingerprints = generate_clustered_fingerprints()
    pivots = np.random.default_rng(0).integers(2**64, size=33, dtype=np.uint64)
    batches = find_close_pairs(
        np.array(fingerprints).view(np.uint64),
        np.zeros(len(fingerprints), int),
        pivots,
        4,
    )
    actual = [
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left, right, strict=True)
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]


def test_splitting_oversized_cells_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints()
    edges_df = find_similarity_edges(
        create_df(spark, [(value,) for value in fingerprints], "fingerprint bigint"),
        4,
        9,
        cell_rows=60,
    )
    expected = reference_connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*pair)
        ],
    )
    assert reference_connected_components(fingerprints, edges_df.collect()) == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (500, 999),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected = {
        node: root
        for node, root in reference_connected_components(range(1300), edges).items()
        if node != root
    }
    assert sorted(
        find_connected_components(
            create_df(spark, edges, "one bigint, other bigint")
        ).collect()
    ) == sorted(expected.items())


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "salted"])
def test_near_duplicate_groups_are_transitive(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    texts = [
        None,
        "",
        " \n",
        *(prose(50, seed) for seed in range(20)),
        *["Same text"] * 15,
    ]
    edited_words = random_words(600, 1)
    for step in range(60):
        edited_words[step * 10] = "edit"
        texts.append(" ".join(edited_words))
    fingerprints = [reference_fingerprint(text or "") for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert any(
        not is_within_hamming_distance(fingerprints[doc_id], fingerprints[root_id])
        for doc_id, root_id in expected.items()
    )
    actual = find_near_duplicate_groups(
        with_conflicting_columns(
            documents(spark, list(enumerate(texts))), "fingerprint"
        )
    ).collect()
    assert sorted(
        (doc_id, value % 2**64, root_id) for doc_id, value, root_id in actual
    ) == [
        (doc_id, fingerprints[doc_id], root_id) for doc_id, root_id in expected.items()
    ]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = prose(100_000, 1)
    expected_rows = [
        (1, "a b"),
        (1, "c d"),
        (2, long_text),
        (4, None),
        (None, "e f"),
        (None, "g h"),
        (6, "own"),
    ]
    duplicate_rows = [
        (1, "a b"),
        (3, long_text + " end"),
        (5, ""),
        (None, "A  B"),
        (None, "e f"),
        (6, "c d"),
    ]
    docs = with_conflicting_columns(
        documents(spark, duplicate_rows + expected_rows), "fingerprint", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(
        ((row["doc_id"], row["text"]) for row in records(deduplicated_df)), key=str
    ) == sorted(expected_rows, key=str)


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
