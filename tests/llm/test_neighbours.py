"""Tests for approximate nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tests.helpers import create_df
from tests.llm.corpora import with_conflicting_columns
from tickvane.llm.kmeans_tree import fit_tree
from tickvane.llm.neighbours import IndexSettings, VectorIndex, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_INDEX_SETTINGS = IndexSettings(
    sample_rows=1000,
    branching=4,
    leaf_points=16,
    calibration_queries=100,
    block_rows=200,
)


def brute_force_knn(
    points: np.ndarray, query_ids: range, k: int
) -> dict[tuple[int, int], float]:
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    matches = {}
    for query_id in query_ids:
        scores = (normalized * normalized[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        matches |= {(query_id, vec_id): scores[vec_id] for vec_id in ranked_ids[:k]}
    return matches


def collect_matches(result) -> dict[tuple[int, int], float]:
    return {(row.query_id, row.vec_id): row.score for row in sorted(result.collect())}


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Generate loosely clustered vectors, a third of which are duplicates of a single vector."""
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + rng.normal(
        size=(3000, 16)
    )
    clustered[::3] = clustered[0]
    return clustered


@pytest.fixture(scope="module")
def indexed(spark, points):
    vectors = create_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    return vectors, VectorIndex.build(
        with_conflicting_columns(vectors), SMALL_INDEX_SETTINGS
    )


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf_once(points):
    tree = fit_tree(points, branching=4, leaf_points=16, seed=0)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for point, assigned_leaf in zip(
        points[:20], tree.leaves_of(points[:20]), strict=True
    ):
        visited = list(tree.best_bins(point))
        assert (visited[0], sorted(visited)) == (assigned_leaf, leaves)


def test_exhaustive_search_is_exact_and_breaks_ties_by_lowest_id(points, indexed):
    vectors, index = indexed
    assert index.leaf_rows.sum() == len(points)
    actual = collect_matches(
        index.search(vectors.where("vec_id % 10 = 0"), 5, len(index.leaf_rows))
    )
    expected = brute_force_knn(points, range(0, 3000, 10), 5)
    assert list(actual) == list(expected)
    assert actual == pytest.approx(expected, abs=1e-12)


def test_calibrated_recall_holds_on_held_out_queries_with_a_fraction_of_leaves(
    points, indexed
):
    vectors, index = indexed
    leaf_visits, recall = index.calibrate(vectors.where("vec_id % 3 = 1"), 5, 0.95)
    actual = collect_matches(
        index.search(vectors.where("vec_id % 9 = 2"), 5, leaf_visits)
    )
    expected = brute_force_knn(points, range(2, 3000, 9), 5)
    assert recall >= 0.95
    assert len(actual.keys() & expected.keys()) >= 0.93 * len(expected)
    assert leaf_visits < np.count_nonzero(index.leaf_rows) / 2


def test_returns_k_neighbours_when_leaf_has_fewer_than_k_rows(indexed):
    vectors, index = indexed
    assert (
        index.search(vectors.where("vec_id < 10"), 100, leaf_visits=1).count() == 1000
    )


def test_reloaded_index_returns_same_neighbours(spark, indexed, tmp_path):
    vectors, index = indexed
    index.save(str(tmp_path / "index"))
    loaded = VectorIndex.load(spark, str(tmp_path / "index"))
    queries = vectors.where("vec_id < 40")
    assert loaded.settings == SMALL_INDEX_SETTINGS
    assert collect_matches(loaded.search(queries, 5, leaf_visits=3)) == collect_matches(
        index.search(queries, 5, leaf_visits=3)
    )


def test_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid = [
        (10, [1e200, 0.0]),
        (10, [1e200, 0.0]),
        (11, [1e-200, 1e-200]),
        (12, [-2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = create_df(spark, [*enumerate(invalid), *valid], VECTORS_SCHEMA)
    actual = collect_matches(
        find_nearest_neighbours(vectors, vectors.where("vec_id <= 10"), 5)
    )
    assert actual == pytest.approx({(10, 11): math.sqrt(0.5), (10, 12): -1})


def test_empty_tables_return_no_rows(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    single_row_df = create_df(spark, [(0, [1.0])], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, single_row_df, 5).collect()
        == find_nearest_neighbours(single_row_df, empty_df, 5).collect()
        == []
    )
