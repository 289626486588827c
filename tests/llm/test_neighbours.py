"""Tests for collision-counting nearest neighbour search against a brute-force scan."""

import numpy as np
import pytest

from routeloom.llm.neighbours import (
    CollisionSearchConfig,
    _threshold_bitsets,
    find_nearest_neighbours,
)
from tests.llm.corpora import EDGE_CASE_VECTORS, vectors
from tests.support import collect_rows


@pytest.mark.parametrize("shape", ["uniform", "uneven lengths", "clustered"])
def test_scores_are_exact_and_recall_meets_threshold(spark, shape):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 48))
    if shape == "uneven lengths":
        matrix *= rng.lognormal(size=(3000, 1))
    if shape == "clustered":
        matrix = matrix[rng.integers(30, size=3000)] + 0.1 * matrix
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    config = CollisionSearchConfig(shard_rows=1600, block_rows=100)
    neighbours = find_nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 20, config
    )

    neighbours = collect_rows(neighbours, "query_id", "rank")
    ids, scores = (
        np.reshape([row[c] for row in neighbours], (150, 20))
        for c in ("vec_id", "score")
    )
    dot_products = matrix[::20] @ matrix.T
    dot_products[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    assert np.allclose(
        scores, np.take_along_axis(dot_products, ids, axis=1), rtol=1e-12
    )
    assert (np.diff(scores) <= 0).all()
    expected_ids = np.argsort(-dot_products)[:, :20]
    assert (
        np.mean([np.isin(*id_lists).mean() for id_lists in zip(expected_ids, ids)])
        >= 0.95
    )


@pytest.mark.parametrize("windows", [1, 2, 7, 49, 64])
def test_bitset_thresholding_matches_naive_collision_counts(windows):
    collisions = np.random.default_rng(windows).random((windows, 3, 256)) < np.linspace(
        0, 1, 256
    )
    bitsets = np.packbits(collisions, axis=2).view(np.uint64)
    for threshold in range(windows + 1):
        meets_threshold = np.unpackbits(
            _threshold_bitsets(bitsets, threshold).view(np.uint8), axis=1
        )
        assert (meets_threshold == (collisions.sum(axis=0) >= threshold)).all()


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors_df = vectors(
        spark, [(vec_id, [0.1, 0.7, 0.3] * 7) for vec_id in range(300)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id = 2"),
        vectors_df,
        4,
        CollisionSearchConfig(shard_rows=70),
    )
    assert [row["vec_id"] for row in collect_rows(neighbours_df, "rank")] == [
        0,
        1,
        3,
        4,
    ]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.5, 1.0]),
        (3, [2.0, 0.0]),
    ]
    invalid_rows = [
        *enumerate(EDGE_CASE_VECTORS, 10),
        (None, [9.0, 9.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    vectors_df = vectors(spark, valid_rows + invalid_rows)
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id NOT IN (2, 3)"), vectors_df, 5
    )
    assert sorted(neighbours_df.collect()) == [(1, 1, 3, 2.0), (1, 2, 2, -1.0)]
    assert find_nearest_neighbours(vectors_df, vectors(spark, []), 5).isEmpty()
