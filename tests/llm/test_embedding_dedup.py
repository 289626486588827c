"""Tests for lattice hashing, and for embedding deduplication against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from routeloom.llm.embedding_dedup import find_near_duplicate_vectors
from routeloom.llm.lattice import LatticeHash, nearest_e8, shortest_vectors
from routeloom.llm.vectors import l2_normalize
from tests.llm.corpora import EDGE_CASE_VECTORS, reference_components, vectors
from tests.support import to_multiset


def vectors_with_cosine(rng, directions, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``directions``."""
    noise = rng.normal(size=directions.shape)
    orthogonal = l2_normalize(
        noise - directions * (noise * directions).sum(axis=1, keepdims=True)
    )
    return cosine * directions + np.sqrt(1 - cosine**2) * orthogonal


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    root_vectors = shortest_vectors()
    assert len(root_vectors) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ root_vectors.T <= 1).all()


@pytest.mark.parametrize("rivals", [10, 10**4, 10**8])
def test_collision_rate_is_high_for_similar_pairs_and_low_for_orthogonal_pairs(rivals):
    rng = np.random.default_rng(1)
    lattice = LatticeHash.tuned(0.93, 0.98, rivals)
    anchors = l2_normalize(rng.normal(size=(600, 64)))
    for cosine, min_rate, max_rate in ((0.93, 0.95, 1), (0.99, 1, 1), (0, 0, 0.1)):
        pairs = zip(
            lattice.cells(anchors),
            lattice.cells(vectors_with_cosine(rng, anchors, cosine)),
        )
        assert (
            min_rate <= np.mean([np.isin(*cells).any() for cells in pairs]) <= max_rate
        )


@pytest.mark.usefixtures("as_if_huge")
def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.normal(size=(150, 64)))
    cluster = vectors_with_cosine(
        rng, anchors[[0] * 120], rng.choice([[0.999], [0.999], [0.98]], 120)
    )
    angles = np.arange(12)[:, None] * 0.13
    chain = np.cos(angles) * anchors[1] + np.sin(angles) * vectors_with_cosine(
        rng, anchors[[1]], 0
    )
    near_misses = vectors_with_cosine(rng, anchors[2:60], 0.929)
    matrix = np.vstack(
        [anchors, cluster, 3 * chain, near_misses, cluster[[5] * 40]]
    ).astype(np.float32)
    ids = rng.permutation(len(matrix))
    labels = rng.random(len(matrix)) < 0.1

    directions = l2_normalize(matrix.astype(float))
    adjacency = (directions @ directions.T >= 0.93) & (labels[:, None] == labels)
    component_ids = np.array(
        [ids[group].min() for group in reference_components(adjacency)]
    )
    expected = zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    df = vectors(spark, zip(ids.tolist(), matrix.tolist(), labels.astype(int).tolist()))
    assert to_multiset(
        find_near_duplicate_vectors(df, 0.93, "label", chunk_rows=30)
    ) == Counter(expected)


def test_edge_case_rows_stay_unlinked_and_duplicates_are_linked(spark):
    invalid = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(EDGE_CASE_VECTORS * 2, 100)
    ]
    unmatched = [
        (50, [1.0, 2.0], None),
        (51, [1.0, 2.0], None),
        (52, [1.0, 2.0, 0.0], 1),
    ]
    duplicates = [
        (7, [1.0, 2.0], 1),
        (7, [1.0, 2.0], 1),
        (None, [2.0, 4.0], 1),
        (9, [1.0, 2.01], 1),
    ]
    actual = find_near_duplicate_vectors(
        vectors(spark, invalid + unmatched + duplicates), 0.93, "label"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in invalid + unmatched]
    expected += [(vec_id, 3, 7, vec_id == 7) for vec_id, *_ in duplicates]
    assert to_multiset(actual) == Counter(expected)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(vectors(spark, []), 0.93).isEmpty()
