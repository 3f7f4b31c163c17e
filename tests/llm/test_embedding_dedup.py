"""Test embedding near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from linkloom.llm.embedding_dedup import CollisionSearch, similar_vector_groups
from tests.comparing import assert_rows
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.made_up import make_df


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>, label int", rows)
    )


def make_vector_with_similarity(rng, vector, cosine):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(unit_vector))
    orthogonal -= unit_vector * (orthogonal @ unit_vector)
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def brute_force_dedup(rows):
    unit_vectors = np.array([vector / np.linalg.norm(vector) for _, vector, _ in rows])
    labels = np.array([label for *_, label in rows])
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = find_connected_components(range(len(rows)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("cell_size", [512, 12])
def test_neighbor_counts_and_groups_match_brute_force(strained, cell_size):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(90, 24)))
    vectors += [
        make_vector_with_similarity(rng, vectors[n], (0.9299, 0.9301, 0.98)[n % 3]) * 7
        for n in range(30)
    ]
    for _ in range(12):
        vectors.append(make_vector_with_similarity(rng, vectors[-2], 0.94))
    vectors += [
        make_vector_with_similarity(rng, vectors[40], rng.uniform(0.95, 1))
        for _ in range(90)
    ]
    vectors += [vectors[40]] * 70
    rows = [(vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors)]
    search = CollisionSearch(recall=0.99999, cell_size=cell_size)
    assert_rows(
        similar_vector_groups(embeddings(strained, rows), search),
        brute_force_dedup(rows),
    )


def test_collision_threshold_meets_target_recall_and_rejects_unrelated_pairs():
    rng = np.random.default_rng(2)
    search = CollisionSearch(recall=0.95)
    vectors = np.array(
        [
            make_vector_with_similarity(rng, vector, 1)
            for vector in rng.normal(size=(1500, 256))
        ]
    )
    neighbors = np.array(
        [make_vector_with_similarity(rng, vector, 0.93) for vector in vectors]
    )
    meets_threshold = (
        search.collisions(vectors, neighbors) >= search.required_collisions
    )
    shares_cell = (search.cells(vectors, 12) == search.cells(neighbors, 12)).any(axis=1)
    assert 0.94 < (meets_threshold.diagonal() & shares_cell).mean() < 1
    assert meets_threshold.mean() < 0.002


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (32, [1.0, 1.0, 0.0], 1),
    ]
    rows += [(40, [1.0, -1.0], 1)] * 2
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, None, 32)]
    expected += [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 1, 40, True),
        (40, 1, 40, True),
    ]
    assert_rows(similar_vector_groups(embeddings(spark, rows)), expected)


def test_empty_table(spark):
    assert_rows(similar_vector_groups(embeddings(spark, [])), [])
