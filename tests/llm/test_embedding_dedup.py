import math

import numpy as np
import pytest

from coursepulse.llm.embedding_dedup import (
    RangeJoinConfig,
    _find_candidate_cells,
    _find_similar_pairs,
    group_embeddings,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EMBEDDING_SCHEMA, sort_rows, compute_component_ids

INVALID_EMBEDDINGS = [
    None,
    [],
    [0, -0.0, 0],
    [1, None, 0],
    [1, math.nan, 0],
    [-math.inf, 1, 0],
]


def brute_force_dedup(rows, min_cosine):
    valid_vectors = {
        i: np.float32(vector).astype(float).tolist()
        for i, (_, vector) in enumerate(rows)
        if not any(vector is invalid for invalid in INVALID_EMBEDDINGS)
    }
    edges = [
        (src, dst)
        for src, a in valid_vectors.items()
        for dst, b in valid_vectors.items()
        if src != dst and len(a) == len(b)
        if sum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b))
        >= min_cosine
    ]
    ids = [vec_id for vec_id, _ in rows]
    degrees = np.bincount([src for src, _ in edges], minlength=len(rows)).tolist()
    return sort_rows(
        (vec_id, degree, component, vec_id is not None and vec_id == component)
        for vec_id, degree, component in zip(
            ids, degrees, compute_component_ids(ids, edges)
        )
    )


@pytest.mark.parametrize(
    "method",
    [
        RangeJoinConfig(),
        RangeJoinConfig(0.99, cell_rows=8),
        RangeJoinConfig(cell_rows=16, max_pivots=3),
        RangeJoinConfig(cell_numbers=60),
    ],
)
def test_embedding_groups_match_brute_force(spark, method):
    rng = np.random.default_rng(4)
    vectors = [
        *rng.normal(size=(200, 3)).tolist(),
        *rng.normal(size=(150, 7)).tolist(),
        *(1 + 0.1 * rng.normal(size=(120, 7))).tolist(),
        *[[3, -1, 2]] * 40,
        *([1, 0, 0, 0], [9, 3, 3, 1], [0, 1e-30, 0, 0], [0, 1e30, 0, 0]),
        *INVALID_EMBEDDINGS * 2,
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[0], (None, vectors[1]), (None, [1, 2]), (rows[2][0], [-1, -2])]
    actual_df = group_embeddings(make_df(spark, rows, EMBEDDING_SCHEMA), method)
    assert collect_sorted_rows(actual_df) == brute_force_dedup(rows, method.min_cosine)


def test_replicates_only_vectors_near_cell_boundary():
    angles = np.radians([2, 44, 46, 88, 178])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    pivots = np.array([[1.0, 0], [0, 1], [-1, 0]])
    assert _find_candidate_cells(unit_vectors, pivots, 0.1).to_pylist() == [
        [0],
        [0, 1],
        [1],
        [1],
        [2],
    ]


@pytest.mark.parametrize(
    ("left", "right"),
    [(slice(0, 5000), slice(0, 5000)), (slice(0, 700), slice(700, 5000))],
)
def test_multi_block_tile_yields_each_similar_pair_once(left, right):
    matrix = np.random.default_rng(5).normal(size=(5000, 6))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected, actual = np.zeros((2, 5000, 5000), np.int8)
    expected[left, right] = unit_vectors[left] @ unit_vectors[right].T >= 0.9
    for left_indices, right_indices, is_similar in _find_similar_pairs(
        matrix, left, right, 0.9
    ):
        actual[np.ix_(left_indices, right_indices)] += is_similar
    assert actual.any() and np.array_equal(actual, np.triu(expected, 1))
