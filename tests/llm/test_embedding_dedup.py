"""Tests for embedding near-duplicate detection, checked against an all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.texts import add_conflicting_columns
from tests.support import create_df, find_connected_components, rows_of
from txmetrics.llm.embedding_dedup import LshParams, link_near_duplicates

SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_neighbour_counts_and_clusters_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    centres = l2_normalise(rng.standard_normal((3, 16)))
    angles = np.arange(12) * 0.25
    vectors = np.vstack(
        [
            centres[0] + 0.01 * rng.standard_normal((150, 16)),
            centres[0] + 0.08 * rng.standard_normal((30, 16)),
            centres[1] + 0.06 * rng.standard_normal((90, 16)),
            np.tile(centres[1], (20, 1)),
            centres[2] * np.array([[1e-20], [1], [1e20], [-1]]),
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14))
            ),
            rng.standard_normal((60, 16)),
        ]
    ).astype(np.float32)
    rng.shuffle(vectors)

    unit_vectors = l2_normalise(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    clusters = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency)
    )
    cluster_ids = {n: min(cluster) for cluster in clusters for n in cluster}
    df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = link_near_duplicates(df, recall=1 - 1e-7, block_rows=25)
    assert rows_of(result_df) == [
        (n, adjacency[n].sum(), cluster_ids[n], cluster_ids[n] == n)
        for n in sorted(cluster_ids)
    ]


def test_invalid_vectors_and_null_ids_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        *[[0.0, 0.0]] * 2,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1.0, 0.0])] * 2,
        (21, [1.0, 0.1]),
        (None, [1.0, 0.0]),
    ]
    df = add_conflicting_columns(create_df(spark, rows, SCHEMA), "id", "kept")
    assert rows_of(link_near_duplicates(df)) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_near_duplicates(create_df(spark, [], SCHEMA)).isEmpty()


@pytest.mark.parametrize("n_vectors", [10**3, 10**9])
def test_planned_lsh_has_high_recall_at_threshold_and_few_false_positives(n_vectors):
    anchors, negatives = l2_normalise(
        np.random.default_rng(1).standard_normal((2, 500, 64))
    )
    orthogonal = l2_normalise(
        negatives - anchors * (anchors * negatives).sum(axis=1, keepdims=True)
    )
    positives = 0.95 * anchors + math.sqrt(1 - 0.95**2) * orthogonal
    lsh_params = LshParams.planned(n_vectors, 0.95, recall=0.99)
    anchor_buckets = lsh_params.buckets(anchors)
    assert (anchor_buckets == lsh_params.buckets(positives)).any(axis=1).mean() >= 0.97
    assert (anchor_buckets == lsh_params.buckets(negatives)).mean() <= 1 / n_vectors
