"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from matchup_analytics.llm.binary_codes import hamming_distances, fit_binary_coder
from matchup_analytics.llm.similar_vectors import VectorIndex, cluster_similar_vectors
from matchup_analytics.operators.graph import merge_roots
from matchup_analytics.runtime import create_local_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, unit_vectors, angles):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return np.cos(angles) * unit_vectors + np.sin(angles) * orthogonal


@pytest.mark.parametrize("size, lean", [(3, 0), (16, 0), (64, 0), (64, 1.0), (300, 0)])
def test_codes_are_balanced_and_recall_held_out_pairs_at_threshold(size, lean):
    rng = np.random.default_rng(size)
    sample, held_out = unit(rng.normal(size=(2, 1500, size)) + lean)
    coder = fit_binary_coder(sample, key_bits=14, cosine=0.98, recall=0.999)
    keys = coder.keys(held_out)
    rotated_keys = coder.keys(rotate_vectors(rng, held_out, math.acos(0.98)))
    assert (
        (keys == rotated_keys).any(axis=1)
        & (hamming_distances(keys, rotated_keys) <= coder.radius)
    ).mean() >= 0.99
    assert all(
        abs((keys >> bit & 1).mean(axis=0) - 0.5).max() < 0.1 for bit in range(14)
    )


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    rng = np.random.default_rng(0)
    sample = unit(
        rng.normal(size=(20, 64))[rng.integers(20, size=2000)]
        + 0.3 * rng.normal(size=(2000, 64))
    )
    coder = fit_binary_coder(sample, key_bits=16, cosine=0.98, recall=0.99)
    learned_rotation = coder.projection[:, :64]
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(64), abs=1e-9)
    assert (
        np.abs((sample - coder.centre) @ learned_rotation).mean()
        > 1.1 * np.abs((sample - coder.centre) @ random_rotation).mean()
    )


def test_degrees_and_components_match_brute_force_with_skew_and_small_tiles(spark):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(400, 32)))
    dense_cluster = rotate_vectors(
        rng, base_vectors[[0] * 300], rng.uniform(0, 0.16, (300, 1))
    )
    neighbours = rotate_vectors(
        rng, base_vectors[1:200], rng.uniform(0.1, 0.3, (199, 1))
    )
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            neighbours,
            dense_cluster[:20],
            3 * base_vectors[5:9],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    ids = np.arange(len(vectors))
    cluster_ids = merge_roots(ids, *np.nonzero(adjacency))

    embeddings_df = embeddings(
        spark, zip(ids.tolist(), vectors.tolist(), labels.tolist())
    )
    clusters_df = cluster_similar_vectors(
        embeddings_df, VectorIndex(recall=1 - 1e-7, tile_side=16)
    )
    expected = (ids, adjacency.sum(axis=1) - 1, cluster_ids, ids == cluster_ids)
    assert_rows(clusters_df, zip(*(column.tolist() for column in expected)))


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    singleton_rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=100)
    ]
    singleton_rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0], 2),
        (4, [1.0, 2.0, 0.0], 1),
    ]
    clustered_rows = [
        (7, [1.0, 2.0], 1),
        (7, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (8, [1e-300, 2.1e-300], 1),
    ]
    high_dim_rows = [(20, [1.0] * 5000, 1), (21, [1.0] * 4999 + [2.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    expected += [(vec_id, 3, 7, vec_id == 7) for vec_id, *_ in clustered_rows]
    assert_rows(
        cluster_similar_vectors(
            embeddings(spark, singleton_rows + clustered_rows + high_dim_rows)
        ),
        expected,
    )


def test_empty_input(spark):
    assert cluster_similar_vectors(embeddings(spark, [])).collect() == []
