"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Centred vectors are projected onto their principal axes, then rotated to minimise their distance to the vertices of a
hypercube. The sign bits form the code, and each bit is roughly balanced. Longer codes concatenate several rotations
fitted from different initialisations. Each code is split into keys for multi-index hashing (Norouzi, Punjani and
Fleet, 2012): two codes whose Hamming distance is less than the number of keys must match on at least one key.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace

import numpy as np

log = logging.getLogger(__name__)

_BITS_PER_ROTATION = 64
_MAX_AXES = 128
_ITERATIONS = 20
_MAX_TABLES = 128
_TRIAL_PAIRS = 4000
# Centring a tight cluster on its exact mean would make its vectors point in all directions.
_MAX_CENTRE_NORM = 0.75


@dataclass(frozen=True)
class BinaryCoder:
    """A fitted ITQ encoder, with its Hamming ``radius`` for similar vectors and its measured ``recall``."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int = 0
    recall: float = 0.0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code, split into one key per hash table."""
        n_tables = self.projection.shape[1] // self.key_bits
        bits = (unit_vectors - self.centre) @ self.projection[
            :, : n_tables * self.key_bits
        ] > 0
        return bits.reshape(len(unit_vectors), n_tables, self.key_bits) @ (
            1 << np.arange(self.key_bits, dtype=np.int32)
        )


def hamming_distances(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distances between two arrays of codes."""
    return np.bitwise_count(keys ^ other_keys).sum(axis=1)


def fit_binary_coder(
    sample: np.ndarray, key_bits: int, cosine: float, recall: float, seed: int = 0
) -> BinaryCoder:
    """Fit enough hash tables to reach the target ``recall`` for pairs at the ``cosine`` similarity threshold.

    Recall is measured by pairing sampled unit vectors with copies rotated by the threshold angle.
    The result never has fewer tables than random-hyperplane LSH would need.
    """
    rng = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centre = mean / max(1, np.linalg.norm(mean) / _MAX_CENTRE_NORM)
    centred = sample - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_AXES:]
    trial_pairs = _generate_trial_pairs(sample, cosine, rng)
    flip_prob = math.acos(cosine) / math.pi
    baseline_recalls = 1 - (1 - (1 - flip_prob) ** key_bits) ** np.arange(
        1, _MAX_TABLES + 1
    )

    coder = BinaryCoder(centre, np.empty((len(centre), 0)), key_bits)
    while True:
        coder = replace(
            coder,
            projection=np.hstack(
                [coder.projection, axes @ _fit_rotation(centred @ axes, rng)]
            ),
        )
        keys, rotated_keys = (
            coder.keys(vectors)[:, :_MAX_TABLES] for vectors in trial_pairs
        )
        recalls = np.logical_or.accumulate(keys == rotated_keys, axis=1).mean(axis=0)
        meets_target = np.minimum(recalls, baseline_recalls[: len(recalls)]) >= recall
        if meets_target.any() or len(recalls) == _MAX_TABLES:
            break
    n_tables = int(meets_target.argmax()) + 1 if meets_target.any() else _MAX_TABLES
    level = logging.INFO if meets_target.any() else logging.WARNING
    log.log(
        level,
        "%d tables of %d bits find %.4f of the pairs at the threshold",
        n_tables,
        key_bits,
        recalls[n_tables - 1],
    )

    distances = hamming_distances(keys[:, :n_tables], rotated_keys[:, :n_tables])
    expected = flip_prob * n_tables * key_bits
    radius = math.ceil(max(distances.max(), expected + 5 * math.sqrt(expected)))
    return BinaryCoder(
        centre,
        coder.projection[:, : n_tables * key_bits],
        key_bits,
        radius,
        float(recalls[n_tables - 1]),
    )


def _fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantisation with an orthogonal Procrustes update."""
    rotation = _nearest_orthogonal(
        rng.normal(size=(points.shape[1], max(points.shape[1], _BITS_PER_ROTATION)))
    )
    for _ in range(_ITERATIONS):
        rotation = _nearest_orthogonal(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
    return rotation


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def _generate_trial_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with rotated copies, in directions that mix sample variation and random noise."""
    anchors, sample_a, sample_b = sample[
        rng.integers(len(sample), size=(3, _TRIAL_PAIRS))
    ]
    tangents = (
        sample_a
        - sample_b
        + rng.normal(size=anchors.shape) / math.sqrt(anchors.shape[1])
    )
    tangents -= anchors * (tangents * anchors).sum(axis=1, keepdims=True)
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * tangents
