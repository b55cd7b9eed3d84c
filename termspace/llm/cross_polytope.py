"""Multiprobe cross-polytope hashing (Andoni et al., 2015).

A vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then hashed to the nearest
cross-polytope vertex: its largest coordinate and that coordinate's sign. A bucket key combines several such hashes.
"""

import math
from typing import NamedTuple

import numpy as np

from termspace.llm.buffers import splitmix64

POLYTOPE_DIMENSION = 64

_ROTATION_ROUNDS = 3
_BUCKETS_PER_VECTOR = 16
_TRIAL_PAIRS = 2000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    current = np.divide(columns, math.sqrt(len(columns)), order="C")
    scratch = np.empty_like(current)
    for level in range(len(columns).bit_length() - 1):
        halves = current.reshape(1 << level, 2, -1)
        results = scratch.reshape(1 << level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=results[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=results[:, 1])
        current, scratch = scratch, current
    return current


def _largest_axes(coordinates: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` entries by magnitude, in descending order."""
    magnitudes = np.abs(coordinates, order="C")
    axes = []
    for _ in range(min(k, coordinates.shape[1])):
        axes.append(magnitudes.argmax(axis=1))
        magnitudes[np.arange(len(magnitudes)), axes[-1]] = -1
    return np.stack(axes, axis=1)


class CrossPolytopeTables(NamedTuple):
    """LSH tables with ``n_hashes`` hashes per bucket key and ``n_probes`` buckets per vector in each table."""

    n_tables: int
    n_hashes: int
    n_probes: int
    seed: int

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        cosine: float,
        miss: float,
        n_probes: int,
        seed: int,
        extra_hashes: int = 0,
    ) -> "CrossPolytopeTables":
        """Size the tables so unrelated vectors rarely collide and pairs at ``cosine`` have false negative rate ``miss``.

        A pair's collision probability in one table depends only on its angle, so it is estimated from random pairs.
        Sizing for a lower cosine yields the same leading tables and only appends more.
        """
        n_hashes = max(
            2,
            math.ceil(
                math.log(_BUCKETS_PER_VECTOR * (n_vectors + 1), 2 * POLYTOPE_DIMENSION)
            ),
        )
        single_table = cls(1, n_hashes + extra_hashes, n_probes, seed)
        left, noise = np.random.default_rng(seed).normal(
            size=(2, _TRIAL_PAIRS, POLYTOPE_DIMENSION)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        n_missed = (
            (
                single_table.buckets(left)[:, :, None]
                != single_table.buckets(right)[:, None, :]
            )
            .all(axis=(1, 2))
            .sum()
        )
        return single_table._replace(
            n_tables=math.ceil(math.log(miss, (n_missed + 1) / (_TRIAL_PAIRS + 2)))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's ``n_probes`` bucket keys per table, concatenated in table order."""
        padded_dim = max(POLYTOPE_DIMENSION, 1 << (vectors.shape[1] - 1).bit_length())
        padded = np.zeros((padded_dim, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        return np.hstack(
            [self._probes(padded, table_idx) for table_idx in range(self.n_tables)]
        ).view(np.int64)

    def _probes(self, columns: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the lowest-cost bucket keys, where cost is the sum of squared gaps to the largest coordinates."""
        rng = np.random.default_rng([self.seed, table_idx])
        n_vectors = columns.shape[1]
        keys = np.full((n_vectors, 1), table_idx + 1, np.uint64)
        costs = np.zeros((n_vectors, 1))
        for _ in range(self.n_hashes):
            rotated = columns
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_ROUNDS, len(columns), 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            coordinates = rotated[:POLYTOPE_DIMENSION].T
            axes = _largest_axes(coordinates, self.n_probes)
            largest = np.take_along_axis(coordinates, axes, axis=1)
            vertices = (2 * axes + (largest < 0)).astype(np.uint64)
            squared_gaps = (np.abs(largest[:, :1]) - np.abs(largest)) ** 2
            keys = (splitmix64(keys)[:, :, None] + vertices[:, None, :]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + squared_gaps[:, None, :]).reshape(
                n_vectors, -1
            )
            best_probes = np.argsort(costs, kind="stable")[:, : self.n_probes]
            keys = np.take_along_axis(keys, best_probes, axis=1)
            costs = np.take_along_axis(costs, best_probes, axis=1)
        return keys
