"""Multi-probe LSH: hash tables on Gaussian random projections, and probe sequences for queries.

See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004, and Lv
et al., "Multi-Probe LSH", 2007.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace
from functools import cache

import numpy as np


@dataclass(frozen=True)
class MultiProbeLSH:
    """LSH with ``tables`` hash tables, each keyed by ``hashes`` projections quantized into slots of ``width``.

    A query probes ``probes`` buckets in total. If ``width`` is unset, it is fitted to the data. The number of
    tables is kept low because each one stores a copy of every vector.
    """

    tables: int = 6
    hashes: int = 12
    probes: int = 768
    width: float | None = None
    seed: int = 0

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key per table. Keys do not collide across tables or vector dimensions."""
        positions, key_weights = self._positions(vectors)
        return _keys(positions, key_weights, vectors.shape[1])

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query, most likely first.

        Buckets are scored by the sum of squared distances from the query to the slot boundaries crossed to
        reach them. The lower the score, the more likely the bucket is to contain a neighbour.
        """
        positions, key_weights = self._positions(queries)
        slot_offsets = positions - np.floor(positions)
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        boundary_order = distances.argsort(axis=2)
        key_deltas = np.take_along_axis(
            np.concatenate([-key_weights, key_weights], axis=1)[None],
            boundary_order,
            axis=2,
        )
        perturbations = _build_perturbation_sets(
            self.hashes, -(-2 * self.probes // self.tables)
        )
        base_keys = _keys(positions, key_weights, queries.shape[1])
        keys = (base_keys[:, :, None] + key_deltas @ perturbations).reshape(
            len(queries), -1
        )
        scores = (np.sort(distances, axis=2) ** 2 @ perturbations).reshape(
            len(queries), -1
        )
        return np.take_along_axis(
            keys, scores.argsort(axis=1)[:, : self.probes], axis=1
        )

    def fitted(
        self, queries: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> MultiProbeLSH:
        """Return a copy with the smallest width that reaches ``recall`` on row-aligned query/neighbour pairs."""
        distances = np.linalg.norm(queries - neighbours, axis=1)
        if not distances.any():
            return replace(self, width=1.0)
        unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
        lsh = replace(self, width=float(np.median(distances[distances > 0])))
        while True:
            collisions = (
                lsh.bucket_keys(neighbours)[:, :, None]
                == lsh.probe_keys(unique_queries)[inverse, None]
            )
            if collisions.any(axis=(1, 2)).mean() >= recall:
                return lsh
            lsh = lsh.widened(1.08)

    def widened(self, factor: float) -> MultiProbeLSH:
        """Return a copy with the width scaled by ``factor``. Infinity gives one table with a single bucket."""
        if math.isinf(factor):
            return replace(self, tables=1, hashes=1, probes=1, width=math.inf)
        return replace(self, width=self.width * factor)

    def _positions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projected positions in slot units, and each projection's weight in the bucket key."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.hashes)
        key_weights = rng.integers(1 << 63, size=shape) | 1
        offsets = rng.random(shape)
        projected = vectors @ rng.standard_normal(
            (vectors.shape[1], self.tables * self.hashes)
        )
        return (
            np.clip(
                projected.reshape(-1, *shape) / self.width + offsets,
                -(2.0**52),
                2.0**52,
            ),
            key_weights,
        )


def _keys(positions: np.ndarray, key_weights: np.ndarray, dim: int) -> np.ndarray:
    return (
        (np.floor(positions).astype(np.int64) * key_weights).sum(axis=2)
        + np.arange(len(key_weights))
        + (dim << 32)
    )


@cache
def _build_perturbation_sets(hashes: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbation sets with the lowest expected score, as columns of a 0/1 matrix.

    Rows are slot boundaries, nearest first. The i-th nearest and i-th farthest boundaries belong to the same
    slot, so no set contains both.
    """
    num_boundaries = 2 * hashes
    sets, heap = [()], [(1, (0,))]
    while heap and len(sets) < count:
        _, perturbation = heapq.heappop(heap)
        if not any(
            num_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            sets.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < num_boundaries:
            for successor in (
                (*perturbation[:-1], next_boundary),
                (*perturbation, next_boundary),
            ):
                heapq.heappush(
                    heap,
                    (sum((boundary + 1) ** 2 for boundary in successor), successor),
                )
    return np.array(
        [
            [boundary in perturbation for perturbation in sets]
            for boundary in range(num_boundaries)
        ],
        np.int64,
    )
