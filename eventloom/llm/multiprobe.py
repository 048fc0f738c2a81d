"""Gaussian locality-sensitive hashing with query-directed probing.

See Datar, Immorlica, Indyk and Mirrokni (2004), and Lv, Josephson, Wang, Charikar and Li (2007).
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

WIDTH_GROWTH_FACTOR = 1.1
MAX_SLOT_INDEX = 2.0**62
PROBE_OFFSETS = np.array([0, -1, 1])


@dataclass(frozen=True)
class HashTables:
    """LSH tables that quantize random projections into fixed-width slots.

    A bucket combines one slot per projection. Its id is a randomly weighted sum of the slot
    indices, so probing an adjacent slot takes one addition and all tables can share one key space.
    """

    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    width: float = 1.0

    @classmethod
    def draw(cls, dimensions: int, tables: int, hashes: int, seed: int) -> Self:
        """Generate random tables with `hashes` projections each."""
        rng = np.random.default_rng(seed)
        shape = (tables, hashes)
        directions = rng.standard_normal((dimensions, *shape))
        return cls(directions, rng.random(shape), rng.integers(2**63, size=shape))

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket id per table and its fractional offset within each slot."""
        projections = (
            np.tensordot(vectors, self.directions, 1) / self.width + self.shifts
        )
        slots, slot_offsets = np.divmod(
            np.clip(projections, -MAX_SLOT_INDEX, MAX_SLOT_INDEX), 1
        )
        buckets = (slots.astype(np.int64) * self.weights).sum(axis=2)
        return buckets + np.arange(len(self.weights)), slot_offsets

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        return self._locate(vectors)[0]

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top `num_probes` buckets per vector and table, most likely match first.

        The probability that a bucket contains a neighbour decreases with the sum of squared
        distances to the slot boundaries crossed. The lowest sums are built one projection at a time.
        """
        base_buckets, slot_offsets = self._locate(vectors)
        buckets, costs = base_buckets[..., None], np.zeros((*base_buckets.shape, 1))
        for offset, weight in zip(np.moveaxis(slot_offsets, 2, 0), self.weights.T):
            step_costs = np.stack(
                [np.zeros_like(offset), offset**2, (1 - offset) ** 2], axis=2
            )
            deltas = weight[:, None] * PROBE_OFFSETS
            costs = (step_costs[..., None] + costs[:, :, None]).reshape(
                *base_buckets.shape, -1
            )
            buckets = (deltas[..., None] + buckets[:, :, None]).reshape(
                *base_buckets.shape, -1
            )
            top_indices = np.argsort(costs, axis=2, kind="stable")[..., :num_probes]
            costs, buckets = (
                np.take_along_axis(x, top_indices, 2) for x in (costs, buckets)
            )
        return buckets

    def fitted(
        self,
        queries: np.ndarray,
        neighbours: np.ndarray,
        num_probes: int,
        target_recall: float,
    ) -> Self:
        """Return tables with slots just wide enough to reach `target_recall` on the true pairs."""
        distances = np.linalg.norm(queries - neighbours, axis=1)
        if not distances.any():
            return self
        unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
        tables = replace(
            self, width=float(np.quantile(distances[distances > 0], target_recall / 2))
        )
        while True:
            probed_buckets = tables.probes(unique_queries, num_probes)[query_indices]
            hits = (probed_buckets == tables.buckets(neighbours)[..., None]).any(
                axis=(1, 2)
            )
            if hits.mean() >= target_recall:
                return tables
            tables = replace(tables, width=tables.width * WIDTH_GROWTH_FACTOR)
