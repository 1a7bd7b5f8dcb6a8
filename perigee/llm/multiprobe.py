"""Multiprobe locality-sensitive hashing with p-stable projections (Lv et al., 2007).

Each table hashes a point to a grid cell defined by a few Gaussian projections. A near neighbour
outside the query's cell most likely lies across the cell boundaries closest to the query, so the
query also probes those adjacent cells, in descending order of success probability.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from perigee.llm.batches import concat_ranges


@dataclass(frozen=True)
class HashFamily:
    """Hash functions for several tables. The arrays are indexed by table, then projection."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(
        cls, dimensions: int, width: float, tables: int, projections: int
    ) -> "HashFamily":
        """Sample hash functions with cell width `width`, using a fixed seed for determinism."""
        rng = np.random.default_rng(0)
        shape = (tables, projections)
        return cls(
            directions=rng.standard_normal((*shape, dimensions)) / width,
            shifts=rng.random(shape),
            multipliers=rng.integers(-(2**63), 2**63, shape) | 1,
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table.

        A key is a random linear combination of the cell coordinates, modulo 2 ** 64.
        """
        tables = zip(self.directions, self.shifts, self.multipliers)
        keys = [
            _hash_to_bucket(points @ directions.T + shifts, multipliers)
            for directions, shifts, multipliers in tables
        ]
        return np.stack(keys, axis=1)

    def probes(self, query: np.ndarray, perturbations: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for a query, indexed by perturbation, then table."""
        projected = self.directions @ query + self.shifts
        boundary_distances = np.concatenate([projected % 1, 1 - projected % 1], axis=1)
        key_deltas = 2 * np.concatenate([-self.multipliers, self.multipliers], axis=1)
        sorted_deltas = np.take_along_axis(
            key_deltas, boundary_distances.argsort(axis=1), axis=1
        )
        return (
            _hash_to_bucket(projected, self.multipliers)
            + perturbations @ sorted_deltas.T
        )


class HashTables:
    """An LSH index over a set of points, with all tables stored as one sorted list of buckets."""

    def __init__(self, family: HashFamily, points: np.ndarray):
        buckets = family.buckets(points)
        sort_order = np.argsort(buckets, axis=None)
        self._members = sort_order // buckets.shape[1]
        self._size = len(points)
        self._buckets, self._starts, self._lengths = np.unique(
            buckets.ravel()[sort_order], return_index=True, return_counts=True
        )

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the distinct indices of the points in the probed buckets."""
        probe_keys = np.sort(probes, axis=None)
        positions = np.searchsorted(self._buckets, probe_keys).clip(
            max=len(self._buckets) - 1
        )
        positions = positions[self._buckets[positions] == probe_keys]
        is_candidate = np.zeros(self._size, bool)
        is_candidate[
            self._members[
                concat_ranges(self._starts[positions], self._lengths[positions])
            ]
        ] = True
        return np.flatnonzero(is_candidate)


def build_probe_sequence(projections: int, num_probes: int) -> np.ndarray:
    """Return the first `num_probes` perturbation sets, ordered by estimated success probability.

    Each row marks the cell boundaries to cross, where column `i` is the query's `i`-th nearest of
    the `2 * projections` boundaries. A set's success probability decreases with the sum of the
    expected squared distances to its boundaries. The first set is empty.
    """
    perturbation_sets = list(islice(_iter_perturbation_sets(projections), num_probes))
    perturbations = np.zeros((len(perturbation_sets), 2 * projections), np.int64)
    for row, boundaries in enumerate(perturbation_sets):
        perturbations[row, list(boundaries)] = 1
    return perturbations


def _iter_perturbation_sets(projections: int) -> Iterator[tuple[int, ...]]:
    rank = np.arange(1, projections + 1)
    last_index = 2 * projections - 1
    near_costs = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    costs = np.concatenate(
        [near_costs, (1 - rank / (projections + 1) + near_costs)[::-1]]
    ).tolist()
    yield ()
    heap = [(costs[0], (0,))]
    while heap:
        _, boundaries = heapq.heappop(heap)
        # Boundaries `i` and `last_index - i` are opposite sides of one projection, so a valid set
        # cannot contain both.
        is_valid = last_index - boundaries[-1] not in boundaries
        if is_valid:
            yield boundaries
        if boundaries[-1] < last_index:
            for prefix in (
                (boundaries[:-1], boundaries) if is_valid else (boundaries[:-1],)
            ):
                successor = (*prefix, boundaries[-1] + 1)
                heapq.heappush(
                    heap, (sum(costs[boundary] for boundary in successor), successor)
                )


def _hash_to_bucket(projected: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    # Map coordinates to odd numbers so the origin cell does not get the same key in every table.
    return ((2 * np.floor(projected).astype(np.int64) + 1) * multipliers).sum(axis=-1)
