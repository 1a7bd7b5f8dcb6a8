"""A vantage-point tree over 64-bit fingerprints under the Hamming distance.

The tree is complete and array-backed: node `i` has the children `2i` (points within its radius of
its vantage point) and `2i + 1` (the rest), and the root is node 1. Traversal is vectorised over
arrays of points, one level at a time.

Random fingerprints are roughly equidistant from any vantage point, so a search within 3 bits
visits both branches at more than half of the nodes. However, two points within `d` bits are within
`d // 2` under one of the `HALF_MASKS`. A tree built on one half handles the pairs that are closer
on that half, and prunes with the tighter bound. Two such trees find every pair exactly once, and
together do far less work than one tree built with `FULL_MASK`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from perigee.llm.batches import lengths_to_offsets

FULL_MASK = 0xFFFFFFFF_FFFFFFFF
HALF_MASKS = (0x00000000_FFFFFFFF, 0xFFFFFFFF_00000000)

_VANTAGE_TRIALS = 4
# A split is imbalanced if its sides differ by more than this fraction of the node's points.
_IMBALANCE_THRESHOLD = 0.3
_LEAF_POINTS = 128
_COMPARISONS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class VantageTree:
    """A VP-tree storing the vantage point, radius and distance bit mask of each internal node."""

    vantage: np.ndarray
    radius: np.ndarray
    measured: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, depth: int, bits: int = FULL_MASK
    ) -> "VantageTree":
        """Partition `points` into `2 ** depth` leaves using `bits`: `FULL_MASK` or a half mask.

        Each node samples a few vantage points and keeps the most balanced split. If that is still
        imbalanced, as when many points share the masked half, it also tries `FULL_MASK`.
        """
        num_slots = 2**depth
        node_masks = np.full(num_slots, bits, np.uint64)
        tree = cls(
            np.zeros(num_slots, np.uint64), np.zeros(num_slots, np.int16), node_masks
        )
        rng = np.random.default_rng(0)
        nodes = np.ones(len(points), np.int64)
        for _ in range(depth):
            node_ids, inverse, sizes = np.unique(
                nodes, return_inverse=True, return_counts=True
            )
            members = np.argsort(inverse, kind="stable")
            starts = lengths_to_offsets(sizes)[:-1]
            min_imbalance = np.full(len(node_ids), np.inf)
            for mask in np.repeat(
                np.unique(np.array([bits, FULL_MASK], np.uint64)), _VANTAGE_TRIALS
            ):
                active = (mask == bits) | (min_imbalance > _IMBALANCE_THRESHOLD * sizes)
                if not active.any():
                    break
                vantage = points[members[starts + rng.integers(sizes)]]
                bins = inverse * 65 + np.bitwise_count(
                    (points ^ vantage[inverse]) & mask
                )
                num_within = (
                    np.bincount(bins, minlength=65 * len(node_ids))
                    .reshape(-1, 65)
                    .cumsum(1)
                )
                imbalance = np.abs(2 * num_within - sizes[:, None])
                improved = active & (imbalance.min(1) < min_imbalance)
                min_imbalance[improved] = imbalance.min(1)[improved]
                tree.vantage[node_ids[improved]] = vantage[improved]
                tree.radius[node_ids[improved]] = imbalance.argmin(1)[improved]
                tree.measured[node_ids[improved]] = mask
            nodes = 2 * nodes + (tree._beyond_radius(points, nodes) > 0)
        return tree

    @property
    def leaves(self) -> int:
        return len(self.vantage)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            nodes = 2 * nodes + (self._beyond_radius(points, nodes) > 0)
        return nodes - self.leaves

    def reach(self, points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and leaf indexes for leaves that may hold a match within `distance`.

        By the triangle inequality, two matching points' distances to any vantage point differ by
        at most `distance`, and by at most half of that on their closer half. Branches outside
        this bound are pruned.
        """
        bounds = np.where(self.measured == FULL_MASK, distance, distance // 2).astype(
            np.int16
        )
        indexes = np.arange(len(points), dtype=np.int32)
        nodes = np.ones(len(points), np.int32)
        for _ in range(self.leaves.bit_length() - 1):
            excess = self._beyond_radius(points[indexes], nodes)
            bound = bounds[nodes]
            visit_inner = excess <= bound
            visit_outer = excess > -bound
            indexes = np.concatenate([indexes[visit_inner], indexes[visit_outer]])
            nodes = np.concatenate([2 * nodes[visit_inner], 2 * nodes[visit_outer] + 1])
        return indexes, nodes - self.leaves

    def _beyond_radius(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        diff_bits = (points ^ self.vantage[nodes]) & self.measured[nodes]
        return np.bitwise_count(diff_bits) - self.radius[nodes]


class HammingIndex:
    """An index of fingerprints sorted by VP-tree leaf, for exact range queries.

    If `bits` is one of `HALF_MASKS`, only the pairs that are closer on that half are returned.
    """

    def __init__(self, points: np.ndarray, bits: int = FULL_MASK):
        self._bits = bits
        self._tree = VantageTree.fit(
            points, min_tree_depth(len(points), _LEAF_POINTS), bits
        )
        leaf_ids = self._tree.home(points)
        self.points = points[np.argsort(leaf_ids, kind="stable")]
        self._offsets = lengths_to_offsets(
            np.bincount(leaf_ids, minlength=self._tree.leaves)
        )

    def within(
        self, queries: np.ndarray, distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and point indexes of the pairs within `distance`, in bounded batches."""
        query_ids, leaf_ids = self._tree.reach(queries, distance)
        leaf_ids = leaf_ids.astype(np.min_scalar_type(self._tree.leaves))
        query_ids = query_ids[np.argsort(leaf_ids, kind="stable")]
        query_offsets = lengths_to_offsets(
            np.bincount(leaf_ids, minlength=self._tree.leaves)
        )
        for (q_start, q_end), (start, end) in zip(
            pairwise(query_offsets), pairwise(self._offsets)
        ):
            batch_size = max(1, _COMPARISONS_PER_STEP // max(1, end - start))
            for batch_start in range(q_start, q_end, batch_size):
                batch = query_ids[batch_start : min(batch_start + batch_size, q_end)]
                hits = (
                    np.bitwise_count(queries[batch, None] ^ self.points[start:end])
                    <= distance
                )
                if hits.any():
                    rows, columns = np.divmod(np.flatnonzero(hits), end - start)
                    query_idx = batch[rows]
                    point_idx = start + columns
                    is_owned = self._answers_for(
                        queries[query_idx] ^ self.points[point_idx]
                    )
                    yield query_idx[is_owned], point_idx[is_owned]

    def _answers_for(self, diff_bits: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs this index owns, given their XOR. Ties go to the low half."""
        if self._bits == FULL_MASK:
            return np.ones(len(diff_bits), bool)
        low, high = (
            np.bitwise_count(diff_bits & np.uint64(mask)) for mask in HALF_MASKS
        )
        return (low <= high) == (self._bits == HALF_MASKS[0])


def min_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which a balanced tree has at most `leaf_size` points per leaf."""
    return math.ceil(math.log2(max(1, num_points / leaf_size)))
