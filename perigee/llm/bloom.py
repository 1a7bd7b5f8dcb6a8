"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a logarithmic level, and its key is inserted once for every level up to
that one. A lookup probes successive levels until the first miss. Errors are one-sided: a level can
only be overestimated, and each extra level requires another false positive.
"""

import math
from dataclasses import dataclass

import numpy as np

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MIN_BYTES = 64
_KEYS_PER_STEP = 1 << 15


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key. Sorted keys produce sorted shard ids."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encodes counts as log-`base` levels, each with a false positive rate of `2 ** -hashes`."""

    base: float = 2.0
    hashes: int = 8

    def __post_init__(self):
        if self.base <= 1 or self.hashes < 1:
            raise ValueError(
                "The base must exceed 1, and there must be at least one hash"
            )

    def thresholds(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1."""
        min_counts = [1]
        while min_counts[-1] * self.base < 2**62:
            min_counts.append(
                max(min_counts[-1] + 1, round(min_counts[-1] * self.base))
            )
        return np.array(min_counts)

    def build(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build the bit array for one shard, sized so that about half of the bits are set."""
        levels = np.searchsorted(self.thresholds(), counts, side="right")
        num_bytes = max(
            _MIN_BYTES, math.ceil(levels.sum() * self.hashes / math.log(2) / 8)
        )
        bits = np.zeros(8 * num_bytes, bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            probe, stride = self._probe_sequence(keys, level)
            for _ in range(self.hashes):
                bits[((probe >> 32) * np.uint64(len(bits)) >> 32).view(np.int64)] = True
                probe += stride
        return np.packbits(bits, bitorder="little").tobytes()

    def read(
        self, keys: np.ndarray, bits: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Estimate each key's count. Shard `i` is the bytes `bits[offsets[i]:offsets[i + 1]]`.

        The estimate is the geometric midpoint of the level's count range, or 0 for a missing key.
        """
        min_counts = self.thresholds().astype(float)
        estimates = np.concatenate(
            [[0], np.sqrt(min_counts[:-1] * (min_counts[1:] - 1))]
        )
        bit_offsets = (8 * offsets).astype(np.uint64)
        shard_ids = get_shard_ids(keys, len(offsets) - 1)
        starts = bit_offsets[shard_ids]
        sizes = np.diff(bit_offsets)[shard_ids]
        levels = np.zeros(len(keys), np.int64)
        active = np.flatnonzero(sizes)
        for level in range(1, len(estimates)):
            if not len(active):
                break
            chunks = np.array_split(active, math.ceil(len(active) / _KEYS_PER_STEP))
            active = np.concatenate(
                [
                    idx[self._holds(keys[idx], level, bits, starts[idx], sizes[idx])]
                    for idx in chunks
                ]
            )
            levels[active] = level
        return estimates[levels]

    def _holds(
        self,
        keys: np.ndarray,
        level: int,
        bits: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        probe, stride = self._probe_sequence(keys, level)
        is_present = np.ones(len(keys), np.uint8)
        for _ in range(self.hashes):
            bit = starts + ((probe >> 32) * sizes >> 32)
            is_present &= bits.take((bit >> 3).view(np.int64)) >> (
                bit.astype(np.uint8) & 7
            )
            probe += stride
        return is_present.view(bool)

    @staticmethod
    def _probe_sequence(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first probe and stride for double hashing, as 64-bit fractions of a shard."""
        probe = splitmix64_mix(keys + np.uint64(level * _GOLDEN_RATIO % 2**64))
        return probe, probe << 32
