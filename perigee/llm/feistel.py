"""Keyed permutations of an integer range of any size, using a Feistel network and cycle walking."""

import hashlib
import math

_PASSES = 10


def permute(
    value: int, size: int, key: bytes, tweak: str, inverse: bool = False
) -> int:
    """Map `value` through the permutation of `range(size)` determined by `key` and `tweak`.

    The network permutes the smallest square domain that covers the range. Out-of-range results are
    permuted again until they are in range (cycle walking), which keeps the mapping bijective.
    """
    if not 0 <= value < size:
        raise ValueError("The value lies outside the permuted range")
    modulus = math.isqrt(size - 1) + 1
    num_bytes = modulus.bit_length() // 8 + 1
    keyed_hasher = hashlib.shake_256(
        hashlib.sha256(key).digest() + f"{tweak}:{size:x}:".encode()
    )

    def round_function(round_index: int, half: int) -> int:
        hasher = keyed_hasher.copy()
        hasher.update(bytes([round_index]) + half.to_bytes(num_bytes))
        return int.from_bytes(hasher.digest(num_bytes + 8))

    while True:
        left, right = divmod(value, modulus)
        if inverse:
            for round_index in reversed(range(_PASSES)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(_PASSES):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        if (value := left * modulus + right) < size:
            return value


def derange(
    value: int, size: int, key: bytes, tweak: str, inverse: bool = False
) -> int:
    """Like `permute`, but with no fixed points: map each value to its successor in keyed order."""
    rank = permute(value, size, key, tweak)
    return permute(
        (rank + (-1 if inverse else 1)) % size, size, key, tweak, inverse=True
    )
