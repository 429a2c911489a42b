"""64-bit hashes of words and of runs of words, the same on every machine."""

from __future__ import annotations

import numpy as np
import xxhash


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that leaves no trace of their order."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashed: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words (none if there are fewer)."""
    count = max(0, len(hashed) - size + 1)
    joined = np.full(count, size, dtype=np.uint64)
    for at in range(size):
        joined = mixed(joined + hashed[at : at + count])
    return joined
