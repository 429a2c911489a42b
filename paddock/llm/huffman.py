"""Length-limited canonical Huffman coding of integer ids, whole arrays at a time."""

from __future__ import annotations

import numpy as np

# Longest code in bits. A decoding table has 2 ** MAX_BITS entries.
MAX_BITS = 16

# Ids between two checkpoints: the bit offset of every STEP-th id of a block is kept.
STEP = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits for each symbol, at most ``max_bits``, that make the coded total smallest.

    Package-merge: at every level the cheapest packages of the level below compete with the
    symbols; how often a symbol is among the first ``2 n - 2`` items is the length of its code.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.uint8)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        rank = np.argsort(items, kind="stable")
        levels.append(rank < n)
        items = items[rank]
        packages = items[0 : len(items) // 2 * 2 : 2] + items[1::2]
    lengths, taken = np.zeros(n, dtype=np.uint8), 2 * n - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:taken].sum())
        lengths[:symbols] += 1
        taken = 2 * (taken - symbols)
    result = np.empty(n, dtype=np.uint8)
    result[order] = lengths
    return result


class Code:
    """The canonical code for sorted ``symbols`` with the given ``lengths``."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, max_bits: int = MAX_BITS):
        self.max_bits = max_bits
        order = np.lexsort((symbols, lengths))
        symbols, lengths = symbols[order].astype(np.int64), lengths[order].astype(np.int64)
        width = 1 << (max_bits - lengths)
        first = np.cumsum(width) - width
        self.bits = np.zeros(int(symbols.max(initial=0)) + 1, dtype=np.uint64)
        self.length = np.zeros(len(self.bits), dtype=np.uint64)
        self.bits[symbols] = first >> (max_bits - lengths)
        self.length[symbols] = lengths
        self.symbol_at = np.zeros(1 << max_bits, dtype=np.uint32)
        self.length_at = np.ones(1 << max_bits, dtype=np.int64)
        self.symbol_at[: width.sum()] = np.repeat(symbols, width)
        self.length_at[: width.sum()] = np.repeat(lengths, width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Coded bits of ``ids`` and their checkpoints: bit offsets of every STEP-th id."""
        if not len(ids):
            return b"", np.empty(0, dtype=np.int64)
        length = self.length[ids]
        start = np.cumsum(length) - length
        # Each code lies in a 64-bit window that begins at a 32-bit word of the output.
        word = (start >> np.uint64(5)).astype(np.int64)
        window = self.bits[ids] << (np.uint64(64) - (start & np.uint64(31)) - length)
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        joined = np.bitwise_or.reduceat(window, heads)
        words = np.zeros(word[-1] + 2, dtype=np.uint32)
        words[word[heads]] = (joined >> np.uint64(32)).astype(np.uint32)
        words[word[heads] + 1] |= joined.astype(np.uint32)
        size = int(start[-1] + length[-1] + 7) // 8
        return words.astype(">u4").tobytes()[:size], start[::STEP].astype(np.int64)

    def decode(self, payload: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of one block, read from all its checkpoints at once."""
        if not n:
            return np.empty(0, dtype=np.uint32)
        data = np.frombuffer(payload + bytes(4), dtype=np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at, last = checkpoints.astype(np.int64), len(window) - 1
        ids = np.empty((STEP, len(at)), dtype=np.uint32)
        for step in range(min(STEP, n)):
            # Past the end of the block the last column reads padding, which is cut off below.
            seen = window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)
            code = seen >> np.uint32(32 - self.max_bits)
            ids[step] = self.symbol_at[code]
            at = at + self.length_at[code]
        return ids.T.reshape(-1)[:n]
