"""Longest repeats of strings by way of a run-length compressed text index.

Suffixes in sorted order, each with the symbol before it, form the
Burrows-Wheeler transform. In repetitive strings it consists of few long runs
of one symbol. Within a run, the match of a suffix with its neighbour is one
shorter than that of the position before it, so matches are compared only at
the ends of runs and streamed along the text from there.
"""

from __future__ import annotations

import numpy as np

# Symbols that fit in one sort key, and bits for each.
PACKED = 7
BITS = 9


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, and each one's rank; equal keys have equal ranks."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
    return order, ranks


class _Suffixes:
    """Suffixes of ``symbols`` in order, found by doubling the compared length."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.symbols = np.append(symbols, np.full(PACKED, -1))
        padded = np.append(symbols, np.zeros(PACKED, np.int64))
        keys = np.zeros(size, np.int64)
        for k in range(PACKED):
            keys = keys << BITS | padded[k : k + size]
        self.order, ranks = _ranks(keys)
        self.levels = []
        length = PACKED
        while ranks.max(initial=0) < size - 1:
            self.levels.append((length, np.append(ranks, -1)))
            after = np.zeros(size, np.int64)
            after[: max(size - length, 0)] = ranks[length:] + 1
            self.order, ranks = _ranks(ranks * (size + 1) + after)
            length *= 2

    def common_length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` have in common."""
        start = a
        for length, ranks in reversed(self.levels):
            equal = ranks[a] == ranks[b]
            a, b = a + length * equal, b + length * equal
        equal = np.ones(len(a), bool)
        for _ in range(PACKED):
            equal &= self.symbols[a] == self.symbols[b]
            a, b = a + equal, b + equal
        return a - start


def _streamed(size: int, sampled: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Match lengths of all positions: one less at each step after a sampled one."""
    at, length = np.zeros(size, np.int64), np.zeros(size, np.int64)
    at[sampled], length[sampled] = sampled, lengths
    at = np.maximum.accumulate(at)
    return length[at] - (np.arange(size) - at)


def matching_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the longest match with text that starts anywhere else.

    ``symbols`` are whole numbers from 0 to 511; the last one must be 0.
    """
    size = len(symbols)
    suffixes = _Suffixes(symbols.astype(np.int64))
    order = suffixes.order
    before = symbols[order - 1].astype(np.int64)
    before[order == 0] = -1
    # The first suffix in text order has nothing before it and is a run of its own.
    breaks = np.flatnonzero(before[1:] != before[:-1]) + 1
    above, below = order[breaks - 1], order[breaks]
    common = suffixes.common_length(above, below)
    heads = _streamed(size, np.append(order[0], below), np.append(0, common))
    tails = _streamed(size, np.append(order[-1], above), np.append(0, common))
    return np.maximum(heads, tails)


def repeated_parts(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of ``strings`` covered by ``length`` bytes that also start
    elsewhere in them: number of the string, start and end in it."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    number = np.repeat(np.arange(len(strings)), sizes)
    first = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(int(sizes.sum()) + len(strings), np.int64)
    places = np.arange(len(number)) + number
    symbols[places] = np.frombuffer(b"".join(strings), np.uint8).astype(np.int64) + 1
    # A match that runs past the end of a string does not count.
    fits = places - first[number] + length <= sizes[number]
    found = places[fits & (matching_lengths(symbols)[places] >= length)]
    change = np.zeros(len(symbols) + 1, np.int64)
    change[found] += 1
    change[found + length] -= 1
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    of = np.searchsorted(first, starts, side="right") - 1
    return of, starts - first[of], ends - first[of]
