"""The perfect binary Golay code: 4,096 codewords of 23 bits.

Every 23-bit word lies within three bits of exactly one codeword. The high 12
bits of a codeword name it.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS = 23
CHECK_BITS = 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each high part, and the lightest error for each remainder."""
    of_bit = []
    value = 1
    for _ in range(BITS):
        of_bit.append(value)
        value <<= 1
        if value >> CHECK_BITS:
            value ^= GENERATOR
    high = np.zeros(1 << (BITS - CHECK_BITS), np.int64)
    for bit in range(BITS - CHECK_BITS):
        high[1 << bit : 2 << bit] = high[: 1 << bit] ^ of_bit[CHECK_BITS + bit]
    error = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in (1, 2, 3):
        for places in combinations(range(BITS), weight):
            remainder = 0
            for place in places:
                remainder ^= of_bit[place]
            error[remainder] = sum(1 << place for place in places)
    return high, error


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Which codeword each 23-bit word decodes to."""
    high, error = _tables()
    remainder = high[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))
    return (words ^ error[remainder]) >> CHECK_BITS


def near_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codewords that each word, or the word with one bit flipped, decodes to.

    Two words that differ in at most two bits have one of these in common: the
    word halfway between them decodes to it. Returned as row numbers and
    codeword indices, one to six for each word.
    """
    flips = np.array([0, *(1 << bit for bit in range(BITS))], np.int64)
    found = np.sort(codeword_index(words[:, None] ^ flips), axis=1)
    first = np.ones(found.shape, bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    rows, _ = np.nonzero(first)
    return rows, found[first]
