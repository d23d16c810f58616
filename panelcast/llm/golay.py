"""Nearby codewords of the binary Golay code, as keys for approximate matching.

The code has 4,096 codewords of 23 bits, and every 23-bit word lies within
three bits of exactly one. Two words that differ in one bit mostly decode to
the same codeword; where they don't, each has the other's codeword close by.
``near_codewords`` therefore gives a word up to six codewords, such that any
two words at a distance of one bit share at least one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
# Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
NONE = -1


def remainder(word: int) -> int:
    """Remainder of a word, read as a polynomial over two elements, by the generator."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The error that each remainder stands for, and the remainders of the low and the high bits of a word."""
    errors = np.zeros(1 << CHECK_BITS, dtype=np.int32)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            error = sum(1 << b for b in bits)
            errors[remainder(error)] = error
    low = np.array([remainder(w) for w in range(1 << 12)], dtype=np.int32)
    high = np.array([remainder(w << 12) for w in range(1 << CHECK_BITS)], dtype=np.int32)
    return errors, low, high


def codeword_number(words: np.ndarray) -> np.ndarray:
    """The number of the codeword nearest to each 23-bit word."""
    errors, low, high = tables()
    return ((words ^ errors[low[words & 0xFFF] ^ high[words >> 12]]) >> CHECK_BITS).astype(np.int16)


def near_codewords(words: np.ndarray, bits: int) -> np.ndarray:
    """Up to six codeword numbers for each word, filled up with ``NONE``.

    Only the lowest ``bits`` bits of a word can differ. Of two neighbouring codewords the lower number is the shared key,
    so a word lists its own and the lower ones around it.
    """
    own = codeword_number(words)
    around = np.stack([codeword_number(words ^ (1 << b)) for b in range(bits)], axis=1)
    around = np.where(around < own[:, None], around, np.int16(NONE))
    around.sort(axis=1)
    around[:, 1:][around[:, 1:] == around[:, :-1]] = NONE
    around.sort(axis=1)
    return np.concatenate([own[:, None], around[:, :-6:-1]], axis=1)
