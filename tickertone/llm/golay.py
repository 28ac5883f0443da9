"""Fuzzy keys for short bit strings from the binary Golay code.

The code has 4,096 codewords of 23 bits, and every 23-bit word lies within three
bits of exactly one of them.  A word's keys are the codewords within four bits
of it: one key, or six.  Two words that differ in at most two bits share a key,
since the word half way between them decodes to a codeword near both.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
KEY_BITS = 12
MAX_KEYS = 6
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code
GENERATOR = 0b110001110101
_CHECK_BITS = WORD_BITS - KEY_BITS


def _remainder(word: int) -> int:
    for bit in range(WORD_BITS - 1, _CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - _CHECK_BITS)
    return word


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    low = np.array([_remainder(w) for w in range(1 << KEY_BITS)], np.int32)
    high = np.array([_remainder(w << KEY_BITS) for w in range(1 << _CHECK_BITS)], np.int32)
    flips = np.zeros((1 << _CHECK_BITS, MAX_KEYS), np.int32)
    counts = np.zeros(1 << _CHECK_BITS, np.int32)
    single = [_remainder(1 << b) for b in range(WORD_BITS)]
    for weight in range(5):
        for bits in combinations(range(WORD_BITS), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= single[b]
            flips[syndrome, counts[syndrome]] = sum(1 << b for b in bits)
            counts[syndrome] += 1
    return low, high, flips, counts


_LOW, _HIGH, _FLIPS, _COUNTS = _tables()


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices near each 23-bit word: an (n, 6) array, nearest first, and how many are valid."""
    words = words.astype(np.int32)
    syndromes = _LOW[words & ((1 << KEY_BITS) - 1)] ^ _HIGH[words >> KEY_BITS]
    return (words[:, None] ^ _FLIPS[syndromes]) >> _CHECK_BITS, _COUNTS[syndromes]
