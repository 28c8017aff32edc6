"""Fuzzy matching keys based on the binary Golay code.

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. A word and its
23 neighbours decode to either one or six codewords, so a few indices cover every word within distance 1.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each word."""
    return (words ^ _error_patterns()[_syndromes(words)]) >> CHECK_BITS


def neighbour_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the distinct codewords, other than its own, that each word decodes to after a single bit flip.

    Returns parallel arrays of positions in `words` and codeword indices.
    """
    bit_masks = 1 << np.arange(WORD_BITS)
    errors = _error_patterns()[_syndromes(words)[:, None] ^ _syndromes(bit_masks)]
    indices = np.sort((words[:, None] ^ bit_masks ^ errors) >> CHECK_BITS, axis=1)
    keep_mask = indices != codeword_index(words)[:, None]
    keep_mask[:, 1:] &= indices[:, 1:] != indices[:, :-1]
    return np.nonzero(keep_mask)[0], indices[keep_mask]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial over GF(2)."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


@cache
def _error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    return patterns[np.argsort(_syndromes(patterns))]
