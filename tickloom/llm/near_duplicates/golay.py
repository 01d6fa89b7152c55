"""Fuzzy hashing with the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096
codewords, whose 12 message bits are the word's *index*. A word and its 23 neighbours decode to either
one or six distinct indices, called its *nearby* indices. For two words at distance 1, the index of each
is a nearby index of the other. Two words at distance 2 share a neighbour and therefore a nearby index.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_NEARBY_CODEWORDS = 6


class GolayDecoder:
    """Vectorized Golay decoder based on syndrome lookup tables."""

    def __init__(self):
        bit_masks = [1 << bit for bit in range(WORD_BITS)]
        error_patterns = np.array(
            [
                sum(masks)
                for weight in range(4)
                for masks in combinations(bit_masks, weight)
            ]
        )
        self._error = error_patterns[np.argsort(_compute_syndrome(error_patterns))]
        # The code is linear, so the XOR offsets from a word's index to its nearby indices depend only on the syndrome.
        neighbour_indices = self.index(self._error[:, None] ^ np.array([0, *bit_masks]))
        self._ways = np.array(
            [
                np.resize(np.unique(indices), _MAX_NEARBY_CODEWORDS)
                for indices in neighbour_indices
            ]
        )

    def index(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each word."""
        return (words ^ self._error[_compute_syndrome(words)]) >> _CHECK_BITS

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return a row of six nearby indices per word, repeating the index if the word has only one."""
        return self.index(words)[:, None] ^ self._ways[_compute_syndrome(words)]


def _compute_syndrome(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word divided by the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
