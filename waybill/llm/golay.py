"""Fuzzy hashing with the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. A word at
distance exactly 3 is also at distance 4 from five other codewords, and every word one bit away from
it decodes to one of those six. Similar words therefore share a key built from codeword indices.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
KEY_BITS = 2 * INDEX_BITS
MAX_RADIUS = 2

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from syndrome to the error patterns of the six nearest codewords.

    For words at distance less than 3 from a codeword, all six patterns point to that codeword.
    """

    def generate_patterns(weight: int) -> np.ndarray:
        bit_positions = combinations(range(WORD_BITS), weight)
        return np.array([sum(1 << bit for bit in bits) for bits in bit_positions])

    table = np.zeros((2**_CHECK_BITS, 6), np.int64)
    correctable = np.concatenate([generate_patterns(weight) for weight in range(4)])
    table[_compute_syndromes(correctable)] = correctable[:, None]
    weight3_syndromes = np.sort(_compute_syndromes(generate_patterns(3)))
    weight4_errors = generate_patterns(4)
    weight4_errors = weight4_errors[
        np.isin(_compute_syndromes(weight4_errors), weight3_syndromes)
    ]
    table[weight3_syndromes, 1:] = weight4_errors[
        np.argsort(_compute_syndromes(weight4_errors), kind="stable")
    ].reshape(-1, 5)
    return table


_ERROR_PATTERNS = _build_error_patterns()


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of each word's six nearby codewords, nearest first."""
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(words: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate up to six keys per word, so that words within Hamming distance ``radius`` share one.

    Returns each key's index into ``words``, and the keys. For radius 2, a key is the index of a
    nearby codeword. For radius 1, two words either decode to the same codeword or have each other's
    among their nearby codewords, so a key can pair the nearest index with a nearby one, which
    causes far fewer collisions.
    """
    indices = nearby_indices(words)
    nearest = indices[:, :1]
    key_mask = (indices != nearest) & (radius > 0)
    key_mask[:, 0] = True
    if radius < MAX_RADIUS:
        indices = np.minimum(indices, nearest) << INDEX_BITS | np.maximum(
            indices, nearest
        )
    return np.nonzero(key_mask)[0], indices[key_mask]
