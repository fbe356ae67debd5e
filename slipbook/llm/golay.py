"""Locality-sensitive hash keys for 64-bit fingerprints, using the perfect (23, 12) Golay code.

Decoding maps each 23-bit word to the 12-bit index of the unique codeword within Hamming distance 3.
Also decoding its one-bit neighbours gives at most six indices. Two words within distance 2 always
share the index of an intermediate word (Berkovich and El-Qawasmeh, "Reversing the
error-correction scheme for a fault-tolerant indexing", 2000).
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 2

# The code's generator polynomial: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR_POLYNOMIAL = 0xAE3
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11

# (bit offset, width) of each of a fingerprint's three segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    bits = [1 << bit for bit in range(_WORD_BITS)]
    patterns = [
        sum(error_bits)
        for weight in range(4)
        for error_bits in combinations(bits, weight)
    ]
    errors = np.array(patterns, np.int32)
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def neighbour_codeword_indices(
    words: np.ndarray, width: int = _WORD_BITS
) -> np.ndarray:
    """Return one row per word: its codeword index, followed by those of its one-bit neighbours."""
    flips = np.array([0, *(1 << bit for bit in range(width))], np.int32)
    words = words.astype(np.int32)[:, None]
    return (
        words
        ^ flips
        ^ _SYNDROME_TABLE[_compute_syndromes(words) ^ _compute_syndromes(flips)]
    ) >> _CHECK_BITS


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and LSH keys, with at most 33 keys per fingerprint.

    Fingerprints within `MAX_DISTANCE` bits always share a key: two differing bits leave at least
    one of the three segments identical. Each key combines one exact segment with codeword indices
    for the other two, at most one of which is a neighbour's index. That gives 45 bits, so unrelated
    fingerprints rarely collide even among billions.
    """
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    indices = [
        neighbour_codeword_indices(words, width)
        for words, (_, width) in zip(segments, _SEGMENTS)
    ]
    rows, keys = [], []
    for segment_id, segment in enumerate(segments):
        first = indices[segment_id - 1] << _INDEX_BITS
        second = indices[segment_id - 2]
        pairs = np.sort(np.hstack([first | second[:, :1], first[:, :1] | second]))
        row, column = np.nonzero(np.diff(pairs, prepend=-1))
        rows.append(row)
        keys.append(
            ((segment[row] << 2 | segment_id) << 2 * _INDEX_BITS) | pairs[row, column]
        )
    return np.concatenate(rows), np.concatenate(keys)
