"""Splits texts into overlapping segments so that identical windows get the same key.

A window's anchor (minimizer) is its fixed-length substring with the lowest hash, with ties going to
the leftmost (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). It depends only on the window's
bytes. A segment is a run of windows that share one anchor, so every window belongs to exactly one
segment, and all occurrences of a window belong to segments with the same anchor hash. Hash
collisions only group more segments under the same key.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from slipbook.llm.batches import lengths_to_offsets
from slipbook.llm.feistel import mix_bits

_BLOCK_WINDOWS = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, offset in that text, length and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray

    def where(self, mask: np.ndarray) -> "Segments":
        """Filter the segments by `mask`."""
        return Segments(*(values[mask] for values in self))


class Segmenter:
    """Segments texts for a given window length, using fixed-size blocks to bound memory usage."""

    def __init__(self, window: int, anchor_length: int):
        self.window = window
        self.anchor_length = anchor_length
        size = _BLOCK_WINDOWS + window
        self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._places = np.arange(size, dtype=np.uint64)
        self._place_mask = np.uint64((1 << size.bit_length()) - 1)

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        """Yield segments of the concatenated texts in `data`, never crossing a text boundary.

        A periodic region produces an identical segment for every period. Only enough of these to
        cover the region are emitted, with a minimum of two.
        """
        boundaries = np.sort(np.concatenate([offsets, offsets - self.window + 1]))
        for base in range(0, len(data) - self.window + 1, _BLOCK_WINDOWS):
            block = data[base : base + _BLOCK_WINDOWS + self.window - 1]
            hashes = self._anchor_hashes(block)
            minimizers = self._lowest_per_window(hashes)
            is_start = np.append(True, minimizers[1:] != minimizers[:-1])
            lo, hi = np.searchsorted(boundaries, [base, base + len(minimizers)])
            is_start[boundaries[lo:hi] - base] = True

            starts = np.flatnonzero(is_start)
            lengths = np.diff(starts, append=len(minimizers)) + self.window - 1
            text_idx = np.searchsorted(offsets, base + starts, side="right") - 1
            anchors = hashes[minimizers[starts] & self._place_mask].view(np.int64)
            segments = Segments(text_idx, starts, lengths, anchors)
            segments = segments.where(base + starts + lengths <= offsets[text_idx + 1])
            segments = segments.where(~self._is_redundant(block, segments))
            yield segments._replace(
                start=base + segments.start - offsets[segments.text]
            )

    def _is_redundant(self, block: np.ndarray, segments: Segments) -> np.ndarray:
        text_idx, starts, lengths, anchors = segments
        periods = np.diff(starts)
        equals_next = (
            (np.diff(anchors) == 0) & (np.diff(lengths) == 0) & (np.diff(text_idx) == 0)
        )
        for shift in np.unique(periods[equals_next]):
            mismatches = lengths_to_offsets(block[shift:] != block[:-shift])
            idx = np.flatnonzero(equals_next & (periods == shift))
            equals_next[idx] = (
                mismatches[starts[idx] + lengths[idx]] == mismatches[starts[idx]]
            )
        in_same_bucket = np.diff(starts // self.window) == 0
        is_redundant = np.zeros(len(starts), bool)
        is_redundant[1:-1] = equals_next[:-1] & in_same_bucket[:-1] & equals_next[1:]
        return is_redundant

    def _anchor_hashes(self, block: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash at every position from differences of prefix sums."""
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
        scaled_hashes = (
            prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        )
        return mix_bits(scaled_hashes * self._inverse_powers[: len(scaled_hashes)])

    def _lowest_per_window(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with the low bits replaced by its position."""
        minimizers = (hashes & ~self._place_mask) | self._places[: len(hashes)]
        span = 1
        target_span = self.window - self.anchor_length + 1
        while span < target_span:
            step = min(span, target_span - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span += step
        return minimizers
