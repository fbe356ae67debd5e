"""Finds repeated substrings by merging the Burrows-Wheeler transforms (BWTs) of small shards.

The merge refines an interleave of the shards' rows (Holt and McMillan, "Merging of multi-string
BWTs with applications", 2014) and derives longest common prefix (LCP) lengths from the passes in
which adjacent rows diverge (Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm", 2017). Here each pass doubles the sorted prefix length, whereas the original algorithm
extends it by one symbol.

Strings are encoded as uint16 symbols: each byte plus one, with a 0 terminator after each string.
Each terminator is treated as a distinct symbol, so matches never cross string boundaries.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from slipbook.llm.batches import lengths_to_offsets

# Shard positions and ranks must fit in 16 bits, with headroom for a string that overruns the shard.
SHARD_SYMBOLS = 1 << 15
MAX_STRING_BYTES = 1 << 14


class MergedShards(NamedTuple):
    """Row indices of all shards in merged order, and the LCP length of each row with the next."""

    interleave: np.ndarray
    common_prefix: np.ndarray


def find_repeat_starts(
    data: np.ndarray,
    offsets: np.ndarray,
    length: int,
    shard_symbols: int = SHARD_SYMBOLS,
) -> np.ndarray:
    """Return a mask of the positions in `data` that start a repeated `length`-byte substring."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    string_starts = offsets[:-1] + np.arange(len(offsets) - 1)
    shard_starts = string_starts[
        np.diff(string_starts // shard_symbols, prepend=-1) > 0
    ]
    bwts, positions = [], []
    for start, end in pairwise([*shard_starts, len(symbols)]):
        shard = symbols[start:end]
        suffix_array = build_suffix_array(shard)
        bwts.append(shard[suffix_array - 1])
        positions.append(suffix_array + start)

    merged = merge(bwts, length)
    matches_next = merged.common_prefix >= length
    in_repeated_interval = np.append(matches_next, False) | np.append(
        False, matches_next
    )
    is_repeat = np.zeros(len(symbols), bool)
    is_repeat[np.concatenate(positions)[merged.interleave[in_repeated_interval]]] = True
    return is_repeat[symbols != 0]


def build_suffix_array(shard: np.ndarray) -> np.ndarray:
    """Build the suffix array of a shard using prefix tripling."""
    size = len(shard)
    positions = np.arange(size, dtype=np.uint64)
    rank = _symbol_ranks(shard).astype(np.uint64)
    depth = 1
    while True:
        keys = (rank << 48) | positions
        keys[:-depth] |= rank[depth:] << 32
        keys[: -2 * depth] |= rank[2 * depth :] << 16
        keys.sort()
        order = (keys & 0xFFFF).view(np.int64)
        rank[order] = _dense_ranks(keys >> 16)
        if rank[order[-1]] == size - 1:
            return order
        depth *= 3


def merge(bwts: Sequence[np.ndarray], depth: int) -> MergedShards:
    """Merge the rows of `bwts`, indexed across all shards, by their first `depth` symbols.

    Reads only the BWTs, not the text. Rows whose prefixes match so far share a rank, and each pass
    breaks ties using the rank of the row one prefix length ahead. Each shard's rows are already
    sorted and keep their order, so the stable sort only merges one run per shard. LCP lengths are
    exact up to `depth`.
    """
    shard_successors = [np.argsort(bwt, kind="stable") for bwt in bwts]
    offsets = lengths_to_offsets([len(bwt) for bwt in bwts])
    first_column = np.concatenate(
        [bwt[rows] for bwt, rows in zip(bwts, shard_successors)]
    )
    successor = np.concatenate(
        [rows + offset for rows, offset in zip(shard_successors, offsets)]
    )
    rank = _symbol_ranks(first_column)

    passes = []
    for level in range(depth.bit_length()):
        passes.append((1 << level, rank, successor))
        keys = (rank << 32) | rank[successor]
        interleave = np.argsort(keys, kind="stable")
        rank = np.empty_like(rank)
        rank[interleave] = _dense_ranks(keys[interleave])
        successor = successor[successor]

    left = interleave[:-1].copy()
    right = interleave[1:].copy()
    lcp = np.zeros(len(left), np.int32)
    for prefix_length, rank, successor in reversed(passes):
        matches = np.flatnonzero(rank[left] == rank[right])
        lcp[matches] += prefix_length
        left[matches], right[matches] = (
            successor[left[matches]],
            successor[right[matches]],
        )
    return MergedShards(interleave, np.minimum(lcp, depth))


def _symbol_ranks(symbols: np.ndarray) -> np.ndarray:
    terminator_counts = np.cumsum(symbols == 0)
    return np.where(symbols == 0, terminator_counts, terminator_counts[-1] + symbols)


def _dense_ranks(sorted_keys: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(sorted_keys[1:] != sorted_keys[:-1])
