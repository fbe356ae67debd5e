"""Word splitting, word and character feature hashing, and sliding windows for batches of text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slipbook.llm.batches import (
    dictionary_encode_segments,
    enumerate_runs,
    flatten_to_bytes,
    lengths_to_offsets,
)
from slipbook.llm.feistel import mix_bits

WINDOW_WORDS = 16
WINDOW_STEP = WINDOW_WORDS // 2

_NGRAM_BYTES = (5, 7)
_IS_WORD_BYTE = np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)]
)


class Lists(NamedTuple):
    """A ragged array of n numeric lists, stored as flat values and n + 1 offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Lists":
        """Return the lists at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        run, position = enumerate_runs(lengths)
        return Lists(
            self.values[self.offsets[indices][run] + position],
            lengths_to_offsets(lengths),
        )


def split_words(texts: pa.Array) -> tuple[Lists, dict[str, Lists]]:
    """Return each text's word ids, and each distinct word's hashed features by kind.

    Texts are lower-cased and split on ASCII whitespace and punctuation. Each word has one `word`
    feature, and `characters` features for the byte n-grams starting at each of its positions.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    delimiters_before = np.searchsorted(np.flatnonzero(~in_word), offsets)
    follows_delimiter = ~np.roll(in_word, 1)[in_word]
    words, first_word_indices = dictionary_encode_segments(
        data[in_word], offsets - delimiters_before, follows_delimiter
    )
    return Lists(words.indices.to_numpy(), first_word_indices), _hash_word_features(
        words.dictionary
    )


def _hash_word_features(words: pa.Array) -> dict[str, Lists]:
    data, offsets = flatten_to_bytes(words)
    padded = np.append(data, np.zeros(8, np.uint8))
    lookahead = np.ndarray(len(data), "<u8", padded, strides=1)
    bytes_left = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ).astype(np.uint64)
    is_start = np.zeros(len(data), np.uint64)
    is_start[offsets[:-1]] = 1
    ngram_hashes = [
        mix_bits(lookahead << (64 - 8 * np.minimum(bytes_left, n)) | is_start)
        for n in _NGRAM_BYTES
    ]
    return {
        "word": Lists(
            np.add.reduceat(ngram_hashes[-1], offsets[:-1]), np.arange(len(offsets))
        ),
        "characters": Lists(
            np.stack(ngram_hashes, axis=1).ravel(), offsets * len(_NGRAM_BYTES)
        ),
    }


class Windows:
    """Sliding windows over texts with 50% overlap, so every word appears in exactly two."""

    def __init__(self, texts: Lists):
        self._texts = texts
        n_strides = -(-texts.lengths // WINDOW_STEP)
        self.text, window_index = enumerate_runs(n_strides + (n_strides > 0))
        self._starts = texts.offsets[self.text] + (window_index - 1) * WINDOW_STEP

    def words(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids and a mask that is false for padding, both shaped (time step, window)."""
        values, offsets = self._texts
        text_indices = self.text[indices]
        positions = self._starts[indices] + np.arange(WINDOW_WORDS)[:, None]
        is_word = (positions >= offsets[text_indices]) & (
            positions < offsets[text_indices + 1]
        )
        return values.take(positions, mode="clip"), is_word

    def blocks(self, batch_size: int) -> Iterator[slice]:
        """Return slices that cover all windows in batches of `batch_size`."""
        return (
            slice(start, start + batch_size)
            for start in range(0, len(self.text), batch_size)
        )
