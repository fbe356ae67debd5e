"""Batch tokenization using a byte-level BPE file in the `tokenizers` library format."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from slipbook.llm.batches import (
    to_binary_array,
    dictionary_encode_segments,
    flatten_to_bytes,
    lengths_to_offsets,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_PAIR_FILE = "byte_bpe_50k.json"
BATCH_BYTES = 12 << 20

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in the
# vocabulary. All other bytes map to code points starting at U+0100.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_BYTES = np.arange(256)
_IS_WORD_START_BYTE = np.array(
    [bytes([byte]).isalpha() or 0xC3 <= byte <= 0xD3 for byte in range(256)]
)
_MAX_PLAIN_BYTES = 256


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file under $TOKENIZER_DIR."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"pass the path of {filename}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], filename)


class BytePairEncoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, ten times as fast.

    A space followed by a letter always starts a new token, so texts are split there and each
    distinct word is encoded once per batch. Short Latin, Greek or Cyrillic words take a fast path
    through tiktoken with the same vocabulary; all others fall back to `tokenizers`.

    The file is read on the driver and broadcast; its size is independent of the data.
    Special tokens in the input are treated as ordinary text unless `parse_special` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, parse_special: bool = False
    ):
        raw_json = Path(path or get_tokenizer_path(BYTE_PAIR_FILE)).read_text(
            encoding="utf-8"
        )
        config = json.loads(raw_json)
        _require_byte_level(config)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = _build_merge_ranks(config["model"]["vocab"], self.special_ids)
        self.vocabulary_size = max([*ranks.values(), *self.special_ids.values()]) + 1
        token_lengths = np.zeros(self.vocabulary_size, np.int32)
        token_lengths[list(ranks.values())] = [len(token) for token in ranks]
        encoding = tiktoken.Encoding(
            "bulk", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        special_first_bytes = [token.encode()[0] for token in self.special_ids]
        self._is_unusual = (_BYTES > 0xD3) | np.isin(_BYTES, special_first_bytes)
        self._parse_special = parse_special
        self._shared = spark.sparkContext.broadcast(
            (Tokenizer.from_str(raw_json), encoding, token_lengths)
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat uint32 token ids, with `end_id` after each text, and per-text offsets."""
        data, offsets = flatten_to_bytes(texts)
        words, first_word_indices = dictionary_encode_segments(
            data, offsets, _word_start_mask(data)
        )
        encoded = self._encode_words(words.dictionary)
        id_bytes, word_offsets = flatten_to_bytes(encoded.take(words.indices))
        text_offsets = word_offsets[first_word_indices] // 4
        ids = np.insert(id_bytes.view("<u4"), text_offsets[1:], end_id)
        return ids, text_offsets + np.arange(len(text_offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        use_bulk = (
            _word_start_mask(data)[starts]
            & (lengths > 1)
            & (lengths <= _MAX_PLAIN_BYTES)
            & ~np.logical_or.reduceat(self._is_unusual[data], starts)
        )
        encoded = [
            self._in_bulk(words.filter(use_bulk)),
            self._one_by_one(words.filter(~use_bulk)),
        ]
        order = (
            np.where(
                use_bulk, np.cumsum(use_bulk), use_bulk.sum() + np.cumsum(~use_bulk)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(order)

    def _in_bulk(self, words: pa.Array) -> pa.Array:
        _, encoding, token_lengths = self._shared.value
        data, offsets = flatten_to_bytes(words)
        ids = encoding.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        tokenizer, _, _ = self._shared.value
        tokenizer.encode_special_tokens = not self._parse_special
        texts = (word.decode(errors="replace") for word in words.to_pylist())
        ids = (tokenizer.encode(text, add_special_tokens=False).ids for text in texts)
        return pa.array(
            (np.array(token_ids, "<u4").tobytes() for token_ids in ids), pa.binary()
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    is_start = data == ord(" ")
    is_start[:-1] &= _IS_WORD_START_BYTE[data[1:]]
    is_start[-1:] = False
    return is_start


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "the tokenizer must be plain byte-level BPE, without a normalizer"
        )


def _build_merge_ranks(
    vocabulary: dict[str, int], special_ids: dict[str, int]
) -> dict[bytes, int]:
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = dict(enumerate(unprintable, start=0x100))
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in special_ids
    }
