"""Counts tokens per document under a unigram model, using a trie to reuse prefix scores.

A unigram tokenizer picks the segmentation with the highest sum of piece scores (Kudo, "Subword
regularization", 2018). The best score of a prefix does not depend on what follows, so it is
computed once per trie node and reused by all pre-tokens with that prefix.
"""

import math
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from slipbook.llm.batches import (
    split_batches_by_size,
    dictionary_encode_segments,
    flatten_to_bytes,
    lengths_to_offsets,
)
from slipbook.llm.tokenizer import get_tokenizer_path
from slipbook.tasks import Batches, map_batches

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's space marker, and its unknown-character penalty relative to the rarest piece.
_SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_BATCH_BYTES = 16 << 20
_MAX_CACHED_STEPS = 1 << 17
_SCORE_UNIT = 1 / 256


def load_piece_scores(path: str | None = None) -> dict[str, float]:
    """Load piece log-probabilities from a SentencePiece model, replacing space markers with spaces.

    Unigram models store log-probabilities directly. BPE models have only integer merge ranks, which
    are converted using Zipf's law; nothing is learned from the corpus. Converted scores are rounded
    to binary fractions so that sums are exact and ties do not depend on summation order.
    """
    model = SentencePieceProcessor(
        model_file=path or get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in range(model.get_piece_size())
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -round(math.log(rank * harmonic_sum) / _SCORE_UNIT) * _SCORE_UNIT
        for rank, piece in enumerate(scores, start=1)
    }


class ScoredTrie:
    """A trie of pre-tokens whose nodes store the Viterbi score and token count of their prefix.

    Inserting in sorted order never revisits an earlier branch, so only the path from the root to
    the most recent terminal node is kept.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.nodes_scored = 0
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._piece_starts = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._step = lru_cache(_MAX_CACHED_STEPS)(self._pieces_ending)
        self._latest = ""
        self._path = [(0.0, 0, "")]

    def insert(self, pre_token: str) -> int:
        """Insert `pre_token`, score any new nodes, and return its token count."""
        path, step = self._path, self._step
        prefix_length = 0
        for old_char, new_char in zip(self._latest, pre_token):
            if old_char != new_char:
                break
            prefix_length += 1
        del path[prefix_length + 1 :]
        _, count, partial_match = path[-1]
        for char in pre_token[prefix_length:]:
            partial_match, pieces = step(partial_match, char)
            best_score = -math.inf
            for length, score, n_tokens in pieces:
                ancestor = path[-length]
                if ancestor[0] + score > best_score:
                    best_score = ancestor[0] + score
                    count = ancestor[1] + n_tokens
            path.append((best_score, count, partial_match))
        self._latest = pre_token
        self.nodes_scored += len(pre_token) - prefix_length
        return count

    def _pieces_ending(self, partial_match: str, char: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix that is a piece prefix, and the pieces ending at `char`."""
        longest_suffix = partial_match + char
        while longest_suffix and longest_suffix not in self._piece_starts:
            longest_suffix = longest_suffix[1:]
        suffixes = (longest_suffix[start:] for start in range(len(longest_suffix)))
        pieces = [
            (len(suffix), self._scores[suffix], 1)
            for suffix in suffixes
            if suffix in self._scores
        ]
        if char not in self._scores:
            pieces.append((1, self._unknown_score, len(char.encode())))
        return longest_suffix, pieces


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return each document's `doc_id`, `n_pre_tokens` and `n_tokens`, excluding BOS/EOS tokens.

    As in SentencePiece, a space is prepended to the text, a pre-token is a run of spaces plus
    everything up to the next space, and out-of-vocabulary characters fall back to one token per
    byte. Ties are broken in favour of the longer final piece. Null and empty texts have no tokens.
    Each task builds tries for its own partition, so no shuffle is needed.
    """
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(scores))

    def count_batch_tokens(batches: Batches) -> Batches:
        trie = ScoredTrie(broadcast_scores.value)
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            pre_tokens, doc_offsets = _pre_tokenize(batch["text"])
            counts = _count_tokens_per_pre_token(trie, pre_tokens.dictionary)[
                pre_tokens.indices.to_numpy()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pre_tokens": np.diff(doc_offsets),
                    "n_tokens": np.diff(lengths_to_offsets(counts)[doc_offsets]),
                }
            )

    prefixed_text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise(
        ""
    )
    texts = docs.select(F.col("doc_id").cast("long"), prefixed_text.alias("text"))
    return map_batches(
        texts, count_batch_tokens, "doc_id long, n_pre_tokens long, n_tokens long"
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    is_pre_token_start = data == ord(" ")
    is_pre_token_start[1:] &= data[:-1] != ord(" ")
    return dictionary_encode_segments(data, offsets, is_pre_token_start)


def _count_tokens_per_pre_token(trie: ScoredTrie, pre_tokens: pa.Array) -> np.ndarray:
    sort_indices = pc.array_sort_indices(pre_tokens)
    counts = np.empty(len(pre_tokens), np.int32)
    counts[sort_indices.to_numpy()] = [
        trie.insert(pre_token.decode(errors="replace"))
        for pre_token in pre_tokens.take(sort_indices).to_pylist()
    ]
    return counts
