"""Tests for token counts against a reference that segments each pre-token independently."""

import math
import re
from functools import cache

from tokenizers.models import Unigram

from slipbook.llm.token_counts import (
    UNKNOWN_PENALTY,
    ScoredTrie,
    count_tokens,
    load_piece_scores,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_rows, generate_text

SCORES = load_piece_scores()
UNKNOWN_SCORE = min(SCORES.values()) - UNKNOWN_PENALTY


@cache
def plain_count(pre_token: str) -> int:
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(pre_token)
    for end in range(1, len(pre_token) + 1):
        for start in range(end):
            piece = pre_token[start:end]
            if piece in SCORES or len(piece) == 1:
                score = best[start][0] + SCORES.get(piece, UNKNOWN_SCORE)
                n_tokens = 1 if piece in SCORES else len(piece.encode())
                if score > best[end][0]:
                    best[end] = (score, best[start][1] + n_tokens)
    return best[-1][1]


def test_prefers_most_likely_segmentation_over_shortest():
    trie = ScoredTrie({"a": -1.0, "b": -1.0, "ab": -5.0, "ba": -1.5})
    assert [trie.insert(word) for word in ("ab", "aba", "ba", "baé")] == [2, 2, 1, 3]


def test_shared_prefix_is_scored_once():
    words = sorted(set(generate_text(0, 3000).split()))
    trie = ScoredTrie(SCORES)
    assert [trie.insert(word) for word in words] == [
        plain_count(word) for word in words
    ]
    assert trie.nodes_scored == len(
        {word[: n + 1] for word in words for n in range(len(word))}
    )


def test_counts_match_unigram_tokenizer():
    model = Unigram([("<unk>", UNKNOWN_SCORE), *SCORES.items()], 0)
    words = sorted({f" {word}" for word in generate_text(1, 3000).split()})
    trie = ScoredTrie(SCORES)
    assert [trie.insert(word) for word in words] == [
        len(model.tokenize(word)) for word in words
    ]


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    pre_tokens_per_doc = [
        re.findall(" +[^ ]*", f" {text}") if text else [] for _, text in rows
    ]
    expected = [
        (doc_id, len(pre_tokens), sum(map(plain_count, pre_tokens)))
        for (doc_id, _), pre_tokens in zip(rows, pre_tokens_per_doc)
    ]
    assert_same_rows(count_tokens(documents(spark, rows), SCORES).collect(), expected)


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), SCORES).count() == 0
