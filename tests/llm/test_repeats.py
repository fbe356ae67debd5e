"""Tests for substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slipbook.llm import bwt
from slipbook.llm.anchors import Segmenter
from slipbook.llm.batches import flatten_to_bytes
from slipbook.llm.repeats import (
    remove_repeated_bytes,
    find_repeated_spans,
    deduplicate_substrings,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import documents, make_edge_case_rows, generate_text

BYTE_STRINGS_STRATEGY = st.lists(
    st.text("ab\0", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=8
)


def compute_repeat_masks(texts: list[bytes], window: int) -> list[np.ndarray]:
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = True
    return masks


def mask_to_spans(mask: np.ndarray) -> list[tuple]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def remove_repeats_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(text),
            mask_to_spans(mask),
            np.frombuffer(text, np.uint8)[~mask].tobytes(),
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, compute_repeat_masks(texts, window)
        )
    ]


@given(BYTE_STRINGS_STRATEGY, st.integers(2, 9), st.integers(1, 64))
@settings(deadline=None)
def test_merged_bwt_finds_all_repeats(strings, length, shard_symbols):
    windows = [text[i : i + length] for text in strings for i in range(len(text))]
    counts = Counter(windows)
    is_repeat_start = bwt.find_repeat_starts(
        *flatten_to_bytes(pa.array(strings)), length, shard_symbols
    )
    assert is_repeat_start.tolist() == [
        len(window) == length and counts[window] > 1 for window in windows
    ]


@given(BYTE_STRINGS_STRATEGY)
@settings(deadline=None)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(strings):
    transforms, suffixes = [], []
    for text in strings:
        shard = np.append(
            np.frombuffer(text, np.uint8).astype(np.uint16) + 1, np.uint16(0)
        )
        suffix_array = bwt.build_suffix_array(shard)
        transforms.append(shard[suffix_array - 1])
        suffixes += [text[start:] for start in suffix_array]
    merged = bwt.merge(transforms, 31)
    merged_suffixes = [suffixes[row] for row in merged.interleave]
    assert merged_suffixes == sorted(suffixes)
    expected_lcp = [
        len(commonprefix(pair)) for pair in zip(merged_suffixes, merged_suffixes[1:])
    ]
    assert merged.common_prefix.tolist() == expected_lcp


@pytest.mark.parametrize("period", [b"a", b"word ", bytes(range(97))])
def test_periodic_text_has_bounded_segment_overhead(period):
    data, offsets = flatten_to_bytes(pa.array([period * (500_000 // len(period))]))
    segment_bytes = sum(
        segments.length.sum()
        for segments in Segmenter(200, 100).segments(data, offsets)
    )
    assert len(data) <= segment_bytes < 2 * len(data)


def test_matches_brute_force_on_edge_cases_and_injected_repeats(spark):
    passage = generate_text(10, 80).encode()
    at_threshold, below_threshold = (
        generate_text(seed, 60).replace("é", "e") for seed in (11, 12)
    )
    rows = make_edge_case_rows() + [
        *(
            (
                20 + i,
                f"{generate_text(i + 20, 50)} {passage.decode()} {generate_text(i + 30, 9)}",
            )
            for i in range(3)
        ),
        (30, f"<{at_threshold[:200]}>"),
        (31, f"({at_threshold[:200]})"),
        (32, f"<{below_threshold[:199]}>"),
        (33, f"({below_threshold[:199]})"),
        (34, "a" * 200),
        (35, "b" * 201),
        (36, "<" + "word " * 40_000 + ">"),
    ]
    assert_same_rows(
        remove_repeated_bytes(documents(spark, rows)).collect(),
        remove_repeats_brute_force(rows, 200),
    )


@pytest.mark.parametrize("max_segments_per_anchor", [1, 3, 512])
def test_finds_all_repeats_with_skewed_anchors(spark, max_segments_per_anchor):
    rng = random.Random(0)
    fragments = [
        "".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(12)
    ] + ["ab" * 40]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 6)))) for i in range(150)
    ]
    repeated_spans = find_repeated_spans(
        documents(spark, rows), 32, max_segments_per_anchor
    )
    expected = [
        (doc_id, spans)
        for doc_id, _, spans, _ in remove_repeats_brute_force(rows, 32)
        if spans
    ]
    assert collect_sorted_rows(repeated_spans.select("key.doc_id", "spans")) == expected


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    rows = [
        (1, "xé0123456789éx"),
        (2, "y©0123456789èy"),
        (3, "0123456789"),
        (4, None),
        (5, "z"),
    ]
    docs = documents(spark, rows).selectExpr("*", "99L AS n_chars")
    deduplicated_docs = deduplicate_substrings(docs, 8)
    assert deduplicated_docs.dtypes == docs.dtypes
    expected = [(1, "xx", 2), (2, "yy", 2), (4, None, 99), (5, "z", 99)]
    assert (
        collect_sorted_rows(deduplicated_docs.select("doc_id", "text", "n_chars"))
        == expected
    )


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
