"""Tests for tokenization and packing against the reference tokenizer and a naive bin packer."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slipbook.llm.packing import OpenBins, pack_documents, assemble_sequences
from slipbook.llm.tokenizer import BytePairEncoder
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "a",
    "The",
    "é",
    "×",
    "я",
    "漢",
    "7",
    "<|endoftext|>",
    " ",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_batch_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts), end_id=0)
    encoded = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert encoded == [plain_ids(text) + [0] for text in texts]


def test_special_token_literal_is_encoded_as_text_by_default(spark):
    encoder = BytePairEncoder(spark)
    ids, _ = encoder.encode(pa.array(["<|endoftext|>"]), end_id=0)
    assert encoder.special_ids["<|endoftext|>"] not in ids


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_open_bins_use_best_fit_and_evict_fullest_bin(lengths, max_open_bins):
    bins, fill_levels = OpenBins(20, max_open_bins), []
    for length in lengths:
        best_fill = max(
            (fill for fill in fill_levels if fill + length <= 20), default=0
        )
        if best_fill or len(fill_levels) == max_open_bins:
            fill_levels.remove(best_fill or max(fill_levels))
        fill_levels += [best_fill + length] * (best_fill + length < 20)
        assert bins.place(length)[1] == best_fill
        assert bins.open_count == len(fill_levels) <= max_open_bins


def test_packs_edge_case_rows_without_token_loss_or_gaps(spark, encoder, plain_ids):
    rows = make_edge_case_rows() + [(20 + n, " a" * n) for n in (126, 127, 128, 255)]
    packed_df = pack_documents(
        documents(spark, rows), encoder, capacity=128, open_bins=3
    )
    pieces = packed_df.collect()

    expected = []
    for doc_id, text in rows:
        ids = plain_ids(text) + [0]
        boundaries = [0, *range((len(ids) - 1) % 128 + 1, len(ids) + 1, 128)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            expected.append((doc_id, piece, start, end - start, token_bytes))
    assert_same_rows([(*piece[:4], piece.ids) for piece in pieces], expected)

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset * 4 == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 128 * 4
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_overhead_is_below_one_percent(spark, encoder):
    rng = random.Random(0)
    rows = [(i, generate_text(i, int(rng.lognormvariate(5, 1)))) for i in range(1500)]
    pieces = (
        pack_documents(documents(spark, rows, partitions=40), encoder)
        .drop("ids")
        .collect()
    )
    min_sequences = sum(piece.length for piece in pieces) / 2048
    assert len({piece.sequence_id for piece in pieces}) < 1.01 * min_sequences


def test_empty_table(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).count() == 0
