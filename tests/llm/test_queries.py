"""Tests for the full-table queries on the sample corpus against brute-force implementations."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from slipbook.llm import queries
from slipbook.llm.corpus import read_corpus_table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.test_decontamination import find_contamination_brute_force
from tests.llm.test_repeats import remove_repeats_brute_force
from tests.llm.test_simhash import cluster_brute_force


@pytest.fixture(scope="module")
def rows(spark, medium_dir) -> list[tuple]:
    return collect_sorted_rows(
        read_corpus_table(spark, medium_dir, "documents").select("doc_id", "text")
    )


def test_repeated_passages(spark, medium_dir, rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in remove_repeats_brute_force(rows, 200)
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, medium_dir)) == expected


def test_near_duplicates(spark, medium_dir, rows):
    cluster_assignments = cluster_brute_force(rows)
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component)
        for doc_id, fingerprint, component in cluster_assignments
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, medium_dir)) == expected


def test_benchmark_leaks(spark, medium_dir, rows):
    items = collect_sorted_rows(read_corpus_table(spark, medium_dir, "benchmark"))
    leaks = queries.benchmark_leaks(spark, medium_dir).collect()
    assert leaks
    assert_same_rows(leaks, find_contamination_brute_force(rows, items, "0.8"))


def test_packed_pieces(spark, medium_dir, rows, plain_ids):
    tokens_by_doc = {
        doc_id: np.array(plain_ids(text) + [0], "<u4") for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) < 1.005 * n_tokens / 2048


def test_balanced_shards(spark, medium_dir, rows):
    assignments = queries.balanced_shards(spark, medium_dir).orderBy("doc_id").collect()
    texts = [(text or "").encode() for _, text in rows]
    assert [row[1:3] for row in assignments] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in assignments)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 16) <= max_doc_size
        for shard in range(16)
    )
