"""Tests for SimHash deduplication against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from slipbook.llm import golay
from slipbook.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import documents, make_edge_case_rows, generate_text


def make_bitmask(bits) -> int:
    return sum(1 << bit for bit in bits)


MASKS_UP_TO_TWO_BITS = [
    make_bitmask(bits) for n in range(3) for bits in combinations(range(64), n)
]


def compute_reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs_brute_force(fingerprints, max_distance: int = 2) -> list[tuple]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_fingerprints_within_two_bits_share_an_lsh_key():
    rng = random.Random(0)
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        fingerprints = np.array(
            [centre ^ mask for mask in MASKS_UP_TO_TWO_BITS], np.uint64
        )
        row_indices, keys = golay.compute_lsh_keys(fingerprints.view(np.int64))
        assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
            fingerprints
        )
        assert np.bincount(row_indices).max() <= 33


@pytest.mark.parametrize("max_distance", [1, 2])
def test_edges_yield_same_components_as_brute_force(spark, max_distance):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        centre ^ make_bitmask(rng.sample(range(0, 64, 2), 3)) for _ in range(900)
    ]
    for _ in range(200):
        chain.append(chain[-1] ^ make_bitmask(rng.sample(range(64), rng.randint(1, 3))))
    fingerprints = (
        np.unique(np.array(cluster + chain, np.uint64)).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = build_fingerprint_edges(fingerprints_df, max_distance).collect()
    assert find_reference_components(fingerprints, edges) == find_reference_components(
        fingerprints, find_near_pairs_brute_force(fingerprints, max_distance)
    )


def make_near_duplicates() -> list[tuple]:
    text = generate_text(10, 1500).upper()
    return [(100 + i, f"{text} {generate_text(i, i % 12)}") for i in range(40)] + [
        (None, text)
    ]


def cluster_brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [
        np.uint64(compute_reference_simhash(text)).view(np.int64).item()
        for _, text in rows
    ]
    components = find_reference_components(
        fingerprints, find_near_pairs_brute_force(fingerprints)
    )
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    expected = cluster_brute_force(rows)
    assert len({fp for _, fp, component in expected if component == 100}) > 3
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows)).collect(), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows()[:-1] + make_near_duplicates()
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    min_doc_ids = {fp: component for _, fp, component in cluster_brute_force(rows)}
    groups = set(
        find_reference_components(
            min_doc_ids, find_near_pairs_brute_force(min_doc_ids)
        ).values()
    )
    assert_same_rows(
        collect_sorted_rows(deduplicated_df.select("doc_id")),
        [(min_doc_ids[min(group)],) for group in groups],
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
