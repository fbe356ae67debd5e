"""Groups near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Fingerprints are deduplicated first, so any number of exact duplicates costs a single row. Distinct
fingerprints are bucketed by Golay-code LSH keys (`golay`), candidate pairs are verified by Hamming
distance, and groups are found by running distributed connected components on the resulting edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipbook.llm import golay
from slipbook.llm.batches import rebatch_by_key
from slipbook.llm.corpus import (
    KEY_TYPE,
    document_key,
    text_or_empty,
    unique_column_name,
)
from slipbook.operators.components import with_component
from slipbook.operators.joins import join_lookup, never_broadcast
from slipbook.scratch import materialize
from slipbook.tasks import Batches, map_batches

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_PAIRWISE_BUCKET_SIZE = 32

_SHINGLE_BATCH_SIZE = 1 << 16
_BIT_FLIP_MASKS = np.array([0, *(1 << bit for bit in range(64))], np.uint64)

Pairs = tuple[np.ndarray, np.ndarray]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, 64-bit `fingerprint` (as a long) and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. Null and blank
    texts have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return join_lookup(
        fingerprints, _select_representatives(fingerprints, max_distance), "fingerprint"
    ).select("key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last."""
    key_col = unique_column_name(docs, "key")
    representatives = _select_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representative_keys = never_broadcast(
        representatives.where("is_leader").select(F.col("leader").alias(key_col))
    )
    keyed_docs = docs.withColumn(key_col, document_key(docs)).dropDuplicates([key_col])
    return keyed_docs.join(representative_keys, key_col, "left_semi").drop(key_col)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle
    counts. Text shorter than `shingle_words` words is one shingle; text with no words returns zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + i : start + i + _SHINGLE_BATCH_SIZE] for i in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = golay.MAX_DISTANCE
) -> DataFrame:
    """Build edges (`a`, `b`) between distinct fingerprints that preserve near-duplicate groups.

    An LSH key fixes 45 bits of a neighbour, so bucket size is bounded regardless of corpus size.
    Tasks emit one edge per connected fingerprint rather than all pairs.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    keyed_fingerprints = map_batches(
        fingerprints.select("fingerprint"),
        _generate_bucket_keys,
        "key long, fingerprint long",
    )
    buckets = keyed_fingerprints.repartition("key").sortWithinPartitions("key")
    return map_batches(
        buckets,
        partial(_verify_candidates, max_distance=max_distance),
        "a long, b long",
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["bytes"]
            ]
            signed = np.array(fingerprints, np.uint64).view(np.int64)
            yield pa.record_batch({"key": batch["key"], "fingerprint": signed})

    text_bytes = text_or_empty().cast("binary").alias("bytes")
    texts = docs.select(document_key(docs).alias("key"), text_bytes)
    return materialize(
        map_batches(texts, fingerprint_batches, f"key {KEY_TYPE}, fingerprint long")
    )


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to the key of its group's representative document (`leader`).

    `is_leader` marks the representative's own fingerprint.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    nodes = distinct_fingerprints.withColumnRenamed("fingerprint", "node")
    labelled_nodes = with_component(
        nodes, build_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    representatives = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("first_of_group")
    )
    return join_lookup(labelled_nodes, representatives, "component").select(
        F.col("node").alias("fingerprint"),
        F.col("first_of_group.key").alias("leader"),
        (F.col("first") == F.col("first_of_group")).alias("is_leader"),
    )


def _generate_bucket_keys(batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = golay.compute_lsh_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    for batch in rebatch_by_key(batches, "key"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        a, b = map(
            np.concatenate,
            zip(*_generate_candidate_pairs(batch["key"].to_numpy(), fingerprints)),
        )
        is_match = np.bitwise_count(a ^ b) <= max_distance
        a, b = _to_star_edges(a[is_match], b[is_match])
        yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _generate_candidate_pairs(
    keys: np.ndarray, fingerprints: np.ndarray
) -> Iterator[Pairs]:
    """Yield candidate pairs from rows sorted by key. The pair count is linear in the row count."""
    _, bucket_sizes = np.unique(keys, return_counts=True)
    row_bucket_sizes = np.repeat(bucket_sizes, bucket_sizes)
    yield _pair_by_shared_neighbour(
        np.unique(fingerprints[row_bucket_sizes > MAX_PAIRWISE_BUCKET_SIZE])
    )
    in_small_bucket = (row_bucket_sizes > 1) & (
        row_bucket_sizes <= MAX_PAIRWISE_BUCKET_SIZE
    )
    keys = keys[in_small_bucket]
    fingerprints = fingerprints[in_small_bucket]
    for lag in range(1, row_bucket_sizes[in_small_bucket].max(initial=0)):
        same_key = keys[lag:] == keys[:-lag]
        yield fingerprints[lag:][same_key], fingerprints[:-lag][same_key]


def _pair_by_shared_neighbour(fingerprints: np.ndarray) -> Pairs:
    """Pair each fingerprint with the first fingerprint to generate each of its neighbours.

    Near-duplicate fingerprints are always within one bit of a common value.
    """
    neighbours = (_BIT_FLIP_MASKS[:, None] ^ fingerprints).ravel()
    _, first_indices, inverse = np.unique(
        neighbours, return_index=True, return_inverse=True
    )
    duplicate_indices = np.flatnonzero(
        first_indices[inverse] != np.arange(len(neighbours))
    )
    sources = np.tile(fingerprints, len(_BIT_FLIP_MASKS))
    return (
        sources[duplicate_indices],
        sources[first_indices[inverse[duplicate_indices]]],
    )


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> Pairs:
    """Reduce each connected component to a star graph rooted at its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        lower, higher = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root != root[root]).any():
            root = root[root]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root[is_leaf]]
