"""Detects benchmark contamination in training documents using only DataFrame functions.

A short item inside a long document has a Jaccard similarity near zero, so matching uses containment
(Broder, "On the resemblance and containment of documents", 1997): the fraction of an item's
bottom-k MinHash signature found in a document estimates the fraction of its shingles found there.
As in LSH Ensemble (Zhu et al., 2016), the indexed sets are partitioned by size and each partition
is tuned by its upper bound. Here the signature is longer than the number of missing shingles
allowed in a match, so there are no false negatives. Candidates are then verified against the actual
shingles.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipbook.llm.corpus import document_key, let, text_or_empty, word_ngrams
from slipbook.operators.joins import never_broadcast, clear_partitioning
from slipbook.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MAX_BROADCAST_BYTES = 32 << 20

# Minimum number of signature hashes a document must match, if the item has that many.
_MIN_MATCHING_HASHES = 3
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_ROW_OVERHEAD_BYTES = 96

JoinHint = Callable[[DataFrame], DataFrame]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find document-item pairs that share at least `min_containment` of the item's shingles.

    `benchmark` has `item_id` and `text` columns. Returns `doc_id`, `item_id`, `n_shingles` (the
    item's distinct shingles), `n_shared` (those also in the document) and their ratio,
    `containment`. Words are lowercased alphanumeric runs, so matching ignores case, punctuation and
    line breaks.

    A text with fewer than `shingle_words` words is a single shingle, so such an item only matches
    documents with exactly those words. This prevents an answer like "yes" from flagging the whole
    corpus. Texts without words never match. Duplicate rows in either table do not produce duplicate
    pairs. The index is broadcast if its estimated size is at most `max_broadcast_bytes` and
    shuffled otherwise, with identical results.
    """
    leaks = _find_leaks_by_key(
        docs, benchmark, shingle_words, min_containment, max_broadcast_bytes
    )
    item_ids = benchmark.select(_item_key().alias("item"), "item_id").distinct()
    containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    return leaks.join(clear_partitioning(item_ids), "item").select(
        "key.doc_id",
        "item_id",
        F.col("n_shingles").cast("long"),
        "n_shared",
        containment,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the documents flagged by `find_leaks` and return the remaining rows unchanged."""
    leaks = _find_leaks_by_key(
        docs, benchmark, shingle_words, min_containment, MAX_BROADCAST_BYTES
    )
    contaminated_keys = _select_document_keys(leaks, MAX_BROADCAST_BYTES)
    return docs.join(
        contaminated_keys, document_key(docs) == contaminated_keys["key"], "left_anti"
    )


def _find_leaks_by_key(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    max_broadcast_bytes: int,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_containment in (0, 1]"
        )
    items = materialize(_build_item_signatures(benchmark, width, threshold))
    shingle_bytes = F.octet_length(F.array_join("shingles", "")).cast("long")
    index_bytes, max_hash = items.agg(
        F.sum(shingle_bytes + F.col("n_shingles").cast("long") * _ROW_OVERHEAD_BYTES),
        F.max(F.array_max("signature")),
    ).first()
    hint = F.broadcast if (index_bytes or 0) <= max_broadcast_bytes else never_broadcast

    texts = docs.select(document_key(docs).alias("key"), "text")
    pairs = materialize(
        _find_candidate_pairs(
            _build_document_sketches(texts, width, max_hash), items, hint
        )
    )
    candidate_docs = texts.join(
        _select_document_keys(pairs, max_broadcast_bytes), "key", "left_semi"
    )
    return _verify_candidates(pairs, candidate_docs, items, width, hint)


def _build_item_signatures(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Build each distinct item's shingles and a bottom-k signature, with k set by size partition."""

    def max_missing(size: Column) -> Column:
        return (size - F.ceil(size * F.lit(threshold).cast("decimal(10,9)"))).cast(
            "int"
        )

    size = F.col("n_shingles")
    upper_bound = F.pow(F.lit(2), F.ceil(F.log2(size))).cast("long")
    hashes = F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    return (
        benchmark.select(_item_key().alias("item"), "text")
        .dropDuplicates(["item"])
        .select("item", F.array_distinct(_shingles(width)).alias("shingles"))
        .withColumn("n_shingles", F.size("shingles"))
        .where(size > 0)
        .withColumn("may_lack", max_missing(size))
        .withColumn(
            "signature",
            F.slice(hashes, 1, max_missing(upper_bound) + _MIN_MATCHING_HASHES),
        )
    )


def _build_document_sketches(
    texts: DataFrame, width: int, max_hash: int | None
) -> DataFrame:
    """Return each document's shingle hashes up to `max_hash`, the largest in any signature."""
    hashes = F.transform(_shingles(width), lambda shingle: F.xxhash64(shingle))
    sketch = F.array_distinct(F.filter(hashes, lambda value: value <= F.lit(max_hash)))
    return texts.select("key", F.explode(sketch).alias("min_hash"))


def _find_candidate_pairs(
    sketches: DataFrame, items: DataFrame, hint: JoinHint
) -> DataFrame:
    min_matches = (F.size("signature") - F.col("may_lack")).alias("needed")
    index = items.select("item", min_matches, F.explode("signature").alias("min_hash"))
    return (
        sketches.join(hint(index), "min_hash")
        .groupBy("key", "item", "needed")
        .count()
        .where(F.col("count") >= F.col("needed"))
        .select("key", "item")
    )


def _verify_candidates(
    pairs: DataFrame, docs: DataFrame, items: DataFrame, width: int, hint: JoinHint
) -> DataFrame:
    """Count shared shingles with a join, so a document with many candidates is shingled once."""
    item_shingles = items.select(F.explode("shingles").alias("shingle")).distinct()
    doc_shingles = docs.select(
        "key", F.explode(F.array_distinct(_shingles(width))).alias("shingle")
    )
    doc_shingles = (
        doc_shingles.join(hint(clear_partitioning(item_shingles)), "shingle")
        .select("key", "shingle")
        .distinct()
    )
    return (
        pairs.join(hint(items.drop("signature")), "item")
        .select(
            "key",
            "item",
            "n_shingles",
            "may_lack",
            F.explode("shingles").alias("shingle"),
        )
        .join(never_broadcast(doc_shingles), ["key", "shingle"])
        .groupBy("key", "item", "n_shingles", "may_lack")
        .agg(F.count("*").alias("n_shared"))
        .where(F.col("n_shared") >= F.col("n_shingles") - F.col("may_lack"))
    )


def _select_document_keys(pairs: DataFrame, max_broadcast_bytes: int) -> DataFrame:
    """Return the distinct document keys, broadcast when small enough to avoid shuffling text."""
    keys = materialize(pairs.select("key").distinct())
    can_broadcast = keys.count() * _ROW_OVERHEAD_BYTES <= max_broadcast_bytes
    return F.broadcast(keys) if can_broadcast else never_broadcast(keys)


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _item_key() -> Column:
    """Hash the normalized text so that items with the same words are deduplicated for matching."""
    return F.unhex(F.sha2(F.array_join(_extract_words(), " "), 256))


def _shingles(width: int) -> Column:
    def build_shingles(words: Column) -> Column:
        is_short = F.size(words).between(1, width - 1)
        single_shingle = F.array(F.array_join(words, " "))
        return F.when(is_short, single_shingle).otherwise(word_ngrams(words, width))

    return let(_extract_words(), build_shingles)
