"""Exact substring deduplication: removes every passage that occurs more than once in a corpus.

A suffix index of the whole corpus would not fit on one machine, so Spark first co-locates candidate
matches, with no false negatives:

1. Split texts into overlapping segments such that equal windows have equal anchors (`anchors`).
   A segment with a unique anchor contains no repeat, so its bytes are never shuffled.
2. Count and deduplicate identical segments. A segment with duplicates is repeated in full.
3. Partition the distinct segments by anchor. Each task computes a Burrows-Wheeler transform (BWT)
   per shard and merges the transforms to find the repeated intervals (`bwt`).
4. Handle skew. At the boundary of a very common passage, one anchor can have arbitrarily many
   distinct segments. Resegment these with longer anchors, which extend past the passage and so
   spread across tasks, then repeat from step 2. The last anchor is the full window, for which
   counting alone is sufficient.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipbook.llm import bwt
from slipbook.llm.anchors import Segmenter, Segments
from slipbook.llm.batches import split_batches_by_size, flatten_to_bytes, rebatch_by_key
from slipbook.llm.corpus import (
    KEY_TYPE,
    document_key,
    let,
    text_or_empty,
    unique_column_name,
)
from slipbook.operators.joins import join_lookup, never_broadcast
from slipbook.scratch import Materializer, materialize, workspace
from slipbook.tasks import Batches, map_batches, estimate_task_count

MIN_REPEAT_BYTES = 200
MAX_SEGMENTS_PER_ANCHOR = 512

_KEY_FIELD = f"key {KEY_TYPE}"
_SEGMENTS_SCHEMA = f"{_KEY_FIELD}, start int, anchor long, bytes binary, copies long"
_SEGMENTS_PER_TASK = 25_000
_SCAN_BATCH_BYTES = 4 << 20
_MERGE_BATCH_BYTES = 4 * bwt.SHARD_SYMBOLS


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return the `key` and maximal (start, end) byte `spans` of each document with repeats.

    A byte is in a span if it is covered by a substring of length `min_bytes` that also occurs
    elsewhere, in the same document or another; occurrences may overlap. `max_segments_per_anchor`
    limits the memory used by a merge and does not affect the result.
    """
    if not 2 <= min_bytes <= bwt.MAX_STRING_BYTES // 2:
        raise ValueError(f"min_bytes must be from 2 to {bwt.MAX_STRING_BYTES // 2}")
    texts = docs.select(document_key(docs).alias("key"), _text_bytes().alias("bytes"))
    initial_length, *longer_lengths = sorted(
        {min_bytes - min_bytes // 2, min_bytes - min_bytes // 16, min_bytes}
    )
    with workspace(docs.sparkSession) as checkpoint:
        with workspace(docs.sparkSession) as checkpoint_temp:
            positions = _find_shared_anchor_positions(
                texts, min_bytes, initial_length, checkpoint_temp
            )
            segments = checkpoint(
                _with_segment_bytes(checkpoint_temp(positions), texts)
            )
        spans, skewed_segments = _compare_segments(
            segments, min_bytes, max_segments_per_anchor, checkpoint
        )
        for anchor_length in longer_lengths:
            if skewed_segments.isEmpty():
                break
            resegment = partial(
                _resegment_batches, window=min_bytes, anchor_length=anchor_length
            )
            segments = checkpoint(
                _with_digest(map_batches(skewed_segments, resegment, _SEGMENTS_SCHEMA))
            )
            new_spans, skewed_segments = _compare_segments(
                segments, min_bytes, max_segments_per_anchor, checkpoint
            )
            spans = spans.union(new_spans)
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        return materialize(
            spans.groupBy("key").agg(
                let(sorted_spans, _merge_adjacent_spans).alias("spans")
            )
        )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, removed `spans` and remaining bytes (`kept`).

    Repeats are detected on the UTF-8 input, and every occurrence is removed, including the first.
    Null text is treated as empty. A duplicate row counts as another occurrence, so both rows lose
    their entire text if it is at least `min_bytes` long.
    """
    docs_with_spans, spans = _join_repeated_spans(
        docs.select("doc_id", "text"), min_bytes
    )
    return docs_with_spans.select(
        "doc_id",
        F.octet_length(_text_bytes()).cast("long").alias("n_bytes"),
        spans.alias("spans"),
        let(_text_bytes(), lambda data: _remove_spans(data, spans))
        .cast("binary")
        .alias("kept"),
    )


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove repeated substrings from `text` and drop documents that become empty as a result.

    Spans are expanded to character boundaries so the text remains valid UTF-8. Rows without
    repeats, including those with null or empty text, are unchanged. Updates `n_chars` if present.
    """
    docs_with_spans, spans = _join_repeated_spans(docs, min_bytes)
    has_repeats = F.size(spans) > 0
    remaining_text = let(
        _text_bytes(),
        lambda data: _remove_spans(data, _align_to_char_boundaries(data, spans)),
    )
    deduplicated = docs_with_spans.where(
        ~has_repeats | (remaining_text != "")
    ).withColumn("text", F.when(has_repeats, remaining_text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduplicated = deduplicated.withColumn(
            "n_chars", F.when(has_repeats, n_chars).otherwise(F.col("n_chars"))
        )
    return deduplicated.drop(*set(deduplicated.columns) - set(docs.columns))


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _join_repeated_spans(docs: DataFrame, min_bytes: int) -> tuple[DataFrame, Column]:
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    repeats = find_repeated_spans(docs, min_bytes).toDF(key_col, spans_col)
    joined = docs.join(
        never_broadcast(repeats), document_key(docs) == repeats[key_col], "left"
    )
    return joined, F.coalesce(spans_col, F.array())


def _find_shared_anchor_positions(
    texts: DataFrame, window: int, anchor_length: int, checkpoint: Materializer
) -> DataFrame:
    """Return, per document, the positions (`places`) of segments with a non-unique anchor."""
    find_positions = partial(
        _find_segment_positions, window=window, anchor_length=anchor_length
    )
    positions = checkpoint(
        map_batches(
            texts, find_positions, f"{_KEY_FIELD}, start int, length int, anchor long"
        )
    )
    shared_anchors = checkpoint(
        positions.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    )
    return (
        join_lookup(positions, shared_anchors, "anchor", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "length", "anchor")).alias("places"))
    )


def _segment_batches(
    batches: Batches, window: int, anchor_length: int
) -> Iterator[tuple[pa.RecordBatch, Segments]]:
    segmenter = Segmenter(window, anchor_length)
    for batch in split_batches_by_size(batches, "bytes", _SCAN_BATCH_BYTES):
        if blocks := list(segmenter.segments(*flatten_to_bytes(batch["bytes"]))):
            yield batch, Segments(*map(np.concatenate, zip(*blocks)))


def _find_segment_positions(
    batches: Batches, window: int, anchor_length: int
) -> Batches:
    for batch, segments in _segment_batches(batches, window, anchor_length):
        yield pa.record_batch(
            {
                "key": batch["key"].take(segments.text),
                "start": segments.start.astype(np.int32),
                "length": segments.length.astype(np.int32),
                "anchor": segments.anchor,
            }
        )


def _resegment_batches(batches: Batches, window: int, anchor_length: int) -> Batches:
    for batch, segments in _segment_batches(batches, window, anchor_length):
        parent_bytes = batch["bytes"].to_pylist()
        segment_bytes = [
            parent_bytes[row][start : start + length]
            for row, start, length, _ in zip(*segments)
        ]
        yield pa.record_batch(
            {
                "key": batch["key"].take(segments.text),
                "start": batch["start"].to_numpy()[segments.text]
                + segments.start.astype(np.int32),
                "anchor": segments.anchor,
                "bytes": pa.array(segment_bytes, pa.binary()),
                "copies": batch["copies"].take(segments.text),
            }
        )


def _with_segment_bytes(positions: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_segments(data: Column) -> Column:
        return F.transform(
            F.sort_array("places"),
            lambda pos: pos.withField(
                "bytes", F.substring(data, pos["start"] + 1, pos["length"])
            ),
        )

    joined = texts.join(never_broadcast(positions), "key")
    copy_count = F.lit(1).cast("long").alias("copies")
    return _with_digest(
        joined.select(
            "key", F.inline(let(F.col("bytes"), extract_segments)), copy_count
        )
    )


def _with_digest(segments: DataFrame) -> DataFrame:
    """Add `end` and a `digest` (SHA-256 truncated to 128 bits) for equality comparisons."""
    digest = F.unhex(F.substring(F.sha2("bytes", 256), 1, 32))
    end = F.col("start") + F.length("bytes")
    return segments.drop("length").withColumns({"end": end, "digest": digest})


def _compare_segments(
    segments: DataFrame, window: int, max_per_anchor: int, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated spans and the distinct segments whose anchors are too skewed to merge."""
    n_tasks = estimate_task_count(
        segments.sparkSession, segments.count(), _SEGMENTS_PER_TASK
    )
    with workspace(segments.sparkSession) as checkpoint_temp:
        distinct_segments = checkpoint_temp(
            _count_distinct_segments(segments).coalesce(n_tasks)
        )
        duplicate_digests = distinct_segments.where(F.col("copies") > 1).select(
            "digest"
        )
        duplicate_spans = join_lookup(
            segments.where(F.col("copies") == 1),
            duplicate_digests,
            "digest",
            "left_semi",
        )
        duplicate_spans = checkpoint(
            duplicate_spans.select("key", "start", "end").coalesce(n_tasks)
        )

        anchor_counts = (
            distinct_segments.groupBy("anchor").count().where(F.col("count") > 1)
        )
        anchor_counts, is_skewed = (
            checkpoint_temp(anchor_counts.coalesce(n_tasks)),
            F.col("count") > max_per_anchor,
        )
        mergeable = join_lookup(
            distinct_segments, anchor_counts.where(~is_skewed), "anchor", "left_semi"
        )
        bwt_spans = checkpoint(
            _find_spans_by_merge(mergeable.coalesce(n_tasks), window, n_tasks)
        )
        skewed_anchors = checkpoint_temp(anchor_counts.where(is_skewed))
        skewed_segments = join_lookup(
            distinct_segments, skewed_anchors, "anchor", "left_semi"
        )
        return duplicate_spans.union(bwt_spans), checkpoint(
            skewed_segments.coalesce(n_tasks)
        )


def _count_distinct_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments and sum `copies`. `key` and `start` are valid only for a single copy."""
    counts = segments.groupBy("anchor", "digest", "bytes").agg(
        F.sum("copies").alias("copies"),
        F.min("key.doc_id").alias("doc_id"),
        F.min("key.text_hash").alias("text_hash"),
        F.min("start").alias("start"),
    )
    return counts.withColumn("key", F.struct("doc_id", "text_hash")).drop(
        "doc_id", "text_hash"
    )


def _find_spans_by_merge(segments: DataFrame, window: int, n_tasks: int) -> DataFrame:
    by_anchor = (
        segments.drop("digest")
        .repartition(n_tasks, "anchor")
        .sortWithinPartitions("anchor")
    )
    return map_batches(
        by_anchor,
        partial(_merge_segment_batches, window=window),
        f"{_KEY_FIELD}, start int, end int",
    )


def _merge_segment_batches(batches: Batches, window: int) -> Batches:
    for batch in rebatch_by_key(
        split_batches_by_size(batches, "bytes", _MERGE_BATCH_BYTES), "anchor"
    ):
        # Shard in document order, so that matching passages are brought together by the BWT merge.
        batch = batch.take(np.argsort(batch["key"].field("text_hash").to_numpy()))
        data, offsets = flatten_to_bytes(batch["bytes"])
        is_repeat = bwt.find_repeat_starts(data, offsets, window)
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        row_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        shift = batch["start"].to_numpy()[row_indices] - offsets[row_indices]
        spans = {
            "key": batch["key"].take(row_indices),
            "start": (run_starts + shift).astype(np.int32),
            "end": (run_ends - 1 + window + shift).astype(np.int32),
        }
        yield pa.record_batch(spans).filter(
            batch["copies"].to_numpy()[row_indices] == 1
        )


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge sorted spans that touch or overlap. As runs of fixed-size windows, they never nest."""

    def has_gap_before(i: Column) -> Column:
        return F.coalesce(
            F.get(spans, i - 1)["end"] < F.get(spans, i)["start"], F.lit(True)
        )

    first_spans = F.filter(spans, lambda _, i: has_gap_before(i))
    last_spans = F.filter(spans, lambda _, i: has_gap_before(i + 1))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.substring(data, start + 1, end - start)
    )
    return F.array_join(gaps.cast("array<string>"), "")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    def is_char_boundary(offset: Column) -> Column:
        return ~F.substring(data, offset + 1, 1).between(b"\x80", b"\xbf")

    def find_boundary(position: Column, direction: int) -> Column:
        candidates = F.array(*(position + direction * step for step in range(4)))
        return F.filter(candidates, is_char_boundary)[0]

    return F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        ),
    )
