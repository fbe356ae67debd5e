"""Packs documents into training sequences by bounded-space online best fit.

The algorithm follows Csirik and Johnson, "Bounded space on-line bin packing: best is better than
first" (2001). It needs no global state, so each task packs its own partition and tokens are never
shuffled.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipbook.llm.batches import (
    to_binary_array,
    split_batches_by_size,
    enumerate_runs,
    lengths_to_offsets,
)
from slipbook.llm.corpus import text_or_empty
from slipbook.llm.tokenizer import BATCH_BYTES, BytePairEncoder
from slipbook.tasks import Batches, map_batches

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"
_SEQUENCES_PER_STREAM = 1 << 36


class OpenBins:
    """Tracks at most `limit` partially filled sequences, indexed by free space.

    Bit f of the bitset is set while any bin has f free slots, so both the best-fit bin and the
    fullest bin can be found with a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.open_count = self.started_count = 0
        self._bitset = 0
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin and return the bin id and the offset within it.

        If no bin fits, open a new one, first closing the fullest bin if `limit` has been reached.
        """
        candidate_bits = self._bitset >> length
        if candidate_bits:
            free_space = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if self.open_count == self.limit:
                self._take(_lowest_set_bit(self._bitset))
            bin_id = self.started_count
            free_space = self.capacity
            self.started_count += 1
        if free_space > length:
            self._file(bin_id, free_space - length)
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open_count -= 1
        return bins.pop()

    def _file(self, bin_id: int, free_space: int) -> None:
        self._by_free_space[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self.open_count += 1


def pack_documents(
    docs: DataFrame,
    encoder: BytePairEncoder,
    *,
    capacity: int = 2048,
    open_bins: int = 4096,
    end_id: int = 0,
) -> DataFrame:
    """Pack documents, each terminated by `end_id`, into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split: the first piece holds the remainder and the
    rest are full. Returns one row per piece: `doc_id`, `piece` (zero-based), `start` in the
    document, `length`, `sequence_id`, `offset` in the sequence (contiguous from 0), and `ids` as
    little-endian uint32.

    Each partition is an independent stream with at most `open_bins` open bins. Small partitions are
    coalesced because every stream ends with a partially filled sequence. Within a batch, pieces are
    placed longest first, with ties broken by id. Null or empty text yields one piece containing
    only `end_id`. Rows are not deduplicated.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    partitioned_df = (
        texts_df.coalesce(math.ceil(total_bytes / BATCH_BYTES))
        # Row order must be deterministic across task retries.
        .sortWithinPartitions("doc_id", "text").withColumn(
            "stream", F.spark_partition_id()
        )
    )
    pack = partial(
        _pack_batches,
        encoder=encoder,
        capacity=capacity,
        open_bins=open_bins,
        end_id=end_id,
    )
    return map_batches(partitioned_df, pack, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate `pieces` into one row per sequence: `sequence_id`, piece `lengths` and `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id", F.col("pieces.length").alias("lengths"), ids.alias("ids")
        )
    )


def _pack_batches(
    batches: Batches,
    encoder: BytePairEncoder,
    capacity: int,
    open_bins: int,
    end_id: int,
) -> Batches:
    bins = OpenBins(capacity, open_bins)
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"], end_id)
        n_extra_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
        row_indices, piece_indices = enumerate_runs(n_extra_pieces + 1)
        ends = remainder[row_indices] + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)

        sort_order = np.argsort(-lengths, kind="stable")
        placements = np.empty((len(lengths), 2), np.int64)
        placements[sort_order] = [
            bins.place(length) for length in lengths[sort_order].tolist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "sequence_id": batch["stream"][0].as_py() * _SEQUENCES_PER_STREAM
                + placements[:, 0],
                "offset": placements[:, 1],
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
        )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
