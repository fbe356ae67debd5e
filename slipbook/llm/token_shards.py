"""Writes a corpus as binary token shards, pre-shuffled into training order.

The output directory contains `shard-NNNNNN.bin` files of fixed-length sequences, a Parquet `index`,
and `manifest.json`, which is written last as the commit marker. Slot s starts at byte offset
`(s % sequences_per_shard) * stride` of shard `s // sequences_per_shard`, so a trainer can read
sequentially and resume from any slot with a single seek.
"""

import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipbook.folders import Folder
from slipbook.llm.batches import (
    to_binary_array,
    split_batches_by_size,
    enumerate_runs,
    flatten_to_bytes,
    lengths_to_offsets,
)
from slipbook.llm.corpus import text_or_empty
from slipbook.llm.feistel import FeistelPermutation
from slipbook.llm.tokenizer import BATCH_BYTES, BytePairEncoder
from slipbook.scratch import workspace, write_and_reread
from slipbook.tasks import Batches, map_batches, iter_records, get_shuffle_partitions

MANIFEST_FILE = "manifest.json"
END_OF_TEXT = "<|endoftext|>"

_TOKENS_SCHEMA = "doc_id long, part int, end long, ids binary"
_PIECES_SCHEMA = "slot long, sequence long, position long, doc_id long, ids binary"
_INDEX_SCHEMA = (
    "slot long, sequence long, shard long, byte_offset long, n_tokens long, crc32 long, "
    "doc_ids array<long>"
)
_INDEX_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(
        ["slot", "sequence", "shard", "byte_offset", "n_tokens", "crc32"], pa.int64()
    )
    | {"doc_ids": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class ShardLayout:
    """Manifest metadata that a reader needs to locate and decode a slot."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files; only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_token_shards(
    docs: DataFrame,
    encoder: BytePairEncoder,
    output_dir: str,
    *,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 3,
) -> DataFrame:
    """Tokenize `docs`, shuffle the sequences with seed `key`, and write them to a new `output_dir`.

    Documents are terminated with the end-of-text token, concatenated in id order and split into
    sequences; the last sequence is padded with that token. A Feistel permutation assigns each
    sequence a slot, so the output depends only on the rows and the key, not on partitioning or
    retries. Each task writes contiguous slot ranges. Shards are written in up to `waves` passes, so
    that only one pass's tokens are in shuffle files at a time.

    Returns the stored index, one row per sequence: `slot`, `sequence` (index before shuffling),
    `shard`, `byte_offset`, `n_tokens` (excluding padding), `crc32` of its bytes, and `doc_ids`.
    Null or empty text produces only the end-of-text token. Null ids sort first, ties on id are
    broken by text hash, and duplicate rows are preserved. Empty input produces a manifest and no
    shards.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    spark = docs.sparkSession
    folder = Folder(spark, output_dir)
    if folder.names():
        raise FileExistsError(f"{folder.uri} is not empty")
    dtype = "<u2" if encoder.vocabulary_size <= 1 << 16 else "<u4"
    end_id = encoder.special_ids[END_OF_TEXT]

    with workspace(spark) as checkpoint, folder.temporary_child(
        ".drafts"
    ) as staging_dir:
        staging_dir.create()
        filesystem, staging_path = staging_dir.for_python()
        tokenize = partial(_tokenize, encoder=encoder, end_id=end_id, dtype=dtype)
        tokens = checkpoint(
            map_batches(_sort_by_doc_id(docs), tokenize, _TOKENS_SCHEMA)
        )
        partition_offsets = _compute_partition_offsets(tokens)
        n_tokens = int(partition_offsets[-1])
        layout = ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, dtype, end_id, key
        )
        for wave, shards in enumerate(_shard_ranges(layout.n_shards, waves)):
            split = partial(
                _split_into_slots,
                part_starts=partition_offsets,
                layout=layout,
                shards=shards,
            )
            chunks = _repartition_by_slot_range(
                map_batches(tokens, split, _PIECES_SCHEMA), layout, shards
            )
            write = partial(
                _write_shards, files=filesystem, drafts=staging_path, layout=layout
            )
            write_and_reread(
                map_batches(chunks, write, _INDEX_SCHEMA),
                f"{output_dir}/index/wave={wave}",
            )
    folder.create_text(MANIFEST_FILE, json.dumps(asdict(layout), indent=2))
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{output_dir}/index").drop("wave")


def read_sequences(folder_uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences from a committed directory in training order, starting at `first_slot`."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    with filesystem.open_input_stream(f"{folder}/{MANIFEST_FILE}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    slots = range(first_slot, layout.n_sequences)
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.sequences_per_shard
    ):
        with filesystem.open_input_file(f"{folder}/{shard_name(shard)}") as file:
            file.seek(
                max(0, first_slot - shard * layout.sequences_per_shard) * layout.stride
            )
            for _ in shard_slots:
                yield np.frombuffer(file.read(layout.stride), layout.dtype)


def shard_name(shard: int) -> str:
    """Return the file name for a shard."""
    return f"shard-{shard:06d}.bin"


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    return (
        docs.select(F.col("doc_id").cast("long"), text_or_empty())
        .repartitionByRange(get_shuffle_partitions(docs.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
    )


def _tokenize(
    batches: Batches, encoder: BytePairEncoder, end_id: int, dtype: str
) -> Batches:
    """Yield each document's token ids and its end offset, in tokens, within the partition."""
    token_offset = 0
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": batch["part"],
                "end": token_offset + offsets[1:],
                "ids": to_binary_array(token_ids.astype(dtype), offsets),
            }
        )
        token_offset += len(token_ids)


def _compute_partition_offsets(tokens: DataFrame) -> np.ndarray:
    """Return each shuffle partition's starting token offset, followed by the total token count.

    Only one value per partition is collected to the driver.
    """
    token_counts = np.zeros(get_shuffle_partitions(tokens.sparkSession), np.int64)
    for partition_id, n_tokens in tokens.groupBy("part").agg(F.max("end")).collect():
        token_counts[partition_id] = n_tokens
    return lengths_to_offsets(token_counts)


def _shard_ranges(n_shards: int, waves: int) -> list[range]:
    shards = range(max(n_shards, 1))
    shards_per_wave = -(-len(shards) // waves)
    return [
        shards[start : start + shards_per_wave] for start in shards[::shards_per_wave]
    ]


def _split_into_slots(
    batches: Batches, part_starts: np.ndarray, layout: ShardLayout, shards: range
) -> Batches:
    """Split documents at sequence boundaries and keep the chunks assigned to `shards`."""
    sequence_length = layout.sequence_length
    permutation = FeistelPermutation(layout.n_sequences, layout.key)
    for batch in split_batches_by_size(batches, "ids", BATCH_BYTES):
        data, offsets = flatten_to_bytes(batch["ids"])
        token_ids = data.view(layout.dtype)
        doc_ends = part_starts[batch["part"].to_numpy()] + batch["end"].to_numpy()
        doc_starts = doc_ends - np.diff(offsets) // token_ids.itemsize
        row_indices, chunk_indices = enumerate_runs(
            (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
        )
        sequence = doc_starts[row_indices] // sequence_length + chunk_indices
        chunk_starts = np.maximum(doc_starts[row_indices], sequence * sequence_length)
        chunk_ends = np.minimum(doc_ends[row_indices], (sequence + 1) * sequence_length)
        slot = permutation.forward(sequence)
        shard = slot // layout.sequences_per_shard
        chunks = {
            "slot": slot,
            "sequence": sequence,
            "position": chunk_starts % sequence_length,
            "doc_id": batch["doc_id"].take(row_indices),
            "ids": to_binary_array(
                token_ids, lengths_to_offsets(chunk_ends - chunk_starts)
            ),
        }
        yield pa.record_batch(chunks).filter(
            (shard >= shards.start) & (shard < shards.stop)
        )


def _repartition_by_slot_range(
    chunks: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Range-partition chunks on shard boundaries. Slots are dense, so no sampling is needed."""
    n_partitions = min(len(shards), get_shuffle_partitions(chunks.sparkSession))
    partition_id = ((F.col("shard") - shards.start) * n_partitions / len(shards)).cast(
        "int"
    )
    return (
        chunks.withColumn("shard", F.floor(F.col("slot") / layout.sequences_per_shard))
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("slot", "position")
    )


def _write_shards(
    batches: Batches, files: FileSystem, drafts: str, layout: ShardLayout
) -> Batches:
    """Write each shard to a staging file, rename it once complete, and yield its index rows.

    Retries are idempotent: they overwrite the shard with identical bytes.
    """
    chunks = iter_records(split_batches_by_size(batches, "ids", BATCH_BYTES))
    for shard, shard_chunks in groupby(chunks, itemgetter("shard")):
        staging_path = f"{drafts}/{uuid.uuid4().hex}"
        with files.open_output_stream(staging_path, buffer_size=1 << 20) as file:
            index_rows = [
                _write_sequence(file, sequence, layout)
                for _, sequence in groupby(shard_chunks, itemgetter("slot"))
            ]
        files.move(staging_path, f"{posixpath.dirname(drafts)}/{shard_name(shard)}")
        yield pa.RecordBatch.from_pylist(index_rows, _INDEX_ARROW_SCHEMA)


def _write_sequence(
    file: pa.NativeFile, sequence: Iterable[dict], layout: ShardLayout
) -> dict:
    chunks = list(sequence)
    token_ids = np.frombuffer(b"".join(chunk["ids"] for chunk in chunks), layout.dtype)
    padded = np.full(layout.sequence_length, layout.end_id, layout.dtype)
    padded[: len(token_ids)] = token_ids
    index_row = {name: chunks[0][name] for name in ("slot", "sequence", "shard")} | {
        "byte_offset": file.tell(),
        "n_tokens": len(token_ids),
        "crc32": zlib.crc32(padded),
        "doc_ids": [chunk["doc_id"] for chunk in chunks],
    }
    file.write(padded)
    return index_row
