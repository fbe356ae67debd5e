"""Executor-side helpers for working with Arrow batches as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slipbook.tasks import Batches


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most `max_bytes` of `column`, not counting its first row."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy())
            split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by the numeric `key`."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if any(batch.num_rows for batch in pending):
        yield pa.concat_batches(pending)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the n + 1 offsets delimiting them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive `offsets`."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray, is_segment_start: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split concatenated texts before each flagged byte and dictionary-encode the segments.

    Returns the segments in order and the n + 1 offsets delimiting each text's segments.
    """
    is_boundary = np.append(is_segment_start, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, bounds).dictionary_encode(), np.searchsorted(
        bounds, offsets
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n lengths to n + 1 cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]
