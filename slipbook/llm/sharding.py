"""Partitions documents into byte-balanced shards using histogram sort (Kale and Krishnan, 1993).

Sampled splitters only approximately balance row counts and ignore byte sizes. Instead, this module
counts the exact bytes and rows below candidate keys across all partitions, and refines the
candidates until every splitter is within tolerance of its target. Rows are then shuffled once.

The sort key is the text hash followed by the id, in hexadecimal. The candidates within a key range
are the prefixes two digits longer than the range's common prefix.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipbook.llm.corpus import text_or_empty, unique_column_name
from slipbook.scratch import workspace
from slipbook.tasks import get_shuffle_partitions

TOLERANCE = 0.002

_HASH_DIGITS = 16
_PROBE_DIGITS = 2
_UPPER_BOUND_SENTINEL = "~"


@dataclass(frozen=True, order=True)
class Splitter:
    """A partition boundary, with the exact row and byte counts of all smaller keys."""

    rows_below: int
    bytes_below: int
    key: str


@dataclass(frozen=True)
class _KeyRange:
    """An inclusive range from `start.key` to `last_key`. Both keys exist in the data."""

    start: Splitter
    last_key: str
    rows: int
    size: int

    @property
    def end(self) -> Splitter:
        rows_below = self.start.rows_below + self.rows
        bytes_below = self.start.bytes_below + self.size
        return Splitter(rows_below, bytes_below, self.last_key + _UPPER_BOUND_SENTINEL)

    @property
    def shared_digits(self) -> int:
        return len(commonprefix([self.start.key, self.last_key]))


def assign_shards(
    docs: DataFrame, shards: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus one), `shard` and `slot` (zero-based row number in the shard).

    Each boundary deviates from its target by at most `tolerance` times the shard size or half the
    largest document, whichever is greater. Identical texts share a shard unless that would violate
    this bound, in which case they are split by id. Rows with the same id and text are never split.
    Null text has size 1, and a null id sorts as 0. Existing columns with these names are replaced.

    Shards are subdivided into partitions so that a low shard count does not limit parallelism.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    spark = docs.sparkSession
    partitions_per_shard = math.ceil(get_shuffle_partitions(spark) / shards)
    n_partitions = shards * partitions_per_shard
    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "part")
    size = F.octet_length(text_or_empty()).cast("long") + 1
    keyed_docs = docs.withColumns({key_col: _sort_key(), "size": size})
    with workspace(spark) as checkpoint:
        sizes = checkpoint(keyed_docs.select(F.col(key_col).alias("key"), "size"))
        splitters = find_splitters(
            sizes, n_partitions, min(tolerance * partitions_per_shard, 0.25)
        )

    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        rows_below[i] - rows_below[i - i % partitions_per_shard]
        for i in range(n_partitions)
    ]
    row_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    )
    return (
        keyed_docs.withColumn(
            partition_col,
            _bisect_right([splitter.key for splitter in splitters], F.col(key_col)),
        )
        .repartitionById(n_partitions, partition_col)
        .withColumn("shard", (F.col(partition_col) / partitions_per_shard).cast("int"))
        .withColumn(
            "slot", F.get(F.lit(slot_offsets), partition_col).cast("long") + row_index
        )
        .drop(key_col, partition_col)
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int) -> None:
    """Write `docs` as Parquet to a new `output_dir`, partitioned as `output_dir/shard=N`."""
    assign_shards(docs, shards).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def find_splitters(
    sizes: DataFrame, n_partitions: int, tolerance: float
) -> list[Splitter]:
    """Find the `n_partitions - 1` splitters that balance (`key`, `size`) rows by total size.

    `tolerance` is a fraction of the target partition size. Each pass collects at most 256
    histogram buckets per unresolved splitter.
    """
    stats = sizes.agg(*_key_range_aggregates(), F.max("size").alias("largest")).first()
    if not stats.rows:
        return [Splitter(0, 0, "")] * (n_partitions - 1)
    tolerance_bytes = tolerance * stats.size / n_partitions
    key_ranges = [
        _KeyRange(
            Splitter(0, 0, stats.first_key), stats.last_key, stats.rows, stats.size
        )
    ]
    targets = [stats.size * i / n_partitions for i in range(1, n_partitions)]
    splitters = []
    while True:
        unresolved: dict[float, _KeyRange] = {}
        for target in targets:
            insertion_point = bisect_right(
                key_ranges, target, key=attrgetter("start.bytes_below")
            )
            key_range = key_ranges[insertion_point - 1]
            nearest = min(
                key_range.start,
                key_range.end,
                key=lambda bound: abs(bound.bytes_below - target),
            )
            has_single_hash = key_range.shared_digits >= _HASH_DIGITS
            max_error = (
                max(tolerance_bytes, stats.largest / 2)
                if has_single_hash
                else tolerance_bytes
            )
            if (
                abs(nearest.bytes_below - target) <= max_error
                or key_range.start.key == key_range.last_key
            ):
                splitters.append(nearest)
            else:
                unresolved[target] = key_range
        if not unresolved:
            return sorted(splitters)
        targets = list(unresolved)
        key_ranges = list(
            _refine_key_ranges(sizes, list(dict.fromkeys(unresolved.values())))
        )


def _refine_key_ranges(
    sizes: DataFrame, key_ranges: list[_KeyRange]
) -> Iterator[_KeyRange]:
    """Split each of the sorted `key_ranges` into subranges by grouping on a longer key prefix."""
    key, range_index = F.col("key"), F.col("interval")
    last_key = F.get(
        F.lit([key_range.last_key for key_range in key_ranges]), range_index
    )
    prefix_length = F.get(
        F.lit([key_range.shared_digits for key_range in key_ranges]), range_index
    )
    histogram = (
        sizes.withColumn(
            "interval",
            _bisect_right([key_range.start.key for key_range in key_ranges], key) - 1,
        )
        .where(key <= last_key)
        .groupBy("interval", F.left(key, prefix_length + _PROBE_DIGITS).alias("probe"))
        .agg(*_key_range_aggregates())
    )
    for index, buckets in groupby(sorted(histogram.collect()), attrgetter("interval")):
        lower_bound = key_ranges[index].start
        for bucket in buckets:
            start = Splitter(
                lower_bound.rows_below, lower_bound.bytes_below, bucket.first_key
            )
            subrange = _KeyRange(start, bucket.last_key, bucket.rows, bucket.size)
            lower_bound = subrange.end
            yield subrange


def _key_range_aggregates() -> list[Column]:
    return [
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
    ]


def _sort_key() -> Column:
    key_parts = [
        F.xxhash64(text_or_empty()),
        F.zeroifnull(F.col("doc_id").cast("long")),
    ]
    return F.concat(*(F.lpad(F.hex(part), _HASH_DIGITS, "0") for part in key_parts))


def _bisect_right(bounds: list[str], key: Column) -> Column:
    """Count the sorted `bounds` that are less than or equal to `key`, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.split(F.lit(",".join(bounds)), ",")
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return count + F.when(
            F.get(bounds_array, count + step - 1) <= key, step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance)
