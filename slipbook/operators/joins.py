"""Equi-join helpers that let Spark split skewed partitions when one key dominates a table."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipbook.tasks import repartition_across_cores, estimate_task_count

ROWS_PER_TASK = 400_000

_KEY_BUCKETS = 4096
_SHUFFLE_PARTITIONS_UPPER_BOUND = 1 << 24


def clear_partitioning(rows: DataFrame) -> DataFrame:
    """Return `rows` with its output partitioning hidden from the query planner.

    Spark does not split a skewed join that shares its shuffle with an upstream or downstream
    aggregation, so each hot key ends up in one task. Coalescing to more than the current number of
    partitions prevents that shuffle reuse without moving any data.
    """
    return rows.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND)


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Prevent Spark from broadcasting data whose size it underestimates, such as exploded rows."""
    return rows.hint("merge")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup` that was grouped by the join key.

    No join strategy is forced: Spark broadcasts the lookup if it is small enough, and otherwise
    shuffles both sides and splits each hot key across tasks. Downstream steps may reuse that
    shuffle only if `forceOptimizeSkewedJoin` is enabled, which prioritizes skew handling.
    """
    joined = rows.join(clear_partitioning(lookup), on, how)
    force_skew_join = (
        rows.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "true"
    )
    return joined if force_skew_join else clear_partitioning(joined)


def make_partitioner(key: str, *tables: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that repartitions by `key` so aggregations and inner joins share a shuffle.

    The partition count scales with the row count of `tables` to keep partition size bounded. If a
    hot key would overload a task, the function is a no-op: each step then gets its own shuffle,
    which Spark can split.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_KEY_BUCKETS)).alias("bucket")
    buckets = reduce(
        DataFrame.union, (rows.dropna(subset=key).select(bucket) for rows in tables)
    )
    bucket_sizes = [size for _, size in buckets.groupBy("bucket").count().collect()]
    if max(bucket_sizes, default=0) - sum(bucket_sizes) // _KEY_BUCKETS > ROWS_PER_TASK:
        return lambda rows: rows
    num_partitions = estimate_task_count(
        buckets.sparkSession, sum(bucket_sizes), ROWS_PER_TASK
    )
    return lambda rows: rows.repartition(num_partitions, key)


def count_distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate `rows`, recording each row's occurrence count in `copies`."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def join_counted(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner-join two `count_distinct_rows` results, multiplying `copies` to avoid join fan-out."""
    joined = left.join(right.withColumnRenamed("copies", "_right_copies"), on)
    copies = (F.col("copies") * F.col("_right_copies")).alias("copies")
    return joined.select(*joined.drop("copies", "_right_copies").columns, copies)


def join_on_substring(
    texts: DataFrame, text: Column, patterns: DataFrame, pattern: Column
) -> DataFrame:
    """Join `texts` to `patterns` where `text` contains `pattern` as a literal substring.

    Each text is exploded into its substrings of every pattern length, and these are equi-joined to
    the patterns by hash, which avoids a cross join. The array of lengths shared by all tasks is
    bounded by the length of the longest pattern.
    """
    hashed_patterns = clear_partitioning(
        patterns.withColumn("_hash", F.xxhash64(pattern))
    )
    start, length = F.col("_start"), F.col("_length")
    substrings = (
        repartition_across_cores(texts, *texts.columns)
        .withColumn("_lengths", patterns.agg(F.collect_set(F.length(pattern))).scalar())
        .select(*texts.columns, F.explode("_lengths").alias("_length"))
        .where(length <= F.length(text))
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(1), F.length(text) - length + 1))
        )
        .withColumn("_hash", F.xxhash64(F.substring(text, start, length)))
    )
    is_first_occurrence = (F.instr(text, pattern) == start) & (
        F.length(pattern) == length
    )
    return (
        never_broadcast(substrings)
        .join(hashed_patterns, "_hash")
        .where(is_first_occurrence)
        .select(*patterns.columns, *texts.columns)
    )
