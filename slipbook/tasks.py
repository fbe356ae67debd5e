"""Helpers for partitioning work across Spark tasks and running Python functions on executors."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

Batches = Iterable[pa.RecordBatch]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Estimate the number of tasks needed for `n_rows`, with a minimum of one per core."""
    return max(spark.sparkContext.defaultParallelism, n_rows // rows_per_task)


def repartition_across_cores(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition `df` across all cores, for steps that are expensive relative to input size."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    )
    return df.repartition(
        max(n_cores, get_shuffle_partitions(spark)) if dynamic_allocation else n_cores,
        *partition_cols
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow`, pickling this package by value so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return df.mapInArrow(func, schema)


def iter_records(batches: Batches) -> Iterator[dict]:
    """Yield each row of a task's Arrow batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()
