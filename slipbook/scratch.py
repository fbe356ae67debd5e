"""Materialize intermediate results in a scratch directory shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from slipbook.folders import Folder

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A session on a single machine may leave it unset and gets a temporary folder that lasts as long
    as the process. On a cluster that is an error, because other machines could not reach it.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
            )
        scratch_dir = _get_temp_dir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="slipbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the scratch directory to avoid recomputation and survive executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and read it back, cleaning up the write's shuffle files immediately."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes large intermediate results as Parquet, deleted on exit."""
    with Folder(spark, get_scratch_dir(spark)).temporary_child("work") as folder:
        yield lambda df: write_and_reread(df, f"{folder.path}/{uuid.uuid4().hex}")


@contextmanager
def landed(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Stage `df` as Parquet and yield it reread in the `spark` session, cleaning up on exit."""
    with Folder(spark, get_scratch_dir(spark)).temporary_child("batch") as folder:
        df.write.parquet(folder.path)
        yield spark.read.schema(df.schema).parquet(folder.path)
