"""File source, checkpointing and micro-batch handling shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slipbook.scratch import landed, new_scratch_path
from slipbook.sinks.partitioned import PartitionedTable
from slipbook.sources.tables import conform_to_schema, table_path

MAX_BYTES_PER_BATCH = 16 << 30

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read an input table as a file stream and conform it to its schema.

    A backlog is processed in micro-batches of at most `max_bytes`. The path is passed as a glob,
    because Spark would otherwise reject a single-file table.
    """
    schema = spark.read.parquet(table_path(data_dir, table)).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    return conform_to_schema(
        reader.parquet(table_path(data_dir, f"{{{table}}}")), table
    )


class StreamingTable(ABC):
    """A result table maintained by a streaming query, with data and checkpoint in `state_dir`.

    Each table write is tagged with its batch ID. Spark replays an unfinished batch with the same
    ID and tables skip updates they have already committed, so input is applied exactly once even
    if the job is interrupted.

    Subclasses that aggregate in `prepare` must set `is_stateful`. Their batches contain only the
    updated groups.
    """

    is_stateful = False

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        self.spark = spark
        self.state_dir = state_dir or new_scratch_path(spark, "stream")

    def table(self, name: str, partition_key: Column) -> PartitionedTable:
        """Return the partitioned table `name` in `state_dir`."""
        return PartitionedTable(self.spark, f"{self.state_dir}/{name}", partition_key)

    def load(self) -> None:
        """Run the initial load, unless a previous run already has."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result table."""

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the query, passing `trigger` to `DataStreamWriter.trigger`."""
        self.load()
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self._on_batch)
            .outputMode("update" if self.is_stateful else "append")
            .option("checkpointLocation", f"{self.state_dir}/checkpoint")
            .trigger(**trigger)
        )
        with _default_to_rocksdb(self.spark):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch, staging it as Parquet first if the query is stateful.

        Staging updates the streaming state exactly once, however often `store` reads the batch. It
        also lets joins use adaptive query execution, which a stateful query's session disables.
        """
        with (
            landed(self.spark, batch) if self.is_stateful else nullcontext(batch)
        ) as df:
            self.store(df, batch_id)


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB if no state store is set, since state without a watermark outgrows the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
