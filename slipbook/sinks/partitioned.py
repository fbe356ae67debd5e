"""Parquet tables that are updated by rewriting only the affected partitions.

Each update commits one version of a `VersionedTable`, whose commit file maps every partition to the
version folder holding its current data. Reads scan those folders directly. Streams pass a batch ID
as `update`, so a batch replayed after a failure is skipped.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slipbook.folders import Folder
from slipbook.operators.joins import join_lookup
from slipbook.sinks.tables import Version, VersionedTable
from slipbook.tasks import get_shuffle_partitions

_PARTITION_COLUMN = "particao"


class PartitionedTable:
    """A table hash-partitioned by `partition_key`, such as a key range or a date.

    The partition count is fixed to the number of shuffle partitions at the first write. Hashing
    prevents new ranges and dates from accumulating in the last partition.
    """

    def __init__(self, spark: SparkSession, path: str, partition_key: Column):
        self._spark = spark
        self._path = path
        self._filed_by = partition_key
        self._versions = VersionedTable(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.exists()

    def read(self, scope: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those matching a row of `scope` on all of its columns."""
        if scope is None:
            version = self._versions.latest()
            return self._scan(version, version.notes["folders"])
        return join_lookup(
            self.read_around(scope), scope.distinct(), scope.columns, "left_semi"
        )

    def read_around(self, scope: DataFrame) -> DataFrame:
        """Read the full partitions that the rows of `scope` hash to."""
        version = self._versions.latest()
        return self._scan(
            version, self._partitions_of(scope, version.notes["partitions"])
        )

    def load(self, df: DataFrame) -> None:
        """Initialize the table with `df` if it does not exist."""
        if not self.exists():
            self._commit(df, None, touched=(), update=None)

    def replace(self, scope: DataFrame, df: DataFrame, update: int) -> None:
        """Replace the rows matching `scope` with `df`. `scope` must not contain nulls."""

        def replace_rows(existing: DataFrame) -> DataFrame:
            return df.unionByName(
                join_lookup(existing, scope.distinct(), scope.columns, "anti")
            )

        self.rewrite(scope, df.schema, replace_rows, update)

    def add(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        update: int,
        agg_func: Callable[[str], Column] = F.sum,
    ) -> None:
        """Merge `df` into the table on `key_columns` using `agg_func` (sum by default)."""
        aggs = [
            agg_func(c).cast(dtype).alias(c)
            for c, dtype in df.dtypes
            if c not in key_columns
        ]

        def merge_rows(existing: DataFrame) -> DataFrame:
            return existing.unionByName(df).groupBy(*key_columns).agg(*aggs)

        self.rewrite(df, df.schema, merge_rows, update)

    def rewrite(
        self,
        scope: DataFrame,
        schema: StructType,
        transform: Callable[[DataFrame], DataFrame],
        update: int | None = None,
    ) -> None:
        """Atomically overwrite the affected partitions with `transform(read_around(scope))`.

        A table that does not exist yet is treated as empty, with the given `schema`.
        """
        if not self.exists():
            self._commit(
                transform(self._empty(schema)), None, touched=(), update=update
            )
            return
        previous = self._versions.latest()
        if update is None or update > previous.notes["update"]:
            touched = self._partitions_of(scope, previous.notes["partitions"])
            self._commit(
                transform(self._scan(previous, touched)), previous, touched, update
            )

    def _commit(
        self,
        df: DataFrame,
        previous: Version | None,
        touched: Iterable[str],
        update: int | None,
    ) -> None:
        defaults = {
            "partitions": get_shuffle_partitions(self._spark),
            "folders": {},
            "update": -1,
        }
        metadata = dict(previous.notes if previous else defaults)
        partitioned = df.withColumn(
            _PARTITION_COLUMN, self._partition(metadata["partitions"])
        )
        folder = self._versions.write(
            partitioned.hint("rebalance", _PARTITION_COLUMN), [_PARTITION_COLUMN]
        )
        names = Folder(self._spark, f"{self._path}/{folder}").names()
        unchanged = {
            name: metadata["folders"][name]
            for name in metadata["folders"].keys() - touched
        }
        metadata["folders"] = unchanged | {
            name: folder for name in names if name.startswith(_PARTITION_COLUMN)
        }
        metadata["update"] = metadata["update"] if update is None else update
        version_number = previous.number + 1 if previous else 0
        self._versions.publish(
            Version(version_number, folder, df.schema.jsonValue(), metadata)
        )

    def _partition(self, num_partitions: int) -> Column:
        return F.pmod(F.xxhash64(self._filed_by), F.lit(num_partitions))

    def _partitions_of(self, df: DataFrame, num_partitions: int) -> list[str]:
        partition_ids = df.select(self._partition(num_partitions)).distinct()
        return [
            f"{_PARTITION_COLUMN}={partition_id}"
            for (partition_id,) in partition_ids.collect()
        ]

    def _scan(self, version: Version, partitions: Iterable[str]) -> DataFrame:
        folders = version.notes["folders"]
        schema = StructType.fromJson(version.schema)
        paths = [
            f"{self._path}/{folders[name]}/{name}"
            for name in partitions
            if name in folders
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else self._empty(schema)
        )

    def _empty(self, schema: StructType) -> DataFrame:
        return self._spark.createDataFrame([], schema).limit(0)
