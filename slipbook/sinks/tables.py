"""Versioned Parquet tables, overwritten by committing a new version.

Each version is written to a new folder and then made visible by a small commit file. An interrupted
write leaves the table unchanged, and concurrent readers are unaffected. Nothing is deleted: cleanup
of old versions is left to the storage retention policy. Assumes a single writer per table.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slipbook.folders import Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """The contents of a commit file. `notes` holds custom metadata set by the writing job."""

    number: int
    folder: str
    schema: dict
    notes: dict


class VersionedTable:
    """A table at `path` with immutable, atomically committed versions numbered from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Folder(spark, f"{path}/commits")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._commits.holds("0.json")

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version_number in reversed(range(self._count())):
            yield Version(
                **json.loads(self._commits.read_text(f"{version_number}.json"))
            )

    def latest(self) -> Version:
        """Return the latest committed version."""
        version = next(self.history(), None)
        if version is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return version

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table at `version`, defaulting to the latest."""
        version = version or self.latest()
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(f"{self.path}/{version.folder}")

    def commit(
        self, df: DataFrame, partition_by: Sequence[str] = (), notes: dict | None = None
    ) -> DataFrame:
        """Commit `df` as the next version and read it back."""
        folder = self.write(df, partition_by)
        version = Version(self._count(), folder, df.schema.jsonValue(), notes or {})
        self.publish(version)
        return self.read(version)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write `df` to a new version folder, which is invisible to readers until published."""
        folder = f"versions/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        return folder

    def publish(self, version: Version) -> None:
        """Write the commit file that makes `version` visible. Fails if its number already exists."""
        self._commits.create_text(f"{version.number}.json", json.dumps(asdict(version)))
        log.info("committed version %d of %s", version.number, self.path)

    def _count(self) -> int:
        """Find the next version number by exponential search; streams commit too many to list."""

        def is_unused(version_number: int) -> bool:
            return not self._commits.holds(f"{version_number}.json")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)
