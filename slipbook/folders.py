"""Utilities for small metadata files on any file system accessible to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Arrow S3 options to the equivalent Hadoop configuration keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


class Folder:
    """A directory accessed using the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def for_python(self) -> tuple[fs.FileSystem, str]:
        """Return a serializable Arrow file system and this path within it. The path must exist."""
        scheme, _, location = self.uri.partition("://")
        if scheme in ("s3", "s3a"):
            get_conf = self._spark._jsc.hadoopConfiguration().get
            options = {
                name: get_conf(key) or None for name, key in _S3_SETTINGS.items()
            }
            filesystem = fs.S3FileSystem(**options)
            path = unquote(location)
        else:
            filesystem, path = fs.FileSystem.from_uri(self.uri)
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            raise FileNotFoundError(f"{self.uri} cannot be reached from Python")
        return filesystem, path

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called `name`."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self.uri}")

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        """Read a file in the directory as UTF-8 text."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_name = f".{uuid.uuid4().hex}.tmp"
        stream = self._files.create(self._hadoop_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.adopt(f"{self.path}/{temp_name}", name)

    def adopt(self, source_path: str, name: str) -> None:
        """Move a fully written file or directory here as `name`. Never overwrites the target."""
        target = self._hadoop_path(self._path, name)
        if self.holds(name) or not self._files.rename(
            self._hadoop_path(source_path), target
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a randomly named subdirectory and delete it recursively on exit."""
        child = Folder(self._spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        try:
            yield child
        finally:
            self._files.delete(child._path, True)
