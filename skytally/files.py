"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they accept any path that Spark accepts.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    files: int
    size: int


class FileSystemClient:
    """Wrapper around the Hadoop FileSystem for `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the qualified URI, as other libraries infer a different scheme and authority."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match `pattern`."""
        statuses = self._system.globStatus(self._path(pattern))
        # Join the paths in the JVM, since fetching them one by one is slow for a large directory.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return path_seq.mkString("\n").splitlines()

    def usage(self, path: str) -> DiskUsage:
        """Return the file count and total size in bytes at or below `path`."""
        if not self.exists(path):
            return DiskUsage(0, 0)
        summary = self._system.getContentSummary(self._path(path))
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str, *, may_exist: bool = False) -> None:
        """Write a text file. If it exists, overwrite it when `may_exist` is set, otherwise fail."""
        stream = self._system.create(self._path(path), may_exist)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
