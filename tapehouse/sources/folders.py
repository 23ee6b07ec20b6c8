"""Directory operations on any file system that Spark supports."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class HadoopPath:
    """A path resolved through the Hadoop FileSystem API, as in Spark's own readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories created by the running job."""
        self._system.delete(self._path, True)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def contains(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._system.exists(self._path_class(self._path, relative_path))

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match a relative glob pattern."""
        matches = self._system.globStatus(self._path_class(self._path, pattern))
        return [status.getPath().toString() for status in matches or []]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._path).getLength()


def open_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``HadoopPath.uri`` to an Arrow file system and path, for Python workers, which have no JVM access."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), location
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}"
    )


@contextmanager
def replacing(system: arrow_fs.FileSystem, path: str) -> Iterator[io.RawIOBase]:
    """Yield an output stream to a temporary file that atomically replaces ``path`` once the write succeeds."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.partial"
    with system.open_output_stream(temp_path, compression=None) as output:
        yield output
    system.move(temp_path, path)
