"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Join path segments to a root. After a bare scheme like ``s3a://``, the first is a bucket."""
    return (root if root.endswith("/") else root + "/") + "/".join(parts)


class Folder:
    """A directory on any Hadoop-compatible file system. Paths are resolved relative to its URI."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(join(uri))
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, relative_path: str):
        return (
            self._hadoop_path(self._root, relative_path)
            if relative_path
            else self._root
        )

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if none was specified."""
        return self._file_system.makeQualified(self._root).toString()

    def exists(self, relative_path: str = "") -> bool:
        return self._file_system.exists(self._path(relative_path))

    def create(self) -> None:
        self._file_system.mkdirs(self._root)

    def create_temporary(self) -> None:
        """Create this directory, which must not exist yet, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self._root.toString())
        self.create()
        self._file_system.deleteOnExit(self._root)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._path(pattern)) or []
        uris = (status.getPath().toString() for status in matches)
        return sorted("/".join(uri.split("/")[-depth:]) for uri in uris)

    def first_file(self, relative_path: str) -> str | None:
        """Return the first name listed in a subdirectory, or None if it is empty or missing."""
        if not self.exists(relative_path):
            return None
        listing = self._file_system.listStatusIterator(self._path(relative_path))
        return listing.next().getPath().getName() if listing.hasNext() else None

    def read_text(self, relative_path: str) -> str:
        stream = self._file_system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, relative_path: str, text: str) -> None:
        self.add_bytes(relative_path, text.encode())

    def add_bytes(self, relative_path: str, content: bytes) -> None:
        """Write a small file atomically, failing if it already exists."""
        temp_path = f".{relative_path}.draft"
        stream = self._file_system.create(self._path(temp_path), True)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or subdirectory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self._path(target).toString())
        if not self._file_system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {self._path(target).toString()}")
