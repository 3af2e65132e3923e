"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A thin wrapper around Hadoop file system operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsc.hadoopConfiguration()

    def children(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        file_system, path = self._locate(directory)
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def exists(self, location: str) -> bool:
        """Return whether the file or directory exists."""
        file_system, path = self._locate(location)
        return file_system.exists(path)

    def uri(self, location: str) -> str:
        """Return the fully qualified, percent-encoded URI of a location."""
        file_system, path = self._locate(location)
        return file_system.makeQualified(path).toUri().toASCIIString()

    def read_text(self, file_path: str) -> str:
        """Read a small text file into a string."""
        file_system, path = self._locate(file_path)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, file_path: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        file_system, path = self._locate(file_path)
        temp_path = path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(file_path)

    def delete(self, directory: str) -> None:
        """Delete a directory recursively."""
        file_system, path = self._locate(directory)
        file_system.delete(path, True)

    def _locate(self, location: str):
        path = self._hadoop.fs.Path(location)
        return path.getFileSystem(self._settings), path
