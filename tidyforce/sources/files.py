"""Hadoop FileSystem wrappers for file operations that Spark does not expose."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._new_path(path)
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)

    @property
    def location(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._path.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        path = self._new_path(self._path, name)
        if not self._files.exists(path):
            return None
        with closing(self._files.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._path, f"{name}.unfinished")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._new_path(self._path, name)):
            raise OSError(f"could not write {name} in {self.location}")

    def remove(self) -> None:
        """Delete recursively. Use only on folders this process created with a unique random name."""
        self._files.delete(self._path, True)
