"""Utilities for small files and directories on any Hadoop-compatible file system."""

import os

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if there is no scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        children = self._files.listStatus(self._path)
        return sorted(
            child.getPath().getName() for child in children if child.isDirectory()
        )

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write UTF-8 text to a new file, failing if it already exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> bool:
        """Rename to ``target`` unless it already exists, and return whether that succeeded."""
        return not target.exists() and self._files.rename(self._path, target._path)

    def claim(self, target: "SharedPath") -> bool:
        """Atomically publish this file as ``target``. Only one concurrent caller gets ``True``.

        On a local file system a rename would overwrite the target, so a hard link is used instead.
        """
        if self._files.getScheme() != "file":
            return self.rename(target)
        source_path, target_path = (
            self._files.makeQualified(p._path).toUri().getPath() for p in (self, target)
        )
        try:
            os.link(source_path, target_path)
        except FileExistsError:
            return False
        return True

    def make_temporary_folder(self) -> "TemporaryFolder":
        """Create a directory that is deleted on application exit, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self._location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return TemporaryFolder(self._spark, self._location)


class TemporaryFolder(SharedPath):
    """A directory created by this application, and the only kind of path it ever deletes."""

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
