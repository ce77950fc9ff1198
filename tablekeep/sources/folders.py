"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they support any path that Spark can write to.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory path, which may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> Folder:
        """Return the fully qualified folder. The catalog would resolve a relative path wrongly."""
        file_system, path = self.hadoop_path()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to this folder, that match a glob pattern."""
        file_system, glob = (self / pattern).hadoop_path()
        statuses = file_system.globStatus(glob)
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per path.
        paths = self._jvm_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._jvm_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")
        )

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        file_system, path = (self / name).hadoop_path()
        stream = file_system.open(path)
        try:
            return self._jvm_class("org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 text file; see `create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        file_system, path = (self / name).hadoop_path()
        temp_path = path.suffix(".unfinished")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            raise OSError(f"could not create {path.toString()}")

    def hadoop_path(self):
        """Return the Hadoop `FileSystem` and `Path` objects for this folder."""
        path = self._jvm_class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _jvm_class(self, name: str):
        return _get_jvm_class(self.spark._jvm, name)


@functools.cache
def _get_jvm_class(jvm, name: str):
    return getattr(jvm, name)
