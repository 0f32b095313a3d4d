"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import posixpath
import re
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(root).toString()

    def path_of(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def files(self, name: str = "", depth: int = 0) -> list[str]:
        """List the data files ``depth`` levels below ``name``, as paths relative to ``name``.

        As in Spark, files and folders whose names start with ``_`` or ``.`` are ignored.
        """
        parent = self.path_of(name).rstrip("/")
        pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", parent) + "/[!_.]*" * (depth + 1)
        matches = self._fs.globStatus(self._path_class(pattern))
        return [match.getPath().toString()[len(parent) + 1 :] for match in matches]

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under ``name``."""
        return (
            self._fs.getContentSummary(self._at(name)).getLength()
            if self.exists(name)
            else 0
        )

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        destination = self._at(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def for_tasks(self) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return a PyArrow file system for use on executors, and this folder's path within it."""
        return pyarrow.fs.FileSystem.from_uri(
            quote(re.sub(r"\As3[an]:", "s3:", self.path), safe=":/@=")
        )

    def create(self) -> None:
        """Create this folder, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._at(""))

    def remove_own(self, name: str = "") -> None:
        """Recursively delete ``name``, or the whole folder. Use only on paths the caller created in this run."""
        self._fs.delete(self._at(name), True)

    def remove_own_at_exit(self) -> None:
        """Delete this folder when the application exits. Use only on folders the caller created in this run."""
        self._fs.deleteOnExit(self._at(""))

    def _at(self, name: str):
        return self._path_class(self.path_of(name))
