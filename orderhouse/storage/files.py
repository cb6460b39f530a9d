"""Folder-level operations on any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(path)
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(jvm_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(self / name)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """List the entries Spark does not treat as hidden. Return `[]` if the folder is missing."""
        if not self.has(""):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(""))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its path."""
        self._fs.mkdirs(self._entry(name))
        return self / name

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target already exists."""
        target = self._entry(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self / new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._entry(name), target):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, which must not already exist."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()
