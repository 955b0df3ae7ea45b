"""File operations missing from the DataFrame API, implemented with Spark's Hadoop FileSystem client."""

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, on HDFS or in an object store. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path: JavaClass = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self.exists(""):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path(self.path))
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._hadoop_path(self / name)).getLength()

    def move(self, name: str, target_path: str) -> None:
        """Rename an entry to a path that must not exist yet."""
        target = self._hadoop_path(target_path)
        if self._files.exists(target):
            raise FileExistsError(target_path)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(self / name), target):
            raise OSError(f"could not move {self / name} to {target_path}")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self / name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named directory that is deleted on application exit, and return its path."""
        path = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._hadoop_path(path))
        self._files.deleteOnExit(self._hadoop_path(path))
        return path
