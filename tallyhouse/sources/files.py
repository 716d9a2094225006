"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file. Local disks and object stores do not, so serialize renames across threads.
_rename_lock = threading.Lock()


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self._location, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._hadoop_path(self._location, f"_{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._location, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _rename_lock:
            created = not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            )
        if not created:
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")


class TempFolder(Folder):
    """A temporary directory with a unique random name. It holds no pre-existing data, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Create the directory now and delete it when the Spark application exits."""
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)
