"""Paths on any Hadoop-compatible file system, used for the small control files stored alongside the data."""

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    def qualified(self) -> str:
        """Return the fully qualified URI (scheme and absolute path), which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> "StoragePath":
        """Create a uniquely named subfolder. Only that subfolder is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        self._system.deleteOnExit(folder._path)
        return folder

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds."""
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. Raises FileExistsError if it already exists."""
        parent, name = self.location.rsplit("/", 1)
        temp_file = StoragePath(self.spark, f"{parent}/.{name}.{uuid.uuid4().hex}")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def move_to(self, target: "StoragePath") -> None:
        """Rename this path without overwriting the target."""
        if not target.exists() and self._system.rename(self._path, target._path):
            return
        if target.exists():
            raise FileExistsError(str(target))
        raise OSError(f"could not move {self} to {target}")
