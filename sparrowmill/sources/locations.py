"""Paths on HDFS, an object store or a local disk, resolved with the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory path; ``location / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of this file, directory or glob pattern's matches."""
        matches = self._file_system.globStatus(self._handle) or []
        return sum(
            self._file_system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._handle)
        )

    def make_folder(self, *, temporary: bool = False) -> None:
        """Create this directory. A temporary directory must not already exist and is deleted on application exit."""
        if temporary and self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._handle)
        if temporary:
            self._file_system.deleteOnExit(self._handle)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, failing if the target already exists."""
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write UTF-8 text to this path, failing if the file already exists."""
        stream = self._file_system.create(self._handle, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()
