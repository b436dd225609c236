"""Folder operations on any file system that the Spark session can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A location on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def on_jvm(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self._class("org.apache.hadoop.fs.Path")(self.uri)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def qualified(self) -> str:
        """Return the fully qualified, percent-encoded URI of this location."""
        file_system, path = self.on_jvm()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self.on_jvm()
        return file_system.exists(path)

    def make(self) -> Folder:
        file_system, path = self.on_jvm()
        file_system.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it does not exist."""
        file_system, path = self.on_jvm()
        if not file_system.exists(path):
            return []
        # Fetch the paths from the JVM as one string to avoid several Py4J calls per entry.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        joined_paths = (
            self._class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        file_system, path = self.on_jvm()
        return file_system.getContentSummary(path).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename this folder. The target must not exist yet."""
        file_system, path = self.on_jvm()
        _, destination = target.on_jvm()
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(path, destination):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this folder. The file must not exist yet."""
        file_system, path = (self / name).on_jvm()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        file_system, path = (self / name).on_jvm()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _class(self, name: str):
        return getattr(self.spark.sparkContext._jvm, name)
