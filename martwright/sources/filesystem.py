"""File listing and small control file I/O via the Hadoop FileSystem API, which supports any path Spark can read."""

import copy
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store. This class never deletes data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def mounted_path(self) -> str | None:
        """Return the absolute local filesystem path, or None if the location is only accessible through Hadoop."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names of this directory's entries that match a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path.suffix(f"/{pattern}"))
            or []
        ]

    def has_files(self) -> bool:
        """Return whether this is a file, or a directory tree with a file that Spark doesn't skip as hidden."""
        return self.exists() and self._has_files(self._system.getFileStatus(self._path))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. The file must not already exist."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"Could not move {self.path} to {target.path}")

    def _has_files(self, status: JavaObject) -> bool:
        if status.isFile():
            return True
        children = self._system.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not child.getPath().getName().startswith((".", "_")) and self._has_files(
                child
            ):
                return True
        return False
