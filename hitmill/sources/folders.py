"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, in the form Spark uses for file paths."""
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI, for use with other libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from the folder."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target_path = self._child(name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name} exists already")

    def _child(self, name: str):
        return self._path_class(self._path, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
