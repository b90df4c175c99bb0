"""File operations not covered by the DataFrame API, for any file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's file system, accessed through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def mounted_at(self) -> str | None:
        """Return the local path for non-Spark programs, or ``None`` if the path is on HDFS or an object store."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def files(self) -> dict[str, int]:
        """Map each file path in the directory to its size in bytes, including hidden files that Spark ignores."""
        entries = self._system.listStatus(self._path)
        return {
            entry.getPath().toString(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file; raise ``FileExistsError`` if it already exists."""
        temp_path = SharedPath(
            self._spark, f"{self.location}.{uuid.uuid4().hex}.partial"
        )._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.location)


class TemporaryFolder(SharedPath):
    """A temporary directory that is deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
