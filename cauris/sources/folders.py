"""Basic file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, relative_path: str = ""):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same in any process."""
        return self._files.makeQualified(self._at()).toString()

    def create(self, relative_path: str = "") -> None:
        """Create this directory or a subdirectory if it does not exist."""
        self._files.mkdirs(self._at(relative_path))

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the relative path."""
        return self._files.exists(self._at(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """List the sorted entry names in this directory or a subdirectory; empty if missing."""
        if not self.has(relative_path):
            return []
        entries = self._files.listStatus(self._at(relative_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Create a small text file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{relative_path}.draft"
        stream = self._files.create(self._at(temp_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, relative_path)

    def rename(self, source: str, destination: str) -> None:
        """Rename a file or subdirectory. The destination must not already exist."""
        self.create(destination.rpartition("/")[0])
        if self.has(destination) or not self._files.rename(
            self._at(source), self._at(destination)
        ):
            raise OSError(f"could not create {self.path}/{destination}")
