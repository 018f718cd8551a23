"""Hadoop FileSystem operations that the DataFrame API doesn't provide."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Its contents are never deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._system.exists(self._hadoop_path(self / name))

    def is_folder(self, name: str) -> bool:
        """Return whether ``name`` is a directory. The path must exist."""
        return self._system.getFileStatus(self._hadoop_path(self / name)).isDirectory()

    def is_small_file(self, name: str, max_bytes: int) -> bool:
        """Return whether ``name`` is a single file of at most ``max_bytes``."""
        status = self._system.getFileStatus(self._hadoop_path(self / name))
        return status.isFile() and status.getLen() <= max_bytes

    def size(self, name: str) -> int:
        """Return the total size in bytes of the file or subdirectory ``name``."""
        return self._system.getContentSummary(
            self._hadoop_path(self / name)
        ).getLength()

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in the subdirectory ``name``."""
        entries = self._system.listStatus(self._hadoop_path(self / name))
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self, name: str) -> None:
        """Create the subdirectory ``name`` if it doesn't exist."""
        self._system.mkdirs(self._hadoop_path(self / name))

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._system.open(self._hadoop_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(
            self._system.create(self._hadoop_path(self / name), False)
        ) as stream:
            stream.write(text.encode())

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a subdirectory and return True on success. Existing data is never overwritten."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        return self._system.rename(source, target)
