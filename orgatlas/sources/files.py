"""File system operations that Spark's readers and writers do not cover."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a location, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted on JVM exit. The path must not already exist."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI, as in Spark's `_metadata.file_path`."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, in sorted order."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in matches]

    def read(self, path: str) -> bytes:
        """Read a small file fully into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes()

    def write(self, path: str, content: bytes) -> None:
        """Write a small file. The path must not already exist."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(content)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
