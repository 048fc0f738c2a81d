"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Streaming file source options. By default Spark skips files a week older than the newest one seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and the fully qualified Path for `path`."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files, self._root = resolve_hadoop_path(spark, path)
        self.path: str = self._root.toString()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._new_path(self.path_of(name)))

    def create(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """List the sorted names of entries visible to Spark; empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._new_path(self.path_of(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> str:
        """Write a small UTF-8 file and return its path."""
        stream = self._files.create(self._new_path(self.path_of(name)))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return self.path_of(name)

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        self.move_in(self.write_text(f".{uuid4().hex}", text), name)

    def move_in(self, source: str, name: str) -> None:
        """Move a file or directory here from the same file system. The target must not exist."""
        target = self._new_path(self.path_of(name))
        if self.has(name) or not self._files.rename(self._new_path(source), target):
            raise FileExistsError(f"cannot move {source} to {self.path_of(name)}")
