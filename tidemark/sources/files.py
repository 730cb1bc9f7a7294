"""File operations on local disk, HDFS or object stores through the Hadoop FileSystem API."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Files:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        root_path = self._new_path(root)
        self._storage = root_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.root = self._storage.makeQualified(root_path).toString()
        self._own_folders: set[str] = set()

    def path(self, rel_path: str) -> str:
        """Return the fully qualified path for a relative path."""
        return posixpath.join(self.root, rel_path)

    def exists(self, rel_path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._storage.exists(self._at(rel_path))

    def is_file(self, rel_path: str = "") -> bool:
        """Return whether the path exists and is a file."""
        return (
            self.exists(rel_path)
            and self._storage.getFileStatus(self._at(rel_path)).isFile()
        )

    def children(self, rel_path: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it is missing. Like Spark, skip hidden ones."""
        if not self.exists(rel_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._storage.listStatus(self._at(rel_path))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def data_bytes(self, rel_path: str) -> int:
        """Return the total size in bytes of the files listed by :meth:`children`."""
        return sum(
            self._storage.getFileStatus(self._at(f"{rel_path}/{child}")).getLen()
            for child in self.children(rel_path)
        )

    def set_modified(self, rel_path: str, time_ms: int) -> None:
        """Set a file's modification time."""
        self._storage.setTimes(self._at(rel_path), time_ms, -1)

    def make_folder(self, rel_path: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._storage.mkdirs(self._at(rel_path))

    def move(self, source: str, target: str) -> None:
        """Move a file, creating the target's parent directory if needed."""
        self.make_folder(posixpath.dirname(target))
        if not self._storage.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def write_text(self, rel_path: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._storage.create(self._at(rel_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, rel_path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._storage.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_folder(self, parent: str) -> str:
        """Generate a unique directory path under ``parent`` without creating the directory."""
        rel_path = f"{parent}/{uuid.uuid4().hex}"
        self._own_folders.add(rel_path)
        return rel_path

    def discard(self, rel_path: str) -> None:
        """Delete a directory returned by this instance's :meth:`new_folder`. Any other path is ignored."""
        if rel_path in self._own_folders:
            self._own_folders.remove(rel_path)
            self._storage.delete(self._at(rel_path), True)

    def _at(self, rel_path: str):
        return self._new_path(self.path(rel_path))
