"""File utilities for any file system Spark supports: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Folders owned by this run. A run may only delete folders it owns.
_CLAIMED: set[str] = set()


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder `name` exists."""
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str) -> list[str]:
        """List the entries in `subfolder`, excluding those Spark treats as hidden."""
        if not self.has(subfolder):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(subfolder))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. The file must not already exist."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def claim(self, name: str) -> str:
        """Register a subfolder as owned by this run and return its path. It must not exist yet."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        _CLAIMED.add(f"{self.path}/{name}")
        return f"{self.path}/{name}"

    def remove_own(self, path: str) -> bool:
        """Delete `path` if this run owns it or its parent, and return whether it was deleted."""
        is_owned = not _CLAIMED.isdisjoint([path, path.rpartition("/")[0]])
        return is_owned and self._fs.delete(self._hadoop_path(path), True)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def borrowed(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self.make_temporary(prefix)
        try:
            yield temp_path
        finally:
            self._fs.delete(self._hadoop_path(temp_path), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
