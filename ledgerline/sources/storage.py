"""Access to small metadata files on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop file system containing `root`. File names are relative to the root."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(root)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified root URI, including scheme and authority."""
        return self._files.makeQualified(self._root).toUri().toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted base names of paths matching a glob pattern."""
        matches = self._files.globStatus(self._path(self._root, pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def read_bytes(self, name: str | None = None) -> bytes:
        """Read a small file (the root itself by default) on the driver. Executors do not need access to it."""
        stream = self._files.open(self._path(self._root, name) if name else self._root)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes(name).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(self._root, name)):
            raise OSError(f"could not create {name} in {self.uri()}")

    def delete(self) -> None:
        """Delete the root recursively. Use only on directories that the caller created."""
        self._files.delete(self._root, True)
