"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._at(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def discard_at_exit(self) -> None:
        """Delete the folder on exit. Use only for temporary folders this application created."""
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def discard(self) -> None:
        """Delete the folder now. Use only for temporary folders this application created."""
        self._files.delete(self._hadoop_path(self.path), True)
        self._files.cancelDeleteOnExit(self._hadoop_path(self.path))

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
