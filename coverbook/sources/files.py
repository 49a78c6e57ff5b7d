"""Directory and small text file utilities for any Spark-accessible storage. Not for row data."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop FileSystem for ``location``, using the session configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def list_names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it is missing."""
        with _ignore_missing_path():
            entries = self._system.listStatus(self._path(directory))
            return sorted(entry.getPath().getName() for entry in entries)
        return []

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return glob matches relative to ``directory``, most recently modified first."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
        entries = self._system.globStatus(self._path(f"{escaped_dir}/{pattern}")) or []
        entries = sorted(entries, key=lambda entry: -entry.getModificationTime())
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        ]

    def holds_files(self, directory: str) -> bool:
        """Return whether a file exists at any depth. Concurrently deleted paths count as empty."""
        with _ignore_missing_path():
            return (
                self._system.getContentSummary(self._path(directory)).getFileCount() > 0
            )
        return False

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        except OSError:
            self._system.delete(self._path(temp_path), False)
            raise


class ManagedFolder(Storage):
    """A directory with a unique random name. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.token = uuid4().hex
        self.name = f"{prefix}{self.token}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._path(self.path), True)

    def discard_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder(self.path)
        self._system.deleteOnExit(self._path(self.path))


@contextmanager
def _ignore_missing_path() -> Iterator[None]:
    """Suppress ``FileNotFoundException``. An existence check would race with an overwrite."""
    try:
        yield
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.io.FileNotFoundException":
            raise
