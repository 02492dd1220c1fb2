"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. ``path`` is its fully qualified URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.path: str = self._location.toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._location, f".draft-{uuid4().hex}")
        target_path = self._hadoop_path(self._location, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def move_all(self, moves: Sequence[tuple[str, str]]) -> None:
        """Rename paths within the folder in order, without overwriting. On failure, roll back earlier renames."""
        with ExitStack() as rollback:
            for source, target in moves:
                self._move(source, target)
                rollback.callback(self._move, target, source)
            rollback.pop_all()

    def _move(self, source: str, target: str) -> None:
        source_path, target_path = (
            self._hadoop_path(self._location, name) for name in (source, target)
        )
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            source_path, target_path
        ):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    @contextmanager
    def temporarily(self) -> Iterator[None]:
        """Create the folder on entry and delete it on exit.

        If the folder already exists, raises ``FileExistsError`` and leaves it untouched.
        """
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        try:
            yield
        finally:
            self._files.delete(self._location, True)
