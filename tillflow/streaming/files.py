"""File and directory operations on any file system that Spark is configured to use."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that accepts string paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def children(self, path: str) -> list[str]:
        """Return a directory's sorted entry names, excluding those Spark hides, or an empty list if it is missing."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory unless the target already exists. This operation is idempotent."""
        if self.exists(source) and not self.exists(target):
            self.make_folder(target.rpartition("/")[0])
            if not self._fs.rename(self._path(source), self._path(target)):
                raise OSError(f"could not move {source} to {target}")

    def move_all(self, moves: Sequence[tuple[str, str]]) -> None:
        """Run independent moves concurrently, since each blocks on remote file system I/O.

        Directories are merged into existing targets breadth-first, so one bounded thread pool handles any depth.
        """
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            while moves:
                moves = list(
                    chain.from_iterable(
                        pool.map(lambda move: self._move_or_enter(*move), moves)
                    )
                )

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def _move_or_enter(self, source: str, target: str) -> list[tuple[str, str]]:
        """Move ``source`` if ``target`` does not exist. Otherwise, return the pending moves for its children."""
        if not self.exists(target):
            self.move(source, target)
            return []
        names = [] if self.is_file(source) else self.children(source)
        return [(f"{source}/{name}", f"{target}/{name}") for name in names]
