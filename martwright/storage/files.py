"""Basic file operations on the Hadoop file system that Spark is configured for. None of them deletes files."""

from __future__ import annotations

import re
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_path(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def count(self, folder: str) -> int:
        """Return the number of entries in a folder, or 0 if it does not exist."""
        return (
            len(self._system.listStatus(self._path(folder)))
            if self.exists(folder)
            else 0
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a folder, or an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def matching(self, pattern: str) -> list[tuple[str, bool]]:
        """Return `(uri, is_folder)` for each path that matches a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [
            (status.getPath().toUri().toString(), status.isDirectory())
            for status in statuses
        ]

    def has_match(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._path(pattern)))

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a folder. If `target` is an existing folder, `source` is moved into it."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file. An existing file is never overwritten."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
