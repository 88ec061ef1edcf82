"""File, directory and JSON metadata utilities built on Spark's Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Files:
    """File system access for one session. Paths may be local, HDFS or object store URLs."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether an existing path is a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return len(fs.globStatus(hadoop_path) or ())

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified URL of a path."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def overlap(self, path_a: str, path_b: str) -> bool:
        """Return whether two paths are equal or one contains the other."""
        url_a, url_b = (
            self.qualified(path).rstrip("/") + "/" for path in (path_a, path_b)
        )
        return url_a.startswith(url_b) or url_b.startswith(url_a)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def first_bytes(self, pattern: str, n_bytes: int) -> bytes:
        """Read the first `n_bytes` of the first file matching a glob pattern; empty if none matches."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        if not matches:
            return b""
        stream = fs.open(matches[0].getPath())
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_note(self, path: str, metadata: dict[str, Any]) -> None:
        """Write a small JSON metadata file. Dates and timestamps are serialized as strings."""
        self.write_bytes(
            path, json.dumps(metadata, indent=2, default=str).encode() + b"\n"
        )

    def commit_note(self, path: str, metadata: dict[str, Any]) -> None:
        """Create a JSON metadata file atomically, so it can serve as a commit marker."""
        tmp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        self.write_note(tmp_path, metadata)
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(tmp_path), hadoop_path
        ):
            raise FileExistsError(f"{path} was written by another run")

    def read_note(self, path: str) -> dict[str, Any] | None:
        """Read a JSON metadata file, or return None if it does not exist."""
        return json.loads(self.read_bytes(path)) if self.exists(path) else None

    def note_once(
        self, path: str, build_metadata: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Get or create the metadata at `path`, so later runs reuse the first run's values."""
        if not self.exists(path):
            self.commit_note(path, build_metadata())
        return self.read_note(path)

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Yield a new working directory, deleted on success and kept for the next run on failure."""
        path = f"{parent}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        yield path
        fs.delete(hadoop_path, True)
