"""Access file listings, headers and markers via the Hadoop FileSystem API, to support any storage Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# By default, a streaming file source ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Schema of Spark's binaryFile source, which only opens files if the content column is selected.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Opening files on an object store is latency-bound, so open them concurrently.
_FILES_PER_THREAD = 16
_MAX_THREADS = 32

# Metadata and temporary files that writers and file managers create alongside the data.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_LINE_BREAKS|_temporary|_(started|committed)_.*|\.spark-staging-.*|\..*\.crc|\.DS_Store"
)


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    name: str
    path: str
    is_folder: bool

    @property
    def is_hidden(self) -> bool:
        """Whether Spark readers silently skip this entry, even when given its exact path."""
        return self.name[0] in "_." or self.name.endswith("._COPYING_")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystemClient:
    """A client for the file system containing ``root``. Row data is read and written by Spark, not this client."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._io = spark._jvm.java.io
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, as required by the catalog."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def entries(self, directory: str, hidden: bool = False) -> list[FileEntry]:
        """List the immediate children of ``directory``, sorted by name.

        Set ``hidden`` to include entries that Spark skips. Marker and checksum files are always excluded.
        """
        if not self.exists(directory):
            return []
        children = (
            (status.getPath().getName(), status.isDirectory())
            for status in self._fs.listStatus(self._path(directory))
        )
        entries = sorted(
            FileEntry(name, f"{directory}/{name}", is_folder)
            for name, is_folder in children
        )
        return [
            entry
            for entry in entries
            if not (
                _METADATA_FILE_PATTERN.fullmatch(entry.name)
                if hidden
                else entry.is_hidden
            )
        ]

    def first_line(self, path: str) -> str:
        """Return the first line of a file, or an empty string if the file is empty."""
        stream = self._io.InputStreamReader(self._fs.open(self._path(path)), "UTF-8")
        with closing(self._io.BufferedReader(stream)) as reader:
            return reader.readLine() or ""

    def first_lines(self, paths: Sequence[str]) -> list[str]:
        """Return the first line of each file, preserving input order."""
        num_threads = min(len(paths) // _FILES_PER_THREAD, _MAX_THREADS)
        if num_threads < 2:
            return list(map(self.first_line, paths))
        with ThreadPoolExecutor(num_threads) as pool:
            return list(pool.map(self.first_line, paths))

    def write_note(self, path: str, text: str = "") -> None:
        """Write a small text file."""
        with closing(self._fs.create(self._path(path))) as stream:
            stream.write(text.encode())

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(path))

    @contextmanager
    def own_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary directory path, and delete the directory only if the block succeeds."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        yield path
        self._fs.delete(self._path(path), True)
