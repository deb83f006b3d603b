"""Directory listing and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import threading
import uuid

from pyspark.sql import SparkSession

_PATH = "org.apache.hadoop.fs.Path"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat paths as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_file_stamps(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Map glob-escaped file paths to stamps of their path, size and modification time. Includes
    files that match `pattern` or are directly in a matching directory. Raises on no match.
    """
    path = getattr(spark._jvm, _PATH)(pattern)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    matches = file_system.globStatus(path)
    if not matches:
        raise FileNotFoundError(f"nothing matches {pattern}")
    stamps = {}
    for match in matches:
        for status in (
            [match] if match.isFile() else file_system.listStatus(match.getPath())
        ):
            file_path = status.getPath().toString()
            if status.isFile() and not file_path.rpartition("/")[2].startswith(
                ("_", ".")
            ):
                size = status.getLen()
                mtime = status.getModificationTime()
                stamps[escape_glob(file_path)] = f"{file_path} {size} {mtime}"
    return stamps


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_type = getattr(self._jvm, _PATH)
        self._fs = self._path_type(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether `name` exists as a file or subdirectory."""
        return self._fs.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether `name` exists as a regular file."""
        return self.has(name) and self._fs.getFileStatus(self._child(name)).isFile()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = (
            self._fs.globStatus(self._path_type(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        ]

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._fs.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by renaming a temporary file."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")


class VersionedFolder(Folder):
    """A directory where each write gets a numbered subdirectory and is committed by a marker file.

        version=3/...
        version=3/_FINISHED.<tag>

    Versions without a commit marker are incomplete and ignored. The tag identifies the write, such
    as a delivery or micro-batch, so that a restarted job can skip it. Nothing is overwritten.
    Threads may share one instance, but only one process may write at a time.
    """

    _MARKER = "_FINISHED."

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._lock = threading.Lock()
        self._last_begun = 0
        self._made: set[int] = set()
        self._remembered: dict[int, str] | None = None

    def remember(self) -> None:
        """Cache the version listing. After this call, this instance must be the only writer."""
        self._remembered = self.finished()
        self._last_begun = max(
            [self._last_begun, *map(self.number_of, self.find("version=*"))]
        )

    @staticmethod
    def number_of(path: str) -> int:
        """Parse the version number from a relative path."""
        return int(re.match(r"version=(\d+)", path).group(1))

    def finished(self) -> dict[int, str]:
        """Return the committed versions and their tags, oldest first."""
        if self._remembered is not None:
            return self._remembered
        markers = sorted(self.find(f"version=*/{self._MARKER}*"), key=self.number_of)
        return {
            self.number_of(path): path.partition(self._MARKER)[2] for path in markers
        }

    def begin(self) -> str:
        """Allocate the next version and return its directory name."""
        with self._lock:
            version_dirs = self.find("version=*") if self._remembered is None else []
            self._last_begun = (
                max([self._last_begun, *map(self.number_of, version_dirs)]) + 1
            )
            self._made.add(self._last_begun)
            return f"version={self._last_begun}"

    def finish(self, version_dir: str, tag: str, metadata: str) -> None:
        """Commit a version by writing a marker file that contains `metadata`."""
        self.write_text(f"{version_dir}/{self._MARKER}{tag}", metadata)
        if self._remembered is not None:
            self._remembered[self.number_of(version_dir)] = tag

    def note(self, version: int, tag: str) -> str:
        """Read the metadata of a committed version."""
        return self.read_text(f"version={version}/{self._MARKER}{tag}")

    def newest(self) -> tuple[str, str]:
        """Return the directory name and metadata of the latest committed version."""
        committed = self.finished()
        if not committed:
            raise FileNotFoundError(f"{self.path} has no finished version")
        version = next(reversed(committed))
        return f"version={version}", self.note(version, committed[version])

    def expire(self, before: int) -> None:
        """Delete versions older than `before`, but only those created by this instance."""
        for version in sorted(version for version in self._made if version < before):
            self._fs.delete(self._child(f"version={version}"), True)
            self._made.remove(version)
            if self._remembered is not None:
                self._remembered.pop(version, None)
