"""List and move files on any file system that Spark supports, using the Hadoop FileSystem API."""

import json
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_MOVES = 16
# File systems that update a directory's modification time when an entry is added or removed.
_SCHEMES_WITH_DIR_MTIME = ("file", "hdfs", "viewfs")


def make_file_timestamp() -> str:
    """Return the current UTC time as a lexicographically sortable string for use in file names."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_input_paths(df: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded input file paths of ``df``."""
    return sorted(map(unquote, df.inputFiles()))


class FileSystemClient:
    """Client for the file system containing ``path``. Handles only paths and small metadata files, never row data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._system.mkdirs(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
        return list(self._entries(directory))

    def sizes(self, directory: str) -> dict[str, int]:
        """Return the size in bytes of every data file under a directory, keyed by relative path."""
        file_sizes = {}
        pending_dirs = [("", self._path(directory))] if self.exists(directory) else []
        while pending_dirs:
            prefix, path = pending_dirs.pop()
            for name, status in self._listing(path).items():
                if status.isDirectory():
                    pending_dirs.append((f"{prefix}{name}/", status.getPath()))
                else:
                    file_sizes[prefix + name] = status.getLen()
        return file_sizes

    def changed_at(self, directory: str) -> int | None:
        """Return when the directory's direct entries last changed, in epoch milliseconds. None on an object store."""
        has_dir_mtime = self._system.getUri().getScheme() in _SCHEMES_WITH_DIR_MTIME
        return (
            self._system.getFileStatus(self._path(directory)).getModificationTime()
            if has_dir_mtime
            else None
        )

    def move(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, whose parent directory must already exist."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, moves: Sequence[tuple[str, str]]) -> None:
        """Move files concurrently, since object stores rename by copying. Wait for all moves, even if one fails."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    self.make_folder, {target.rpartition("/")[0] for _, target in moves}
                )
            )
            for future in [pool.submit(self.move, *move) for move in moves]:
                future.result()

    def missing(self, source: str, target: str) -> list[str]:
        """Return the relative paths of the files and whole directories under ``source`` that ``target`` lacks."""
        missing_paths = []
        for name, status in self._entries(source).items():
            if not self.exists(f"{target}/{name}"):
                missing_paths.append(name)
            elif status.isDirectory():
                missing_paths += [
                    f"{name}/{child}"
                    for child in self.missing(f"{source}/{name}", f"{target}/{name}")
                ]
        return missing_paths

    def remove(self, path: str) -> None:
        """Delete ``path`` recursively. Use only on paths that the caller wrote during the current run."""
        self._system.delete(self._path(path), True)

    def write_note(self, path: str, content: Any) -> None:
        """Atomically write a small JSON value to a new path, using a temporary file and a rename."""
        temp_path = "{}/_draft-{}".format(*path.rsplit("/", 1))
        self.write_text(temp_path, json.dumps(content))
        self.move(temp_path, path)

    def read_note(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def add_note(self, directory: str, content: Any) -> None:
        """Write a JSON metadata file named with the directory's next sequence number."""
        self.write_note(
            f"{directory}/{int(max(self.names(directory), default=0)) + 1:09}", content
        )

    def read_latest_note(self, directory: str) -> Any:
        """Read the directory's highest-numbered JSON metadata file, or return None if there is none."""
        names = self.names(directory)
        return self.read_note(f"{directory}/{names[-1]}") if names else None

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small file in place. Not atomic: an interruption may leave a partial file."""
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entries(self, directory: str) -> dict[str, Any]:
        return self._listing(self._path(directory)) if self.exists(directory) else {}

    def _listing(self, path: Any) -> dict[str, Any]:
        statuses = {
            status.getPath().getName(): status
            for status in self._system.listStatus(path)
        }
        return {
            name: statuses[name]
            for name in sorted(statuses)
            if not name.startswith(("_", "."))
        }
