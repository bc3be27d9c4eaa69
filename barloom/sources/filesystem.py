"""File and directory operations needed to publish a table, on whichever file system Spark is using."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cached_property, partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import SparkSession

from barloom.kernels.files import move_files, resolve_filesystem

# Up to this many moves run in a thread pool on the driver. Larger batches justify a Spark job.
MAX_LOCAL_MOVES = 64


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(("_", "."))


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``. It deliberately has no delete operation."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._home = path
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, folder: str, hidden: bool = False) -> dict[str, bool]:
        """Map each name in ``folder`` to whether it is a directory. Set ``hidden`` to include hidden entries."""
        if not self.exists(folder):
            return {}
        statuses = self._fs.listStatus(self._path(folder))
        listing = sorted(
            (status.getPath().getName(), status.isDirectory()) for status in statuses
        )
        return {
            name: is_dir for name, is_dir in listing if hidden or not is_hidden(name)
        }

    def files(self, folder: str) -> dict[str, int]:
        """Recursively list the files Spark would read under ``folder``, mapping relative path to size."""
        if not self._is_open_to_arrow:
            return self._walk(folder)
        filesystem, root = resolve_filesystem(self.uri(folder))
        file_infos = filesystem.get_file_info(
            FileSelector(root, allow_not_found=True, recursive=True)
        )
        sizes = sorted(
            (info.path[len(root) + 1 :], info.size)
            for info in file_infos
            if info.is_file
        )
        return {
            file: size
            for file, size in sizes
            if not any(map(is_hidden, file.split("/")))
        }

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, folder: str, moves: Sequence[Sequence[str]]) -> None:
        """Run the (source, target) moves under ``folder`` in parallel, skipping any already completed."""

        def move_if_target_absent(source: str, target: str) -> None:
            with suppress(FileExistsError):
                self.move(f"{folder}/{source}", f"{folder}/{target}")

        if len(moves) > MAX_LOCAL_MOVES and self._is_open_to_arrow:
            moves_df = self._spark.createDataFrame(
                pa.table(list(zip(*moves)), ["source", "target"])
            )
            moves_df.mapInArrow(
                partial(move_files, self.uri(folder)), "n_files long"
            ).collect()
        elif moves:
            with ThreadPoolExecutor() as pool:
                list(pool.map(move_if_target_absent, *zip(*moves)))

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @cached_property
    def _is_open_to_arrow(self) -> bool:
        """Whether Arrow can access this file system.

        Arrow lists recursively in one call and works inside tasks, but supports fewer file systems than Hadoop.
        """
        try:
            resolve_filesystem(self.uri(self._home))
        except (OSError, pa.ArrowException):
            return False
        return True

    def _walk(self, folder: str) -> dict[str, int]:
        sizes = {}
        for name, is_dir in self.entries(folder).items():
            if is_dir:
                sizes |= {
                    f"{name}/{file}": size
                    for file, size in self._walk(f"{folder}/{name}").items()
                }
            else:
                sizes[name] = self._fs.getFileStatus(
                    self._path(f"{folder}/{name}")
                ).getLen()
        return sizes
