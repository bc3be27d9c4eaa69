"""List, read, write and move files by path from inside Spark tasks.

Spark's readers skip empty files and names that begin with "_" or ".", and fail on paths containing a colon. Its
writers generate their own file names. Arrow's file systems have none of these limitations.
"""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

BYTES_PER_BATCH = 16 << 20
LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_at": pa.timestamp("us", "UTC")}
)
CHUNKS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "skipped": pa.int64(),
        "header": pa.binary(),
        "content": pa.binary(),
    }
)

Batches = Iterator[pa.RecordBatch]


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def write_files(folder_uri: str, batches: Batches) -> Batches:
    """Write each (path, content) row under ``folder_uri`` and yield file counts. Retries are idempotent."""
    filesystem, root = resolve_filesystem(folder_uri)
    created_folders = set()
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"the path {path!r} leads out of the target folder")
            target = f"{root}/{path}"
            if (folder := posixpath.dirname(target)) not in created_folders:
                filesystem.create_dir(folder)
                created_folders.add(folder)
            with filesystem.open_output_stream(target, compression=None) as stream:
                stream.write(content.as_buffer())
        yield pa.record_batch({"n_files": [batch.num_rows]})


def move_files(folder_uri: str, batches: Batches) -> Batches:
    """Move each ``source`` to its ``target`` under ``folder_uri``, skipping existing targets so retries are safe."""
    filesystem, root = resolve_filesystem(folder_uri)
    for batch in batches:
        for move in batch.to_pylist():
            source = f"{root}/{move['source']}"
            target = f"{root}/{move['target']}"
            if filesystem.get_file_info(target).type == FileType.NotFound:
                filesystem.create_dir(posixpath.dirname(target))
                filesystem.move(source, target)
        yield pa.record_batch({"n_files": [batch.num_rows]})


def list_files(folder_uri: str, batches: Batches) -> Batches:
    """Recursively list the files in each ``folder``. Input and output paths are relative to ``folder_uri``."""
    filesystem, root = resolve_filesystem(folder_uri)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            entries = filesystem.get_file_info(
                FileSelector(f"{root}/{folder}", allow_not_found=True, recursive=True)
            )
            if files := [
                (info.path[len(root) + 1 :], info.size, info.mtime)
                for info in entries
                if info.is_file
            ]:
                yield pa.record_batch(list(zip(*files)), LISTING_SCHEMA)


def _read_range(
    filesystem: FileSystem, path: str, start: int, end: int
) -> tuple[bytes, bytes]:
    """Return the file's header line and all complete lines that begin in the byte range [start, end)."""
    with io.BufferedReader(filesystem.open_input_file(path)) as file:
        header = file.readline()
        file.seek(max(start - 1, 0))
        if start:
            file.readline()
        content = file.read(max(end - file.tell(), 0))
        return header, (
            content + file.readline()
            if content and not content.endswith(b"\n")
            else content
        )


def count_lines(folder_uri: str, batches: Batches) -> Batches:
    """Append ``n_lines`` to each (path, start, end) row: the number of newlines in its ``read_ranges`` content."""
    filesystem, root = resolve_filesystem(folder_uri)
    for batch in batches:
        byte_ranges = (
            (f"{root}/{row['path']}", row["start"], row["end"])
            for row in batch.to_pylist()
        )
        counts = [
            _read_range(filesystem, *byte_range)[1].count(b"\n")
            for byte_range in byte_ranges
        ]
        yield batch.append_column("n_lines", pa.array(counts, pa.int64()))


def read_ranges(folder_uri: str, batches: Batches) -> Batches:
    """Read each (path, start, end, skipped) byte range as a chunk of complete lines with its file header."""
    filesystem, root = resolve_filesystem(folder_uri)
    chunks, n_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        header, content = _read_range(
            filesystem, f"{root}/{row['path']}", row["start"], row["end"]
        )
        chunks.append((row["path"], row["skipped"], header, content))
        n_bytes += len(content)
        if n_bytes >= BYTES_PER_BATCH:
            yield pa.record_batch(list(zip(*chunks)), CHUNKS_SCHEMA)
            chunks, n_bytes = [], 0
    if chunks:
        yield pa.record_batch(list(zip(*chunks)), CHUNKS_SCHEMA)
