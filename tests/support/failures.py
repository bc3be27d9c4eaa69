"""Fault injection helpers for testing that interrupted jobs can be rerun."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from barloom.sources.filesystem import FileSystem

INJECTED_FAILURE_MESSAGE = "made-up stop"


@contextmanager
def inject_failure_before_move(should_stop: Callable[[str], bool]) -> Iterator[None]:
    """Fail before any file move whose target satisfies ``should_stop``, and assert that the block raises."""
    original_move = FileSystem.move

    def failing_move(filesystem: FileSystem, source: str, target: str) -> None:
        if should_stop(target):
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_move(filesystem, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(FileSystem, "move", failing_move)
        yield


def parquet_file_mtimes(directory: Path) -> dict[str, int]:
    """Map each Parquet file under ``directory`` to its modification time, to detect rewrites."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
    }
