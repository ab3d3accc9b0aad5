"""Files that tasks write and read themselves, on any file system that pyarrow supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


@contextmanager
def new_file(
    folder: str, stem: str, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Open a file under a name of its own, and give its location and the stream.

    A task that runs twice never touches the files of its other attempt. Only the locations that
    a finished task returned count, so the leftovers of a lost executor are never read.
    """
    location = f"{folder}/{stem}-{uuid.uuid4().hex}{suffix}"
    files, path = _resolve_filesystem(location)
    files.create_dir(posixpath.dirname(path))
    with files.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield location, stream


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access. One on a mounted file system is memory-mapped."""
    files, path = _resolve_filesystem(location)
    return files.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    path = re.sub(r"^file:(//)?", "", location)
    if path.startswith("/"):
        return LocalFileSystem(use_mmap=True), path
    return FileSystem.from_uri(location)
