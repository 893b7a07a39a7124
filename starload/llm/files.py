"""Files that tasks write to, and read from, the shared store that the session names."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's or file's URI, and its path there."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def new_file(folder: str, suffix: str) -> str:
    """A name that no other task, and no other attempt of this task, writes to."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
