"""Files that tasks write to, and read from, the folder all executors share."""

from __future__ import annotations

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder given as a path or URI (``file:``, ``hdfs:``, ``s3:`` ...)."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
