"""One way to reach a folder for writing, listing, reading and cleaning up.

Folders are given as a path or a URI (``file://``, ``hdfs://``, ``s3://``, ``gs://``, ...).  All
steps of a data source go through the same Arrow file system, so a folder that cannot be reached
raises an error instead of looking empty.
"""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``location`` and the path in it, without a trailing slash."""
    if re.match(r"file:/(?!//)", location):
        # Spark writes local folders as file:/x or file://host-less//x; both mean /x.
        location = "/" + location[len("file:"):].lstrip("/")
    if "://" in location:
        filesystem, path = fs.FileSystem.from_uri(location)
    elif re.match(r"[A-Za-z][A-Za-z0-9+.-]+:", location):
        raise ValueError(f"no file system for {location}")
    else:
        filesystem, path = fs.LocalFileSystem(), location
    return filesystem, path.rstrip("/")


def list_files(filesystem: fs.FileSystem, path: str, suffix: str = "",
               hidden: bool = False) -> list[fs.FileInfo]:
    """Files below ``path`` whose names end with ``suffix``, sorted by path.

    Names that start with ``.`` or ``_`` are left out unless ``hidden`` is set.
    """
    found = filesystem.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=False))
    return sorted((f for f in found if f.type == fs.FileType.File and f.path.endswith(suffix)
                   and (hidden or f.base_name[0] not in "._")), key=lambda f: f.path)
