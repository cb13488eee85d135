"""Binary files that tasks write and read in a folder shared by all executors.

Folders may be plain paths or URIs that pyarrow can open (``file``, ``hdfs``, ``s3``, ``gs``).
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem


def _located(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def make_folder(uri: str) -> None:
    fs, path = _located(uri)
    fs.create_dir(path, recursive=True)


def write_file(uri: str, parts: list[bytes]) -> None:
    """Write under a name of its own, then give it its final name: a repeated or lost task leaves no half file."""
    fs, path = _located(uri)
    fs.create_dir(path.rpartition("/")[0], recursive=True)
    partial = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(partial) as out:
        for part in parts:
            out.write(part)
    fs.move(partial, path)


def open_file(uri: str) -> pa.NativeFile:
    """The file for reading at any offset."""
    fs, path = _located(uri)
    return fs.open_input_file(path)
