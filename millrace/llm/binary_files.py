"""Binary file writes and byte-range reads within tasks, which Spark's built-in formats do not support.

Paths may be on any file system that Arrow supports: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def attempt_file_name(extension: str) -> str:
    """Return a file name that sorts by partition ID and is unique across task attempts."""
    return f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.{extension}"


def create_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_path(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None)


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_path(path)
    return filesystem.open_input_file(fs_path)


def read_exactly(file: pa.NativeFile, offset: int, size: int) -> bytes:
    content = file.read_at(size, offset)
    if len(content) != size:
        raise OSError(f"the file ends before byte {offset + size}")
    return content


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (optional scheme, not percent-encoded) to an Arrow file system and path."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
    return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
