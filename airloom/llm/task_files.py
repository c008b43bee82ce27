"""Read and write raw files on shared storage from within Spark tasks.

Paths are fully qualified URIs on a file system PyArrow supports: ``file``, ``hdfs``, ``s3``, ``gs`` or ``abfs``.
"""

import uuid
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_MAX_OPEN_FILES = 16


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def create_task_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file unique to the current task attempt and return its name and output stream.

    The task includes the file name in its output rows, and Spark commits the output of only one attempt, so
    files written by failed or speculative attempts are never referenced.
    """
    name = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}{suffix}"
    file_system, path = _resolve_filesystem(folder)
    if isinstance(file_system, LocalFileSystem):
        file_system.create_dir(path)
    return name, file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


class RangeReader:
    """Reads byte ranges using an LRU cache of open file handles."""

    def __init__(self):
        self._open = lru_cache(_MAX_OPEN_FILES)(_open_random_access)

    def read(self, uri: str, offset: int, length: int) -> bytes:
        data = self._open(uri).read_at(length, offset)
        if len(data) < length:
            raise EOFError(f"{uri} ends before byte {offset + length}")
        return data


def _open_random_access(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)
