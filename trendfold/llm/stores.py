"""Binary files in the shared folder, written and range-read inside tasks.

Paths may be local paths or URIs of any store that pyarrow opens (``file``, ``hdfs``,
``s3``, ``gs``).
"""

from __future__ import annotations

import re

import pyarrow.fs as pafs
from pyspark.sql import DataFrame


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    if re.match(r"file:/(?!/)", path):
        path = "file://" + path.removeprefix("file:")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def write_file(path: str, *parts: bytes) -> int:
    """Write ``parts`` one after another as the new file ``path``; returns its length.

    Callers use a name of their own for every task attempt and pass on only the
    names of finished files, so a retried or duplicated task does no harm.
    """
    store, inner = open_store(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    with store.open_output_stream(inner) as out:
        return sum(out.write(part) or len(part) for part in parts)


class RangeReader:
    """Reads byte ranges of one file without loading the rest."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        self._file = store.open_input_file(inner)
        self.size = self._file.size()

    def read(self, start: int, length: int) -> bytes:
        self._file.seek(start)
        return self._file.read(length)

    def close(self) -> None:
        self._file.close()

    def __enter__(self) -> RangeReader:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


def spread(files: DataFrame, most: int = 20_000) -> DataFrame:
    """Deal a written table of file names over tasks, one file each up to ``most`` tasks."""
    return files.repartition(max(1, min(files.count(), most)))
