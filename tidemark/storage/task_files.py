"""Executor-side helpers for listing directories and reading files or byte ranges.

Spark's readers take their paths from the driver, start at the first byte and cannot isolate failures
per file. These functions avoid those limits, but only work on file systems that Arrow supports and
use the credentials from the executor's environment.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents.
SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
}
# Maps the extensions of compressed (non-splittable) files to Arrow codecs, or None if unsupported.
CODECS = {
    "bz2": "bz2",
    "deflate": None,
    "gz": "gzip",
    "lz4": None,
    "snappy": None,
    "zst": "zstd",
}

# Exceptions raised for missing, corrupt or inaccessible files.
READ_ERRORS = (OSError, pa.ArrowInvalid)

_BLOCK_BYTES = 1024 * 1024
_LINE_FEED, _QUOTE = ord("\n"), ord('"')

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def resolve(path: str) -> tuple[FileSystem, str]:
    """Resolve a `Location` path to an Arrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    root_uri = f"{SCHEMES[scheme]}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = FileSystem.from_uri(root_uri)
    fs, base_path = _filesystem_cache[root_uri]
    return fs, base_path.rstrip("/") + uri_path


def get_file_info(path: str) -> FileInfo:
    fs, fs_path = resolve(path)
    return fs.get_file_info(fs_path)


def children(folder: str) -> list[FileInfo] | None:
    """List the non-hidden entries of a directory, or return None if there is no such directory."""
    if get_file_info(folder).type != FileType.Directory:
        return None
    fs, fs_path = resolve(folder)
    return [
        child
        for child in fs.get_file_info(FileSelector(fs_path))
        if child.base_name[0] not in "._"
    ]


def iter_line_blocks(
    path: str,
    start: int,
    length: int,
    include_unterminated: bool = True,
    honour_quotes: bool = False,
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield `(offsets, lines)` blocks from byte `start` to byte `length`, with line feeds stripped.

    Compressed files are read in full, and their offsets count decompressed bytes. With `honour_quotes`,
    quoted line feeds do not end a line; this is only correct when reading a well-formed file from its start.
    """
    pending = b""
    for block in _iter_blocks(path, start, length):
        pending += block
        byte_values = np.frombuffer(pending, np.uint8)
        line_ends = np.flatnonzero(byte_values == _LINE_FEED) + 1
        if honour_quotes:
            line_ends = line_ends[
                np.flatnonzero(byte_values == _QUOTE).searchsorted(line_ends) % 2 == 0
            ]
        if len(line_ends):
            offsets = np.r_[0, line_ends]
            buffers = [
                None,
                pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(pending),
            ]
            yield start + offsets[:-1], pc.binary_slice(
                pa.Array.from_buffers(pa.binary(), len(line_ends), buffers), 0, -1
            )
            start = start + int(line_ends[-1])
            pending = pending[line_ends[-1] :]
    if pending and include_unterminated:
        yield np.array([start]), pa.array([pending])


def iter_parquet_batches(
    path: str, columns: list[str] | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield record batches from a Parquet file, reading `columns` (all by default) and ignoring missing ones."""
    fs, fs_path = resolve(path)
    with fs.open_input_file(fs_path) as stream:
        parquet_file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
        existing_cols = columns and [
            name for name in columns if name in parquet_file.schema_arrow.names
        ]
        yield from parquet_file.iter_batches(
            batch_size=8192, columns=existing_cols, use_threads=False
        )


def read_parquet_column_names(path: str) -> list[str]:
    fs, fs_path = resolve(path)
    return pq.read_schema(fs_path, filesystem=fs).names


def read_numbered_files(folder: str, start: int, suffix: str) -> Iterator[str]:
    """Yield the contents of small files named `<number><suffix>`, from `start` until one is missing."""
    for number in count(start):
        fs, fs_path = resolve(f"{folder}/{number}{suffix}")
        try:
            with fs.open_input_stream(fs_path) as stream:
                text = stream.read().decode()
        except FileNotFoundError:
            return
        yield text


def _iter_blocks(path: str, start: int, length: int) -> Iterator[bytes]:
    (fs, fs_path), suffix = resolve(path), path.rpartition(".")[2]
    if suffix in CODECS:
        if CODECS[suffix] is None:
            raise OSError(f"tasks cannot decompress .{suffix} files")
        with fs.open_input_stream(fs_path, CODECS[suffix]) as stream:
            yield from iter(lambda: stream.read(_BLOCK_BYTES), b"")
        return
    with fs.open_input_file(fs_path) as file:
        for offset in range(start, length, _BLOCK_BYTES):
            size = min(_BLOCK_BYTES, length - offset)
            if len(block := file.read_at(size, offset)) < size:
                raise OSError(
                    f"the file no longer has the {length} bytes that it was listed with"
                )
            yield block
