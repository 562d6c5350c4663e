"""Paths on any Spark-accessible file system, and the atomic rename that commits rely on.

All output is first staged in a private `Draft` directory and then renamed to its final path.
The rename never overwrites, so readers never see partial output and exactly one of two concurrent
writers succeeds. This requires a file system with atomic renames, such as HDFS, ADLS or NFS.
"""

from __future__ import annotations

import copy
import errno
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

DRAFTS = "_drafts"
SET_ASIDE = "_set_aside"

# Object store schemes, where a rename is a non-atomic copy that can expose partial output.
_OBJECT_STORES = (
    "cos",
    "cosn",
    "gs",
    "obs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
)


class Location:
    """A file or directory path. `location / "name"` returns a child location."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(os.fspath(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str | int) -> Location:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def parent(self) -> Location:
        parent = copy.copy(self)
        parent.path = self.path.rpartition("/")[0]
        return parent

    @property
    def renames_atomically(self) -> bool:
        return self.path.partition(":")[0] not in _OBJECT_STORES

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        child_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in child_names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename atomically, or raise `FileExistsError` if the target already exists."""
        source = self._hadoop_path
        destination = target._hadoop_path
        if self._fs.getScheme() == "file":
            _move_mounted(source.toUri().getPath(), destination.toUri().getPath())
            return
        target.parent.make_folder()
        if target.exists() or not self._fs.rename(source, destination):
            raise (FileExistsError if target.exists() else OSError)(
                f"cannot move to {target.path}"
            )
        # If a concurrent writer just created the target, Hadoop moves the source inside it.
        nested = target / source.getName()
        if nested.exists():
            self._fs.rename(nested._hadoop_path, source)
            raise FileExistsError(f"cannot move to {target.path}")

    def set_aside(self, name: str) -> None:
        """Archive a child under `_set_aside` so that its name can be reused."""
        (self / name).move_to(self / SET_ASIDE / uuid.uuid4().hex / name)

    @property
    def _hadoop_path(self):
        return self._path_class(self.path)


@dataclass(frozen=True)
class FileSet:
    """The files Spark discovers at `paths`, optionally restricted to the `file_key` values in `only`."""

    spark: SparkSession
    paths: str | Sequence[str]
    only: Sequence[int] | None = None

    def load(
        self, format: str, schema: str | None = None, **options: object
    ) -> DataFrame:
        """Read the files. Spark prunes its file list by the path filter, so excluded files are never opened."""
        df = self.spark.read.load(self.paths, format, schema, **options)
        if self.only is None:
            return df
        return df.where(
            f"xxhash64(_metadata.file_path) IN ({', '.join(f'{key}L' for key in self.only)})"
        )


def file_key(path_col: str) -> Column:
    """Hash a column of file paths, which must be in the form Spark's readers report."""
    return xxhash64(path_col)


class Draft:
    """A private staging directory under `root`, hidden from readers until moved to its final path.

    As a context manager, it returns its location and deletes anything left there on exit.
    """

    def __init__(self, root: Location):
        self.location = root / DRAFTS / uuid.uuid4().hex

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *_exc_info) -> None:
        self.discard()

    def discard(self) -> None:
        self.location._fs.delete(self.location._hadoop_path, True)


class InPlaceDraft(Draft):
    """A draft staged at its final path, which is unique to the writer and unknown to readers until commit.

    It is never deleted, because an unacknowledged commit may still have succeeded.
    """

    def __init__(self, location: Location):
        self.location = location

    def discard(self) -> None:
        pass


def _move_mounted(source: str, target: str) -> None:
    """Move with system calls that, unlike Hadoop's local rename, never overwrite files or merge directories."""
    os.makedirs(os.path.dirname(target), exist_ok=True)
    if os.path.isfile(source):
        os.link(source, target)
        os.unlink(source)
        return
    try:
        os.rename(source, target)
    except OSError as error:
        if error.errno in (errno.ENOTEMPTY, errno.EEXIST):
            raise FileExistsError(target) from error
        raise
