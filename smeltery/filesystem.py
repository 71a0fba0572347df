"""Lightweight metadata operations on Hadoop-compatible file systems."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether the name indicates metadata, a marker or an incomplete upload rather than data."""
        return self.name.startswith(("_", "."))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def without_globs(path: str) -> str:
    """Escape characters that Spark readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> Iterator[FileEntry]:
    """Lazily list a folder's entries. A file yields its own entry, and a missing path yields nothing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        listing = fs.listStatusIterator(hadoop_path)
        while listing.hasNext():
            status = listing.next()
            yield FileEntry(
                status.getPath().toString(), status.isDirectory(), status.getLen()
            )


def find_first_data_file(spark: SparkSession, path: str) -> FileEntry | None:
    """Return the first non-empty, non-hidden file found at or below ``path``, or None."""
    for entry in children(spark, path):
        if entry.is_hidden:
            continue
        candidate = (
            find_first_data_file(spark, entry.path) if entry.is_folder else entry
        )
        if candidate and candidate.size:
            return candidate
    return None


def read_leading_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents, unless it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def _create_unique_folder(spark: SparkSession, parent: str):
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def create_transient_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique temporary folder in ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary folder in ``parent`` that is deleted when the context exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def swap_in(spark: SparkSession, source: str, target: str, archive_folder: str) -> None:
    """Replace ``target`` with ``source``, first moving any existing target into ``archive_folder``."""
    if exists(spark, target):
        move(spark, target, f"{archive_folder}/{target.rstrip('/').rpartition('/')[2]}")
    move(spark, source, target)


def create_file(
    spark: SparkSession, folder: str, name: str, content: str | bytes
) -> None:
    """Write a small file under a hidden name, then rename it so readers never see a partial write."""
    temp_path = f"{folder}/.{name}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    move(spark, temp_path, f"{folder}/{name}")
