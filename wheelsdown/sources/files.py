"""Metadata operations and small text file I/O on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI of a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder in ``parent`` that is hidden from Spark readers and deleted on exit."""
    folder = f"{parent}/_scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


class VersionedFolder:
    """Versioned output with one subfolder per version, where readers use the latest committed version.

    Readers therefore never see missing or partially written output. If ``keep`` is set, a writer retains only its
    latest ``keep`` versions. It never deletes versions created by other writers.
    """

    FINISHED = "_FINISHED"

    def __init__(
        self, spark: SparkSession, folder: str, keep: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._keep = keep
        self._made: list[str] = []

    def newest(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        version_dirs = (f"{self._folder}/{name}" for name in reversed(self._names()))
        return next(
            (
                path
                for path in version_dirs
                if exists(self._spark, f"{path}/{self.FINISHED}")
            ),
            None,
        )

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the context exits without an error."""
        version_dir = (
            f"{self._folder}/{max(map(int, self._names()), default=0) + 1:012}"
        )
        make_folder(self._spark, version_dir)
        yield version_dir
        write_text(self._spark, f"{version_dir}/{self.FINISHED}", "")
        self._made.append(version_dir)
        if self._keep and len(self._made) > self._keep:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, self._made.pop(0))
            fs.delete(hadoop_path, True)

    def _names(self) -> list[str]:
        return [
            name for name in list_names(self._spark, self._folder) if name.isdecimal()
        ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_json(spark: SparkSession, path: str, contents: object) -> None:
    """Write a small JSON file, such as fitted parameters or run metadata."""
    write_text(spark, path, json.dumps(contents))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_text(spark, path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
