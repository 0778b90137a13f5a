"""Utilities for small metadata files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    jvm = spark._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    # Fetch the listing as one string, "{a,b}", to avoid several JVM calls per entry.
    listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    separator = f",{file_system.makeQualified(path).toString()}/"
    return sorted(f",{listing[1:-1]}".split(separator)[1:])


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a text file, creating parent folders as needed. Fails if the file exists."""
    write_bytes(spark, file_path, text.encode())


def write_bytes(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a binary file, creating parent folders as needed. Fails if the file exists."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small text file into a string."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder, creating parent folders. The destination must not exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, dest_path = _resolve_hadoop_path(spark, destination)
    if not (
        file_system.mkdirs(dest_path.getParent())
        and file_system.rename(source_path, dest_path)
    ):
        raise OSError(f"could not move {source} to {destination}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it when the context exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
