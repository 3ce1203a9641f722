"""Utilities for directories and small files on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Collection, Iterator

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI Spark uses for ``path``. Other tools treat paths without a scheme as local."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for scratch directories that the caller has just created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def last_to_first(spark: SparkSession, folder: str, suffix: str) -> Iterator[str]:
    """Yield paths under ``folder`` ending in ``suffix``, in descending order. Subdirectories are listed lazily."""
    for name in reversed(list_names(spark, folder)):
        path = f"{folder}/{name}"
        yield from (
            [path] if name.endswith(suffix) else last_to_first(spark, path, suffix)
        )


def list_paths_excluding(
    spark: SparkSession, folder: str, excluded: Collection[str]
) -> list[str]:
    """Return the fewest paths covering all non-hidden entries in ``folder`` except the ``excluded`` relative paths."""
    remaining_paths = []
    for name in list_names(spark, folder):
        if excluded_subpaths := [
            path.removeprefix(f"{name}/")
            for path in excluded
            if path.startswith(f"{name}/")
        ]:
            remaining_paths += list_paths_excluding(
                spark, f"{folder}/{name}", excluded_subpaths
            )
        elif name not in excluded:
            remaining_paths.append(f"{folder}/{name}")
    return remaining_paths


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"Could not move {source} to {target}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using `create_file`."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, failing if it already exists."""
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)
