"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or anything matching a glob pattern, exists."""
    return len(_glob_status(spark, pattern)) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    return any(status.isFile() for status in _glob_status(spark, path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def parent(spark: SparkSession, path: str) -> str:
    """Return the parent folder of a path."""
    return _resolve_path(spark, path)[1].getParent().toString()


@contextmanager
def staging(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path that readers of ``folder`` ignore, and delete it on exit."""
    staging_path = join_path(folder, f"_staging-{uuid.uuid4().hex}")
    fs, path = _resolve_path(spark, staging_path)
    try:
        yield staging_path
    finally:
        fs.delete(path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, overwriting it atomically if the file system allows."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    src, dst = (_resolve_path(spark, path)[1] for path in (source, target))
    context = hadoop_fs.FileContext.getFileContext(
        dst.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(src, dst, options)


def _glob_status(spark: SparkSession, pattern: str):
    fs, path = _resolve_path(spark, pattern)
    return fs.globStatus(path) or []


def _resolve_path(spark: SparkSession, text: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(text))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)
