"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and the fully qualified Hadoop Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path, including its scheme."""
    return resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, require_path(spark, path))
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is missing or is an empty folder."""
    fs, hadoop_path = resolve_path(spark, path)
    return not fs.exists(hadoop_path) or not len(fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path)]


def uri_to_glob(file_uri: str) -> str:
    """Convert a file URI reported by a scan to an escaped glob that matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_uri))


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise `FileNotFoundError` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    return path


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)
