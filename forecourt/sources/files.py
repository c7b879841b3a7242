"""Utilities for listing and moving files on any Hadoop file system configured in Spark.

These functions never delete or overwrite a file.
"""

import re
import uuid
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File or directory metadata. `modified` is in milliseconds since the Unix epoch."""

    path: str
    name: str
    size: int
    modified: int


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_file_info(status: JavaObject) -> FileInfo:
    path = status.getPath().toString()
    return FileInfo(
        path, path.rpartition("/")[2], status.getLen(), status.getModificationTime()
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_info(spark: SparkSession, path: str) -> FileInfo:
    """Return metadata for `path`, or raise FileNotFoundError if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such file: {path}")
    return _to_file_info(fs.getFileStatus(hadoop_path))


def list_folder(spark: SparkSession, folder: str, pattern: str = "*") -> list[FileInfo]:
    """List entries matching a glob pattern, sorted by name; empty if `folder` does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_java_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(map(_to_file_info, statuses), key=lambda entry: entry.name)


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of an optionally compressed UTF-8 file, or None if it is empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = _get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
    with closing(
        _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    ) as reader:
        return reader.readLine()


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file, creating parent directories; raise FileExistsError if `destination` exists."""
    fs, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(spark, destination)
    if fs.exists(target):
        raise FileExistsError(f"Already there: {destination}")
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {destination}")


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)
