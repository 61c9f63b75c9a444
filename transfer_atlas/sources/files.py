"""Small-file utilities for any file system supported by Spark's Hadoop client."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, path = resolve_path(spark, location)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def get_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that forces static overwrite and a ``_SUCCESS`` marker in any session."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Check for the ``_SUCCESS`` marker left by a completed ``get_overwrite_writer`` write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it is missing."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.mkdirs(path):
        raise OSError(f"could not create {folder}")


def move_children(spark: SparkSession, folder: str, target: str) -> None:
    """Move a directory's contents by rename to an existing directory on the same file system."""
    for name in list_child_names(spark, folder):
        fs, path = resolve_path(spark, f"{folder}/{name}")
        if not fs.rename(path, resolve_path(spark, f"{target}/{name}")[1]):
            raise OSError(f"could not move {folder}/{name} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    fs, path = resolve_path(spark, location)
    if not fs.exists(path):
        return ""
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, path = resolve_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())
