"""File system utilities for any Hadoop-compatible file system that Spark can access."""

import re
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to an absolute, escaped URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_inside(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether the fully qualified URI `path` is under `folder`, which may be unqualified."""
    fs, hadoop_path = _resolve(spark, folder)
    return path.startswith(join(fs.makeQualified(hadoop_path).toString(), ""))


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in `folder` that match a glob pattern."""
    return [entry.getPath().getName() for entry in _glob(spark, folder, pattern)]


def list_empty_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names of the zero-byte files that match a glob pattern."""
    entries = _glob(spark, folder, pattern)
    return [
        entry.getPath().getName()
        for entry in entries
        if not entry.getLen() and entry.isFile()
    ]


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to `target`, which must not already exist."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy_args = *_resolve(spark, source), *_resolve(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*copy_args, False, False, hadoop_conf)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file. Fails without overwriting if the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file to `target`, which must not already exist."""
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a scratch folder just created by this run for deletion on application exit."""
    fs, hadoop_path = _resolve(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def delete_if_registered(spark: SparkSession, own_folder: str) -> None:
    """Delete a folder immediately, but only if it was registered with `delete_on_exit`."""
    fs, hadoop_path = _resolve(spark, own_folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def delete_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Use only for folders that this run named and created."""
    fs, hadoop_path = _resolve(spark, own_folder)
    fs.delete(hadoop_path, True)


def _glob(spark: SparkSession, folder: str, pattern: str) -> Iterable[JavaObject]:
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _resolve(spark, join(escaped_folder, pattern))
    return fs.globStatus(hadoop_path) or []


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
