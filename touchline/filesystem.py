"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a marker file containing ``text``; fail if it already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    rename(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file written by :func:`create_marker`."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory; fail if ``target`` already exists."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def commit_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a staged file to ``target``, overwriting it. Atomic if the file system supports atomic renames."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(hadoop.Path(source)),
        fs.makeQualified(target_path),
        rename_options,
    )


@contextmanager
def working_folder(spark: SparkSession, parent_dir: str, label: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent_dir`` and delete it on exit.

    This is the only place where the library deletes anything.
    """
    temp_dir = f"{parent_dir}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
