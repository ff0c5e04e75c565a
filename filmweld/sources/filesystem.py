"""Hadoop FileSystem wrappers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as it appears in Spark's file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, or a file's own name. Return an empty list if ``path`` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_metadata(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Map each file at or under ``path`` to its size and modification time, skipping hidden files as Spark does."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    metadata = {}
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        if entry_path.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            metadata |= get_file_metadata(spark, entry_path)
        else:
            metadata[entry_path] = [status.getLen(), status.getModificationTime()]
    return metadata


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file to ``target``, overwriting any existing file. Atomic if the file system supports it."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, destination = (
        hadoop.Path(qualify_path(spark, name)) for name in (path, target)
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        source.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, destination, options)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Callers must only pass directories they wrote in the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Like ``remove_folder``, but deferred until the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically overwrite a small JSON file. An interrupted write leaves either the old or the new content."""
    data = json.dumps(content, indent=2, ensure_ascii=False).encode()
    parent_dir, _, name = path.rpartition("/")
    fs, temp_path = _get_fs_and_path(spark, f"{parent_dir}/.{name}.next")
    stream = fs.create(temp_path, True)
    try:
        stream.write(data)
    finally:
        stream.close()
    rename(spark, temp_path.toString(), path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
