"""Path utilities and JSON metadata files for any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. Raise ``FileNotFoundError`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def remove(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete a temporary directory. Use only on directories that the caller has just created."""
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.delete(hadoop_path, True)


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a temporary directory that is deleted on application exit if it still exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a new JSON file via a temporary file and rename, so readers never see a partial write."""
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    temp_path = target_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(
            json.dumps(metadata, ensure_ascii=False, indent=2, default=str).encode()
        )
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not complete {path}")


def read_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path, wholetext=True).first().value)


def get_or_create_metadata(spark: SparkSession, path: str, metadata: dict) -> dict:
    """Return the metadata stored at ``path``, writing ``metadata`` first if the file does not exist."""
    if not exists(spark, path):
        write_metadata(spark, path, metadata)
    return read_metadata(spark, path)
