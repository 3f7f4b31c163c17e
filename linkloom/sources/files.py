"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import threading
import time
import uuid
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession

# A local rename overwrites its target, so serialize renames across the threads of this process.
_publish_lock = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of everything matching a path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def get_path_age(spark: SparkSession, path: str) -> timedelta:
    """Return the time since a file or directory was last modified."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime() / 1000
    return timedelta(seconds=time.time() - modified_at)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves identically in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, skipping hidden ones as Spark's readers do."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, destination: str) -> bool:
    """Rename a file or directory. Do nothing and return False if the destination exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, destination_path = _get_filesystem_and_path(spark, destination)
    with _publish_lock:
        if not fs.exists(destination_path) and fs.rename(source_path, destination_path):
            return True
    if not fs.exists(destination_path):
        raise OSError(f"could not move {source} to {destination}")
    return False


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file written by `publish_json`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, value: Any) -> bool:
    """Atomically create a small JSON file. Return False if it already exists."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, temp_hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(temp_hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    if move(spark, temp_path, path):
        return True
    fs.delete(temp_hadoop_path, False)
    return False


class ManagedFolder:
    """A uniquely named directory. These are the only directories this library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
