"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_folders_containing(
    spark: SparkSession, folder: str, file_name: str
) -> list[str]:
    """Return the names of the subfolders that contain ``file_name``."""
    fs, glob_path = _get_fs_and_path(
        spark, re.sub(r"[*?{}\[\]]", r"\\\g<0>", folder) + f"/*/{file_name}"
    )
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(glob_path) or []
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, raising ``FileExistsError`` if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


class OwnedFolder:
    """A uniquely named folder owned by the current run. Only owned folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def create(self) -> None:
        """Create the folder explicitly. Otherwise it is created on first write."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)

    def move_to(self, target: str) -> None:
        """Move the folder to ``target`` and update its path."""
        move(self._spark, self.path, target)
        self.path = target

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self.create()
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[OwnedFolder]:
    """Yield a hidden staging folder and rename it to ``target`` if the block succeeds.

    The target is not created if the block fails, writes nothing or deletes the staging folder.
    """
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    staging = OwnedFolder(
        spark, fs.makeQualified(target_path).getParent().toString(), "_staging"
    )
    try:
        yield staging
        if exists(spark, staging.path):
            staging.move_to(target)
    except Exception:
        staging.remove()
        raise
