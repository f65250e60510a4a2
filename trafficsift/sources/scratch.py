"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, is read column by column, and has a known size
from which Spark can decide whether to broadcast it.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trafficsift.sources.files import OwnedFolder

_application_folders: dict[tuple[str, str], OwnedFolder] = {}
_scope_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="trafficsift-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path, cleaned up when its :func:`scratch_scope` or the application exits."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit so they do not accumulate during long runs."""
    folder = OwnedFolder(spark, _get_application_folder(spark).path, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back with ``reader`` or the original session."""
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    parent = get_checkpoint_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        _application_folders[key] = OwnedFolder(spark, parent, "trafficsift")
        _application_folders[key].remove_at_exit()
    return _application_folders[key]
