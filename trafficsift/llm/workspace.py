"""Scratch space for multi-step operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trafficsift.session import configured
from trafficsift.sources.scratch import new_scratch_path, scratch_scope

_SPARK_SETTINGS = {
    # Each step is materialized to shared storage, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete this block's scratch tables on exit, except those saved with the yielded function."""
    output_dir = new_scratch_path(spark, "kept")

    def save_result(df: DataFrame, compression: str | None = None) -> DataFrame:
        path = f"{output_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression=compression)
        return spark.read.schema(df.schema).parquet(path)

    with configured(spark, _SPARK_SETTINGS), scratch_scope(spark):
        yield save_result
