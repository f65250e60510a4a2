"""Read input streams and start streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficsift.sources import files
from trafficsift.sources.hits import HIT_SCHEMA, flatten_hits
from trafficsift.sources.registry import Registry
from trafficsift.sources.scratch import scratch_scope
from trafficsift.sources.warehouse import Warehouse, normalize_dataset_names
from trafficsift.streaming.timeliness import (
    MAX_DELAY_SECONDS,
    build_heartbeat,
    with_event_time,
)

BatchHandler = Callable[[DataFrame, int], None]

# Registered keys: a static DataFrame, or a registry or callable that is queried for each batch.
KnownKeysSource = DataFrame | Registry | Callable[[], DataFrame]

FILES_PER_BATCH = 10_000

is_backfilling = ContextVar("is_backfilling", default=False)


def read_hit_stream(
    warehouse: Warehouse,
    *datasets: str,
    files_per_batch: int = FILES_PER_BATCH,
    max_delay: int = MAX_DELAY_SECONDS,
    heartbeats: str | None = None,
) -> DataFrame:
    """Stream flattened hits from existing and new files in the sites' tables.

    Each site is read with its own table's schema, since cart flags differ, and is watermarked
    separately, so a site that is ahead cannot close another's windows. A site with no data since
    the query started therefore keeps all windows open until :func:`send_heartbeat` writes a
    heartbeat for it to the ``heartbeats`` directory. Pass ``heartbeats`` for windowed queries
    only.
    """

    def read_site_stream(dataset: str) -> DataFrame:
        raw_hits = warehouse.stream(
            dataset + warehouse.suffix, maxFilesPerTrigger=files_per_batch
        )
        hits = flatten_hits(raw_hits, dataset, warehouse.fields)
        if heartbeats:
            reader = warehouse.spark.readStream.schema(HIT_SCHEMA)
            hits = hits.unionByName(reader.parquet(f"{heartbeats}/{dataset}/*.parquet"))
        return with_event_time(hits, max_delay)

    dataset_names = normalize_dataset_names(datasets or warehouse.datasets)
    return reduce(DataFrame.unionByName, map(read_site_stream, dataset_names))


def send_heartbeat(
    spark: SparkSession, heartbeats: str, dataset: str, timestamp: datetime
) -> None:
    """Write a heartbeat to advance an idle site's watermark.

    Streams must already have read every hit that the site received before ``timestamp``.
    """
    heartbeat = build_heartbeat(spark.createDataFrame([], HIT_SCHEMA), F.lit(timestamp))
    heartbeat.write.parquet(
        f"{heartbeats}/{normalize_dataset_names([dataset])[0]}", mode="append"
    )


def get_registered_keys(known: KnownKeysSource) -> DataFrame:
    """Return the currently registered keys."""
    if isinstance(known, Registry):
        return known.keys()
    return known if isinstance(known, DataFrame) else known()


def start(
    stream: DataFrame,
    batch_handler: BatchHandler,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``batch_handler``.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running. Otherwise it stops after
    processing all available data. It resumes from ``<output>/checkpoint``, and a failed batch is
    replayed with the same ID.
    """
    spark = stream.sparkSession
    if not is_backfilling.get() and files.exists(spark, f"{output}/waiting"):
        raise ValueError(
            f"{output} belongs to a backfill, which a live stream cannot continue"
        )

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
