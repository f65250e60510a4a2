"""Backfill the output of a windowed streaming query by replaying historical hits."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficsift.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from trafficsift.session import configured
from trafficsift.sources import files
from trafficsift.sources.versions import VersionedFolder
from trafficsift.streaming.runner import is_backfilling
from trafficsift.streaming.timeliness import (
    build_heartbeat,
    count_excluded_hits,
    log_arrival_report,
)

HITS_PER_PERIOD = 500_000_000
_MIN_PERIODS = 2
_MIN_PARTITION_HITS = 50_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# The final heartbeat advances the watermark far enough past the last hit to close every window.
_WATERMARK_ADVANCE_MICROS = 365 * SECONDS_PER_DAY * MICROS_PER_SECOND

_QUEUE_METADATA_SCHEMA = "last_received bigint, n_hits bigint, is_closed boolean"


def backfill(
    hits: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    output: str,
    hits_per_period: int = HITS_PER_PERIOD,
    close: bool = True,
) -> int:
    """Replay hits through a query in arrival order, then close all windows if ``close`` is set.

    Table files are unordered, so the given columns are first staged in ``<output>/waiting``,
    partitioned by ``received_at`` into periods with similar row counts. Each period is then moved
    to ``<output>/inbox`` and processed in turn. Shorter periods mean smaller batches and less
    state. Returns the number of hits excluded during this call.

    Rerunning resumes an interrupted backfill and picks up newly received hits. Raises
    ``ValueError`` if there are new hits for a closed output, or if the row count has changed
    within the time range already covered.
    """
    spark = hits.sparkSession
    queues = VersionedFolder(spark, f"{output}/waiting")
    inbox_path = f"{output}/inbox"
    n_hits = _enqueue_new_hits(hits, queues, hits_per_period, close)
    n_partitions = _choose_state_partition_count(
        spark, min(n_hits // _MIN_PERIODS, hits_per_period)
    )
    n_excluded_before = count_excluded_hits(spark, output)

    def process_inbox() -> None:
        reader = spark.readStream.schema(hits.schema).option(
            "recursiveFileLookup", True
        )
        token = is_backfilling.set(True)
        try:
            with configured(spark, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)}):
                query = start_query(reader.parquet(inbox_path))
        finally:
            is_backfilling.reset(token)
        query.awaitTermination()

    if files.exists(spark, inbox_path):
        process_inbox()
    for version in queues.versions():
        queue_path = f"{queues.path_of(version)}/hits"
        name_parts = (
            name.partition("=") for name in files.list_names(spark, queue_path)
        )
        for period in sorted(
            int(value) for key, _, value in name_parts if key == "period"
        ):
            files.move(
                spark,
                f"{queue_path}/period={period}",
                f"{inbox_path}/{version}-{period}",
            )
            process_inbox()
    log_arrival_report(spark, output)
    return count_excluded_hits(spark, output) - n_excluded_before


def _enqueue_new_hits(
    hits: DataFrame, queues: VersionedFolder, hits_per_period: int, close: bool
) -> int:
    """Write hits past the high-water mark to a new queue and return the total hit count."""
    metadata = queues.read(
        queues.versions()[-1:], _QUEUE_METADATA_SCHEMA, "extent"
    ).first()
    high_water_mark, n_enqueued, was_closed = metadata or (None, 0, False)
    is_new = (
        F.lit(True)
        if high_water_mark is None
        else _received_at_micros() > high_water_mark
    )
    last_received, n_hits, n_new = hits.agg(
        F.max(_received_at_micros()), F.count("*"), F.count_if(is_new)
    ).first()
    if n_hits - n_new != n_enqueued:
        raise ValueError(
            f"The time already covered had {n_enqueued} hits, and now {n_hits - n_new}"
        )
    if was_closed and n_new:
        raise ValueError(f"The output was closed, so it cannot take {n_new} new hits")
    if n_new or (close and not was_closed):
        n_periods = max(math.ceil(n_new / hits_per_period), _MIN_PERIODS)
        new_hits = _assign_periods(hits.where(is_new), n_periods)
        if close:
            heartbeat = build_heartbeat(
                hits,
                F.timestamp_micros(
                    F.lit((last_received or 0) + _WATERMARK_ADVANCE_MICROS)
                ),
            )
            new_hits = new_hits.unionByName(
                heartbeat.withColumn("period", F.lit(n_periods - 1))
            )
        metadata = hits.sparkSession.createDataFrame(
            [(last_received, n_hits, close)], _QUEUE_METADATA_SCHEMA
        )
        with queues.commit() as queue:
            new_hits.write.parquet(f"{queue.path}/hits", partitionBy="period")
            metadata.write.parquet(f"{queue.path}/extent")
    return n_hits


def _choose_state_partition_count(spark: SparkSession, hits_per_batch: int) -> int:
    """Limit the partition count by batch size, since every partition saves state on each batch."""
    n_partitions = max(
        spark.sparkContext.defaultParallelism, hits_per_batch // _MIN_PARTITION_HITS
    )
    return min(n_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))


def _received_at_micros() -> Column:
    return F.unix_micros("received_at")


def _assign_periods(hits: DataFrame, n_periods: int) -> DataFrame:
    """Add a zero-based ``period`` column by binning ``received_at`` at approximate quantiles."""
    quantiles = [i / n_periods for i in range(1, n_periods)]
    bounds = hits.agg(F.percentile_approx(_received_at_micros(), quantiles)).first()[
        0
    ] or [0]
    return hits.withColumn(
        "period",
        F.size(F.filter(F.lit(bounds), lambda bound: bound < _received_at_micros())),
    )
