"""Event time and watermarks for hit streams with unreliable client timestamps.

One hit dated years ahead would push the watermark past all real traffic. Windows therefore only
include hits that are *on time* relative to when the collector received them. Each site has its
own watermark, and windows close on the minimum. As long as each site's hits arrive in
``received_at`` order, none is dropped as late, and results do not depend on batch boundaries.

An idle site's watermark stalls until a heartbeat (see :func:`build_heartbeat`) advances it.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.functions.times import period_start, seconds_between
from trafficsift.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

MAX_DELAY_SECONDS = 3600
EVENT_TIME = "second"

_ARRIVAL_REPORT_SCHEMA = "dataset string, n_set_aside bigint, n_out_of_order bigint, last_received_at timestamp"


def build_heartbeat(hits: DataFrame, timestamp: Column) -> DataFrame:
    """Build a heartbeat row with the schema of ``hits``, null except for its timestamps.

    It signals that all hits received before ``timestamp`` have been delivered.
    """
    columns = [
        (
            timestamp if name in ("ts", "received_at") else F.lit(None).cast(spark_type)
        ).alias(name)
        for name, spark_type in hits.dtypes
    ]
    return hits.sparkSession.range(1, numPartitions=1).select(*columns)


def filter_on_time_hits(
    hits: DataFrame, max_delay: int = MAX_DELAY_SECONDS
) -> DataFrame:
    """Return on-time hits with a visitor ID, plus heartbeats, which have none."""
    return hits.where(_is_usable(max_delay))


def with_event_time(hits: DataFrame, max_delay: int = MAX_DELAY_SECONDS) -> DataFrame:
    """Add a watermarked :data:`EVENT_TIME` column to a single ordered stream, if it is missing.

    The value is ``ts`` truncated to seconds for rows that pass :func:`filter_on_time_hits`, and
    null otherwise.
    """
    if EVENT_TIME in hits.columns:
        return hits
    event_time_df = hits.withColumn(
        EVENT_TIME, F.when(_is_usable(max_delay), period_start("ts", 1))
    )
    return event_time_df.withWatermark(EVENT_TIME, f"{max_delay + 1} seconds")


def arrival() -> Column:
    """Return a struct of the per-hit fields required by :func:`update_arrival_report`."""
    is_excluded = F.col(EVENT_TIME).isNull().alias("is_set_aside")
    return F.struct("dataset", "received_at", is_excluded).alias("arrival")


def update_arrival_report(batch_df: DataFrame, batch_id: int, output: str) -> None:
    """Idempotently merge a batch's :func:`arrival` rows into the stored arrival report."""
    table = VersionedFolder(batch_df.sparkSession, f"{output}/arrivals")
    previous_report = table.read_latest(_ARRIVAL_REPORT_SCHEMA)
    hits = batch_df.select("arrival.*").where(F.col("dataset").isNotNull())
    is_out_of_order = ~F.col("is_set_aside") & (
        F.col("received_at") < F.col("last_received_at")
    )
    deltas = hits.join(F.broadcast(previous_report), "dataset", "left").select(
        "dataset",
        F.col("is_set_aside").cast("long"),
        is_out_of_order.cast("long"),
        "received_at",
    )
    by_dataset = previous_report.union(deltas).groupBy("dataset")
    counts = (
        F.sum(F.zeroifnull(name)).alias(name)
        for name in ("n_set_aside", "n_out_of_order")
    )
    table.write(
        by_dataset.agg(*counts, F.max("last_received_at").alias("last_received_at")),
        batch_id,
    )


def read_arrival_report(spark: SparkSession, output: str) -> DataFrame:
    """Read a windowed query's per-site arrival metrics, accumulated over all batches and restarts.

    ``n_set_aside`` counts hits excluded as anonymous or not on time. ``n_out_of_order`` counts
    on-time hits that arrived in a later batch than a hit received after them; only those can have
    fallen behind the watermark.
    """
    return VersionedFolder(spark, f"{output}/arrivals").read_latest(
        _ARRIVAL_REPORT_SCHEMA
    )


def count_excluded_hits(spark: SparkSession, output: str) -> int:
    """Return the total number of hits excluded by the windowed query writing to ``output``."""
    return sum(row.n_set_aside for row in read_arrival_report(spark, output).collect())


def log_arrival_report(spark: SparkSession, output: str) -> None:
    """Log the arrival report, with a warning for each site where hits may have been dropped."""
    for dataset, n_excluded, n_out_of_order, _ in read_arrival_report(
        spark, output
    ).collect():
        log.info("%s: %d hits were anonymous or not on time", dataset, n_excluded)
        if n_out_of_order:
            log.warning(
                "%s: %d hits came out of order and may be lost", dataset, n_out_of_order
            )


def _is_usable(max_delay: int) -> Column:
    is_on_time = (
        seconds_between("ts", "received_at").between(0, max_delay).eqNullSafe(True)
    )
    return is_on_time & (F.col("visitor_id").isNotNull() | F.col("hit_id").isNull())
