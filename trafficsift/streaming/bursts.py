"""Alert on visitors whose request rate is too high to be human, before their session closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficsift.functions.agents import agent_key
from trafficsift.operators.joins import (
    MAX_BROADCAST_BYTES,
    estimate_key_table_bytes,
    lookup,
)
from trafficsift.sources.scratch import materialize
from trafficsift.sources.versions import VersionedFolder
from trafficsift.streaming.runner import KnownKeysSource, get_registered_keys, start
from trafficsift.streaming.timeliness import (
    EVENT_TIME,
    arrival,
    update_arrival_report,
    with_event_time,
)

BURST_HITS_PER_MINUTE = 20
HIT_COLUMNS = (
    "dataset",
    "hit_id",
    "ts",
    "received_at",
    "visitor_id",
    "user_agent",
    "page_url",
)

_ALERT_SCHEMA = (
    "visitor_id string, minute_start timestamp, n_hits bigint, unique_pages bigint"
)
_SALTS = 32


def start_burst_alerts(
    hits: DataFrame,
    known: KnownKeysSource,
    output: str,
    min_hits: int = BURST_HITS_PER_MINUTE,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit one alert per visitor and minute with at least ``min_hits`` hits.

    Only on-time hits from unregistered user agents count. State holds one counter per visitor,
    agent hash and page hash in each open window, so a burst across many pages is distributed over
    all tasks. Agents registered when the query starts are filtered out before aggregation. Those
    registered later are filtered out when their window closes.
    """
    spark = hits.sparkSession
    hits = with_event_time(hits)
    table = VersionedFolder(spark, f"{output}/alerts")
    agent_hash = F.xxhash64("ua_key").alias("agent")
    page_hash = F.when(F.col("page_url").isNotNull(), F.xxhash64("page_url")).alias(
        "page"
    )
    windowed_counts = (
        _filter_unregistered_hits(
            hits.where(F.col(EVENT_TIME).isNotNull()), get_registered_keys(known)
        )
        .groupBy(F.window(EVENT_TIME, "1 minute"), "visitor_id", agent_hash, page_hash)
        .count()
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Use the outer SparkSession: a stateful query's own session cannot optimize skewed joins.
        materialized_df = materialize(batch_df, spark)
        update_arrival_report(materialized_df, batch_id, output)
        closed_windows = materialized_df.where(F.col("visitor_id").isNotNull())
        minute_counts = (
            lookup(
                closed_windows,
                get_registered_keys(known).select(agent_hash),
                "agent",
                how="left_anti",
            )
            .groupBy("visitor_id", F.col("window.start").alias("minute_start"))
            .agg(
                F.sum("count").alias("n_hits"),
                F.count_distinct("page").alias("unique_pages"),
            )
        )
        if not closed_windows.isEmpty():
            table.write(minute_counts.where(F.col("n_hits") >= min_hits), batch_id)

    combined_stream = windowed_counts.unionByName(
        hits.select(arrival()), allowMissingColumns=True
    )
    return start(combined_stream, write_alerts, output, interval)


def read_burst_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts written by :func:`start_burst_alerts`."""
    return VersionedFolder(spark, f"{output}/alerts").read_all(_ALERT_SCHEMA)


def _filter_unregistered_hits(hits: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join hits against the registered keys.

    Stateful queries have no automatic skew handling, so the join key is salted when the registry
    is too large to broadcast.
    """
    keyed_hits = hits.withColumn("ua_key", agent_key())
    keys = materialize(keys)
    if estimate_key_table_bytes(keys) <= MAX_BROADCAST_BYTES:
        return keyed_hits.join(F.broadcast(keys), "ua_key", "left_anti")
    keyed_hits = keyed_hits.withColumn(
        "salt", F.pmod(F.hash("hit_id", "ts"), F.lit(_SALTS))
    )
    keys = keys.withColumn("salt", F.explode(F.lit(list(range(_SALTS)))))
    return keyed_hits.join(keys, ["ua_key", "salt"], "left_anti")
