"""Streaming queries that classify user agents. They use no windows, so late hits are never dropped.

Each micro-batch classifies its distinct user agents once, not once per hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficsift.functions.flags import percent
from trafficsift.operators.agents import (
    deduplicate_agents,
    distinct_agents,
    exclude_registered,
)
from trafficsift.operators.classify import (
    VERDICT_SCHEMA,
    Ensemble,
    classify,
    classify_repeated,
)
from trafficsift.operators.joins import bulk_lookup
from trafficsift.operators.traffic import hourly_bot_hits
from trafficsift.sources.hits import HIT_SCHEMA
from trafficsift.sources.registry import Registry
from trafficsift.sources.scratch import materialize
from trafficsift.sources.versions import VersionedFolder
from trafficsift.streaming.runner import KnownKeysSource, get_registered_keys, start
from trafficsift.streaming.timeliness import EVENT_TIME

_HOURLY_COUNTS = ("n_hits", "n_bot_hits", "n_ai_hits")
_HOURLY_SCHEMA = "hour_start timestamp, n_hits bigint, n_bot_hits bigint, n_ai_hits bigint, bot_percent double"
# Retain recent versions of the hourly table, since concurrent readers may still be using one.
_HOURLY_VERSIONS_KEPT = 10


def start_tagging(
    hits: DataFrame,
    ensemble: Ensemble,
    output: str,
    known: KnownKeysSource | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Classify incoming hits and append them to a table, excluding those with ``known`` keys."""
    table = VersionedFolder(hits.sparkSession, f"{output}/hits")

    def append_tagged_hits(batch_df: DataFrame, batch_id: int) -> None:
        if known is not None:
            # Materialize both DataFrames because each is read several times.
            keys = materialize(get_registered_keys(known))
            batch_df = materialize(
                exclude_registered(batch_df, keys, bulk_lookup), hits.sparkSession
            )
        table.write(classify_repeated(batch_df, ensemble), batch_id)

    return start(hits.drop(EVENT_TIME), append_tagged_hits, output, interval)


def read_tagged_hits(spark: SparkSession, output: str) -> DataFrame:
    """Read all tagged hits written by :func:`start_tagging`."""
    return VersionedFolder(spark, f"{output}/hits").read_all(
        f"{HIT_SCHEMA}, {VERDICT_SCHEMA}"
    )


def start_discovery(
    hits: DataFrame,
    ensemble: Ensemble,
    registry: Registry,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Register a user agent key as soon as any of its variants is classified as a bot.

    The registry is the only state, so replaying a batch is idempotent.
    """

    def register_new_bots(batch_df: DataFrame, batch_id: int) -> None:
        unregistered_agents = exclude_registered(
            distinct_agents(batch_df), registry.keys()
        )
        bots = deduplicate_agents(
            classify(unregistered_agents, ensemble).where("is_bot"),
            F.min_by("category", "user_agent").alias("category"),
        )
        registry.add(bots.withColumn("registered_at", F.current_timestamp()))

    return start(hits.select("user_agent"), register_new_bots, output, interval)


def start_hourly_rates(
    hits: DataFrame, ensemble: Ensemble, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of hits, bot hits and AI agent hits, including late arrivals.

    Each batch adds its counts to the affected hours. The table has only one row per hour, so
    it is rewritten in full and versioned by batch ID.
    """
    table = VersionedFolder(hits.sparkSession, f"{output}/hours")

    def upsert_hourly_rates(batch_df: DataFrame, batch_id: int) -> None:
        existing_counts = table.read_latest(_HOURLY_SCHEMA).drop("bot_percent")
        totals = (
            existing_counts.unionByName(hourly_bot_hits(batch_df, ensemble))
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in _HOURLY_COUNTS))
        )
        table.write(
            totals.withColumn("bot_percent", percent("n_bot_hits", "n_hits")), batch_id
        )
        table.drop_superseded(keep=_HOURLY_VERSIONS_KEPT)

    return start(hits.select("ts", "user_agent"), upsert_hourly_rates, output, interval)


def read_hourly_rates(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version of the table maintained by :func:`start_hourly_rates`."""
    return VersionedFolder(spark, f"{output}/hours").read_latest(_HOURLY_SCHEMA)
