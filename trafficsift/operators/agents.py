"""Find user agents in the hits that are not yet in the registry."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.functions.agents import agent_key
from trafficsift.functions.times import midnight
from trafficsift.operators.joins import Join, lookup

DISCOVERY_LOOKBACK_DAYS = 20


def is_recent(run_date: date, days: int) -> Column:
    """Check if ``ts`` is at or after UTC midnight ``days`` before the run, even if future-dated."""
    if days < 1:
        raise ValueError(f"The lookback must be at least one day, but is {days}")
    return F.col("ts") >= midnight(run_date - timedelta(days))


def lookback(
    hits: DataFrame, run_date: date, days: int = DISCOVERY_LOOKBACK_DAYS
) -> DataFrame:
    """Filter hits to the run date's lookback window."""
    return hits.where(is_recent(run_date, days))


def distinct_agents(hits: DataFrame) -> DataFrame:
    """Return the distinct raw, non-null ``user_agent`` values."""
    return hits.select("user_agent").where(F.col("user_agent").isNotNull()).distinct()


def aggregate_agent_traffic(hits: DataFrame) -> DataFrame:
    """Compute ``n_hits`` and ``last_received_at`` for each raw, non-null ``user_agent``."""
    return (
        hits.where(F.col("user_agent").isNotNull())
        .groupBy("user_agent")
        .agg(
            F.count("*").alias("n_hits"), F.max("received_at").alias("last_received_at")
        )
    )


def summarize_agent_activity(hits: DataFrame) -> DataFrame:
    """Return each raw agent's datasets and its first-seen and last-seen timestamps."""
    per_dataset_df = (
        hits.where(F.col("user_agent").isNotNull())
        .groupBy("user_agent", "dataset")
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )
    return per_dataset_df.groupBy("user_agent").agg(
        F.array_join(F.sort_array(F.collect_set("dataset")), ",").alias("datasets"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def normalize_agents(rows: DataFrame) -> DataFrame:
    """Add ``ua_key`` and drop the rows whose agent is missing or blank."""
    return rows.withColumn("ua_key", agent_key()).where(F.col("ua_key") != "")


def deduplicate_agents(agents: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate by ``ua_key``, keeping the lexicographically smallest raw ``user_agent``."""
    min_user_agent = F.min("user_agent").alias("user_agent")
    return normalize_agents(agents).groupBy("ua_key").agg(min_user_agent, *aggregates)


def find_new_agents(hits: DataFrame, known: DataFrame) -> DataFrame:
    """Return the deduplicated agents in ``hits`` whose key is not in ``known``."""
    # Without a step between the two aggregations, Spark drops the first and sorts all hits by key.
    agents = deduplicate_agents(distinct_agents(hits).repartition(agent_key()))
    # Spark would also push an anti join down to the hits, but leaves an outer join in place.
    return (
        mark_registered(agents, known)
        .where(~F.col("is_registered"))
        .select(agents.columns)
    )


def mark_registered(
    rows: DataFrame,
    known: DataFrame,
    column: str = "user_agent",
    name: str = "is_registered",
    join: Join = lookup,
) -> DataFrame:
    """Add ``ua_key`` and a boolean column indicating whether the key is in ``known``."""
    keyed_df = rows.withColumn("ua_key", agent_key(column))
    return join(keyed_df, known.withColumn(name, F.lit(True)), "ua_key").fillna(
        {name: False}
    )


def exclude_registered(
    hits: DataFrame, known: DataFrame, join: Join = lookup
) -> DataFrame:
    """Filter out hits from registered agents, leaving the hits that reports should use.

    For a large stored table, pass :func:`~trafficsift.operators.joins.bulk_lookup` as ``join``.
    """
    keyed_df = hits.withColumn("ua_key", agent_key())
    return join(keyed_df, known, "ua_key", how="left_anti").select(*hits.columns)


def build_bot_delta(classified_df: DataFrame) -> DataFrame:
    """Return the agents classified as bots, in the published schema and sort order."""
    bots = classified_df.where("is_bot")
    return bots.select("user_agent", F.lit(1).alias("bot_flag"), "category").orderBy(
        "user_agent"
    )
