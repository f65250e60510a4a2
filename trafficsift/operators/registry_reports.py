"""Registry audit reports: contents, stale entries and registration lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.functions.agents import agent_key
from trafficsift.functions.times import seconds_between
from trafficsift.operators.agents import aggregate_agent_traffic, deduplicate_agents
from trafficsift.operators.classify import Ensemble, classify, is_allowlisted
from trafficsift.operators.joins import lookup
from trafficsift.sources.registry import get_entry_field


def summarize_registry(entries: DataFrame, namespace: str = "ns") -> DataFrame:
    """Return the minimum user agent string, entry count and first registration time per key."""
    return deduplicate_agents(
        _flatten_entries(entries, namespace),
        F.count_distinct("entry_id").alias("n_entries"),
        F.min("registered_at").alias("first_registered_at"),
    )


def recheck_registry(
    entries: DataFrame, hits: DataFrame, ensemble: Ensemble, namespace: str = "ns"
) -> DataFrame:
    """Reclassify each registered key with the current rules and report the traffic it excludes."""
    classified = classify(
        deduplicate_agents(_flatten_entries(entries, namespace)), ensemble
    )
    traffic_by_key = (
        aggregate_agent_traffic(hits)
        .groupBy(agent_key().alias("ua_key"))
        .agg(
            F.sum("n_hits").alias("n_hits"),
            F.max("last_received_at").alias("last_received_at"),
        )
    )
    status = F.when(is_allowlisted(), "allowlisted").when(F.col("is_bot"), "confirmed")
    return classified.join(traffic_by_key, "ua_key", "left").select(
        "ua_key",
        "user_agent",
        "votes",
        status.otherwise("unconfirmed").alias("status"),
        F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
        "last_received_at",
    )


def get_confirmed_keys(
    entries: DataFrame, ensemble: Ensemble, namespace: str = "ns"
) -> DataFrame:
    """Return the keys that :func:`recheck_registry` marks as confirmed."""
    classified = classify(
        deduplicate_agents(_flatten_entries(entries, namespace)), ensemble
    )
    return classified.where("is_bot").select("ua_key")


def fill_categories(
    entries: DataFrame, ensemble: Ensemble, namespace: str = "ns"
) -> DataFrame:
    """Deduplicate entries, backfill missing categories where known, and add ``was_filled``."""
    stored_category = get_entry_field("category", namespace)
    lacks_category = F.coalesce(stored_category, F.lit("")) == ""
    agent = F.when(lacks_category, get_entry_field("user_agent", namespace))
    classified = classify(entries.distinct(), ensemble, agent)
    was_filled = F.col("category") != ""
    updated_struct = F.col(namespace).withField("bot.category", F.col("category"))
    return classified.withColumn(
        namespace, F.when(was_filled, updated_struct).otherwise(F.col(namespace))
    ).select(*entries.columns, was_filled.alias("was_filled"))


def registration_lag(
    entries: DataFrame, hits: DataFrame, namespace: str = "ns"
) -> DataFrame:
    """Count the hits that leaked into reports before each key was registered, and compute the lag.

    Keys with an undated entry were imported and are treated as always registered.
    """
    dated_keys = deduplicate_agents(
        _flatten_entries(entries, namespace),
        F.min("registered_at").alias("registered_at"),
        F.every(F.col("registered_at").isNotNull()).alias("is_dated"),
    ).where("is_dated")
    keyed_hits = hits.select(agent_key().alias("ua_key"), "received_at")
    leaked_hits = lookup(
        keyed_hits, dated_keys.select("ua_key", "registered_at"), "ua_key", how="inner"
    ).where(F.col("received_at") < F.col("registered_at"))
    return (
        leaked_hits.groupBy("ua_key", "registered_at")
        .agg(
            F.count("*").alias("n_leaked_hits"),
            F.min("received_at").alias("first_received_at"),
        )
        .withColumn(
            "lag_seconds", seconds_between("first_received_at", "registered_at")
        )
    )


def _flatten_entries(entries: DataFrame, namespace: str) -> DataFrame:
    return entries.withColumn("user_agent", get_entry_field("user_agent", namespace))
