"""Exclude registered bots from the traffic used for reporting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from trafficsift.functions.times import midnight
from trafficsift.jobs.discovery import discover
from trafficsift.operators.agents import (
    DISCOVERY_LOOKBACK_DAYS,
    exclude_registered,
    lookback,
    find_new_agents,
)
from trafficsift.operators.classify import Ensemble, classify
from trafficsift.operators.joins import bulk_lookup
from trafficsift.operators.traffic import summarize_excluded_traffic
from trafficsift.sources.registry import Registry
from trafficsift.sources.versions import VersionedFolder


def write_clean_traffic(
    hits: DataFrame, known_keys: DataFrame, output: str
) -> DataFrame:
    """Publish hits from unregistered agents as the next version of the reporting table."""
    clean_hits = exclude_registered(hits, known_keys, bulk_lookup)
    return VersionedFolder(hits.sparkSession, output).write(clean_hits)


def discover_and_exclude_bots(
    hits: DataFrame,
    registry: Registry,
    ensemble: Ensemble,
    output: str,
    run_date: date,
    days: int = DISCOVERY_LOOKBACK_DAYS,
) -> DataFrame:
    """Discover, register and exclude new bots, and summarize the excluded traffic per site and day.

    Writes the delta to ``<output>/deltas`` and the clean traffic to ``<output>/clean_hits``. As an
    end-to-end check, a second discovery pass over the written traffic must find no bots.
    """
    previous_keys = registry.keys()
    report = discover(
        lookback(hits, run_date, days), previous_keys, ensemble, f"{output}/deltas"
    )
    registry.add(report.delta.withColumn("registered_at", midnight(run_date)))
    known_keys = registry.keys()
    clean_hits = write_clean_traffic(hits, known_keys, f"{output}/clean_hits")

    missed_bots = classify(
        find_new_agents(lookback(clean_hits, run_date, days), known_keys), ensemble
    ).where("is_bot")
    if example := missed_bots.first():
        raise RuntimeError(
            f"A second discovery still finds bots, such as {example.user_agent!r}"
        )
    return summarize_excluded_traffic(
        hits, previous_keys, known_keys.join(previous_keys, "ua_key", "left_anti")
    )
