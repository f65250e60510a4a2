"""Streaming jobs that run until all stored hits have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficsift.jobs.discovery import load_ensemble
from trafficsift.operators.classify import VERDICT_COLUMNS
from trafficsift.operators.features import LABEL
from trafficsift.operators.learning import PROBABILITY, BotModel
from trafficsift.plans.common import (
    WarehouseSource,
    open_warehouse,
    resolve_output_folder,
    train_and_save_main_model,
)
from trafficsift.streaming import agents, bursts, sessions
from trafficsift.streaming.backfill import backfill
from trafficsift.streaming.runner import read_hit_stream


def stream_classify(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Classify incoming hits from all sites, excluding hits from registered bots."""
    warehouse = open_warehouse(spark, data)
    output = resolve_output_folder(spark, output)
    ensemble = load_ensemble(warehouse)
    known_keys = warehouse.registered_keys()
    agents.start_tagging(
        read_hit_stream(warehouse), ensemble, output, known_keys
    ).awaitTermination()
    return agents.read_tagged_hits(spark, output).select(
        "dataset", "hit_id", *VERDICT_COLUMNS
    )


def stream_discover(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Add bots found in the hit stream to a copy of the registry and return the new entries."""
    warehouse = open_warehouse(spark, data)
    output = resolve_output_folder(spark, output)
    registry = warehouse.writable_registry(f"{output}/registry")
    ensemble = load_ensemble(warehouse)
    agents.start_discovery(
        read_hit_stream(warehouse), ensemble, registry, output
    ).awaitTermination()
    return registry.additions().drop("registered_at")


def stream_bot_rate(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Aggregate the main site's stream into hourly counts of total, bot and AI agent hits."""
    warehouse = open_warehouse(spark, data)
    output = resolve_output_folder(spark, output)
    hits = read_hit_stream(warehouse, warehouse.main_site)
    agents.start_hourly_rates(hits, load_ensemble(warehouse), output).awaitTermination()
    return agents.read_hourly_rates(spark, output)


def stream_sessions(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Sessionize the main site's hits, emitting each session with its features when it closes."""
    warehouse, output = open_warehouse(spark, data), resolve_output_folder(
        spark, output
    )
    hits = warehouse.hits(warehouse.main_site).drop("client_ip")
    backfill(hits, lambda stream: sessions.start_sessions(stream, output), output)
    return sessions.read_closed_sessions(spark, output)


def stream_score_sessions(
    spark: SparkSession,
    data: WarehouseSource,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the second site's sessions as they close, using the main site's saved model."""
    warehouse, output = open_warehouse(spark, data), resolve_output_folder(
        spark, output
    )
    bot_model = BotModel.load(model or train_and_save_main_model(warehouse))
    known_keys = warehouse.registered_keys()
    hits = warehouse.hits(warehouse.datasets[:2][-1]).drop("client_ip")
    backfill(
        hits,
        lambda stream: sessions.start_scoring(stream, bot_model, known_keys, output),
        output,
    )
    return sessions.read_scored_sessions(spark, output).select(
        "visitor_id", "session_start", "n_hits", LABEL, PROBABILITY, "is_candidate"
    )


def stream_burst_alerts(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Flag minutes in which an unregistered main-site visitor exceeds a plausible human hit rate."""
    warehouse, output = open_warehouse(spark, data), resolve_output_folder(
        spark, output
    )
    hits = warehouse.hits(warehouse.main_site).select(*bursts.HIT_COLUMNS)
    known_keys = warehouse.registered_keys()
    backfill(
        hits,
        lambda stream: bursts.start_burst_alerts(stream, known_keys, output),
        output,
    )
    return bursts.read_burst_alerts(spark, output)
