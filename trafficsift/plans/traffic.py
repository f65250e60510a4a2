"""Queries for bot traffic exclusion, reporting impact and source network analysis."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trafficsift.jobs.discovery import load_ensemble
from trafficsift.jobs.exclusion import write_clean_traffic
from trafficsift.operators import network, sketches, traffic
from trafficsift.plans.common import (
    RUN_DATE,
    WarehouseSource,
    open_warehouse,
    resolve_output_folder,
)
from trafficsift.sources.warehouse import NETWORKS_TABLE, REVIEWS_TABLE


def exclude_bot_traffic(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Filter out registered bots, write the remaining hits for reporting and read them back."""
    warehouse = open_warehouse(spark, data)
    output = resolve_output_folder(spark, output)
    clean_hits = write_clean_traffic(
        warehouse.hits(), warehouse.registered_keys(), output
    )
    return clean_hits.select("dataset", "hit_id", "ts", "visitor_id", "user_agent")


def bot_rate(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Compute the percentage of hits from declared bots per site and day."""
    warehouse = open_warehouse(spark, data)
    known_keys = warehouse.registered_keys()
    return traffic.daily_bot_rate(
        warehouse.hits(), known_keys, load_ensemble(warehouse)
    )


def reporting_impact(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Compare daily main-site metrics before and after removing registered, then reviewed, bots."""
    warehouse = open_warehouse(spark, data)
    hits = warehouse.hits(warehouse.main_site)
    known_keys = warehouse.registered_keys()
    return traffic.reporting_impact(hits, known_keys, warehouse.table(REVIEWS_TABLE))


def ai_crawler_pages(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the most requested pages per AI crawler category (training, assistant, search)."""
    warehouse = open_warehouse(spark, data)
    return traffic.top_crawler_pages(warehouse.hits(), load_ensemble(warehouse))


def enrich_network(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Enrich each hit with the ASN and datacenter flag of its client IP."""
    warehouse = open_warehouse(spark, data)
    enriched_hits = network.enrich_network(
        warehouse.hits(), warehouse.table(NETWORKS_TABLE)
    )
    return enriched_hits.select(
        "dataset", "hit_id", "client_ip", "asn", "is_datacenter"
    )


def network_traffic(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Aggregate traffic by ASN, including a count of datacenter hits from unregistered agents."""
    warehouse = open_warehouse(spark, data)
    ip_ranges = warehouse.table(NETWORKS_TABLE)
    return network.network_traffic(
        warehouse.hits(), ip_ranges, warehouse.registered_keys()
    )


def visitor_clusters(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Cluster visitors by shared datacenter IPs, so a bot that rotates IDs forms one cluster."""
    warehouse = open_warehouse(spark, data)
    return network.cluster_visitors(warehouse.hits(), warehouse.table(NETWORKS_TABLE))


def approx_lookback_reach(
    spark: SparkSession,
    data: WarehouseSource,
    run_date: date = RUN_DATE,
    n_runs: int = 30,
) -> DataFrame:
    """Estimate distinct visitors, agents and unregistered agents in each recent run's lookback."""
    warehouse = open_warehouse(spark, data)
    first_run_date = run_date - timedelta(n_runs - 1)
    known_keys = warehouse.registered_keys()
    return sketches.estimate_lookback_reach(
        warehouse.hits(), known_keys, first_run_date, run_date
    )


def approx_heavy_agents(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return heavy-hitter agents (about 0.1% of all hits or more) with their registry status."""
    warehouse = open_warehouse(spark, data)
    return sketches.estimate_frequent_agents(
        warehouse.hits(), warehouse.registered_keys()
    )
