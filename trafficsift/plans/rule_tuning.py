"""Reports for tuning rules, rule packs, the allowlist and the vote threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficsift.jobs.csv_intake import import_pattern_file
from trafficsift.jobs.discovery import load_ensemble
from trafficsift.operators import rule_reports, verdict_reports
from trafficsift.operators.agents import aggregate_agent_traffic, mark_registered
from trafficsift.operators.classify import classify
from trafficsift.operators.intake import to_rule_table, parse_pattern_records
from trafficsift.operators.rules import RulePack, load_packs
from trafficsift.plans.common import (
    WarehouseSource,
    open_warehouse,
    resolve_output_folder,
)
from trafficsift.sources.warehouse import RULES_TABLE

# Table containing the raw lines of the next rule pack release, and the name of that pack.
_RELEASE_TABLE = "pattern_csv"
_RELEASED_PACK = "crawlers"


def read_rules(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Import the next release of the crawlers pack and return each line's validation status."""
    lines = open_warehouse(spark, data).table(_RELEASE_TABLE)
    records = import_pattern_file(
        lines, _RELEASED_PACK, resolve_output_folder(spark, output)
    )
    return records.drop("line_text", "category")


def rule_upgrade_impact(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return user agents whose votes would change under the next crawlers release's valid rules."""
    warehouse = open_warehouse(spark, data)
    valid_rules = to_rule_table(
        parse_pattern_records(warehouse.table(_RELEASE_TABLE)), _RELEASED_PACK
    )
    new_pack = load_packs(valid_rules).get(_RELEASED_PACK, RulePack(_RELEASED_PACK))
    traffic = aggregate_agent_traffic(warehouse.hits())
    return rule_reports.compute_upgrade_impact(
        traffic, load_ensemble(warehouse), new_pack
    )


def rule_usage(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Count each rule's matches in observed traffic to find unused, redundant or overly broad rules."""
    warehouse = open_warehouse(spark, data)
    return rule_reports.rule_usage(
        aggregate_agent_traffic(warehouse.hits()), warehouse.table(RULES_TABLE)
    )


def fallback_rule_cover(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Select up to ten rules that best cover the traffic missed by keyword matching."""
    warehouse = open_warehouse(spark, data)
    traffic = aggregate_agent_traffic(warehouse.hits())
    return rule_reports.select_covering_rules(traffic, warehouse.table(RULES_TABLE))


def allowlist_overrides(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Report allowlisted user agents, their overridden votes and whether the registry still excludes them."""
    warehouse = open_warehouse(spark, data)
    traffic = aggregate_agent_traffic(warehouse.hits())
    overrides = rule_reports.allowlist_overrides(traffic, load_ensemble(warehouse))
    return mark_registered(overrides, warehouse.registered_keys()).drop("ua_key")


def vote_threshold_sweep(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Count the user agents and hits that each vote threshold would flag."""
    warehouse = open_warehouse(spark, data)
    ensemble = load_ensemble(warehouse)
    traffic = mark_registered(
        aggregate_agent_traffic(warehouse.hits()), warehouse.registered_keys()
    )
    return verdict_reports.vote_threshold_sweep(
        classify(traffic, ensemble), len(ensemble.names)
    )


def detector_ablation(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """For each detector, count the bots and hits that would be missed without it."""
    warehouse = open_warehouse(spark, data)
    ensemble = load_ensemble(warehouse)
    classified = classify(aggregate_agent_traffic(warehouse.hits()), ensemble)
    return verdict_reports.detector_ablation(classified, ensemble.names)
