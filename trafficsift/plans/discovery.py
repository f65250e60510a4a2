"""Bot discovery runs and reports on the new user agents they classify."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trafficsift.jobs.discovery import load_ensemble, run_discovery
from trafficsift.jobs.exclusion import discover_and_exclude_bots
from trafficsift.jobs.schedule import DiscoverySchedule
from trafficsift.operators import verdict_reports
from trafficsift.operators.agents import lookback, find_new_agents
from trafficsift.operators.classify import classify
from trafficsift.plans.common import (
    RUN_DATE,
    WarehouseSource,
    open_warehouse,
    resolve_output_folder,
)
from trafficsift.sources.csv_files import AUDIT_LAYOUT
from trafficsift.sources.scratch import materialize


def new_user_agents(
    spark: SparkSession, data: WarehouseSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Return recent, unregistered user agents from all sites, deduplicated by normalized key."""
    warehouse = open_warehouse(spark, data)
    return find_new_agents(
        lookback(warehouse.hits(), run_date), warehouse.registered_keys()
    )


def discover_bots(
    spark: SparkSession,
    data: WarehouseSource,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish a delta of recent, unregistered bots with an audit file and return the delta."""
    output = resolve_output_folder(spark, output)
    warehouse = open_warehouse(spark, data)
    audit_path = f"{output}/audit"
    return run_discovery(
        warehouse, f"{output}/deltas", run_date, audit_path=audit_path
    ).delta


def discovery_audit(
    spark: SparkSession,
    data: WarehouseSource,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Return a dry-run audit of every new user agent and its votes, without publishing a delta."""
    output = resolve_output_folder(spark, output)
    warehouse = open_warehouse(spark, data)
    audit_path = f"{output}/audit"
    run_discovery(
        warehouse, f"{output}/deltas", run_date, audit_path=audit_path, dry_run=True
    )
    return AUDIT_LAYOUT.read_latest(spark, audit_path)


def discover_with_fallback(
    spark: SparkSession,
    data: WarehouseSource,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Return the delta of a stricter run configured with a missing site and an outdated registry."""
    report = run_discovery(
        open_warehouse(spark, data),
        f"{resolve_output_folder(spark, output)}/deltas",
        run_date,
        days=30,
        min_votes=2,
        datasets=[" Shop ", "legacy", "MARKET"],
        registry="bot_reg",
    )
    return report.delta


def scheduled_discovery(
    spark: SparkSession,
    data: WarehouseSource,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Return the bots published by seven daily runs ending on ``run_date``, with registry write-back."""
    warehouse = open_warehouse(spark, data)
    output = resolve_output_folder(spark, output)
    registry = warehouse.writable_registry(f"{output}/registry")
    schedule = DiscoverySchedule(registry, load_ensemble(warehouse), output)
    schedule.catch_up(
        warehouse.hits(), [run_date - timedelta(days) for days in range(7)]
    )
    return schedule.published()


def discover_and_exclude(
    spark: SparkSession,
    data: WarehouseSource,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Discover, register and exclude new bots, then report excluded hit counts per site and day."""
    warehouse = open_warehouse(spark, data)
    output = resolve_output_folder(spark, output)
    registry = warehouse.writable_registry(f"{output}/registry")
    return discover_and_exclude_bots(
        warehouse.hits(), registry, load_ensemble(warehouse), output, run_date
    )


def discovery_summary(
    spark: SparkSession, data: WarehouseSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Report a run's counts and whether its delta would be empty, normal or above the size limit."""
    return verdict_reports.summarize_discovery(
        *_classify_new_agents(spark, data, run_date)
    )


def category_counts(
    spark: SparkSession, data: WarehouseSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Count new bots by category."""
    classified, _ = _classify_new_agents(spark, data, run_date)
    return verdict_reports.count_bots_by_category(classified)


def voter_combinations(
    spark: SparkSession, data: WarehouseSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Count new bots by the combination of detectors that flagged them."""
    classified, _ = _classify_new_agents(spark, data, run_date)
    return verdict_reports.voter_combinations(classified)


def disputed_agents(
    spark: SparkSession, data: WarehouseSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Return new user agents with the lowest detector agreement, to find likely misclassifications."""
    classified, n_detectors = _classify_new_agents(spark, data, run_date)
    return verdict_reports.disputed_agents(materialize(classified), n_detectors)


def sample_unflagged(
    spark: SparkSession, data: WarehouseSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a deterministic sample of new, unflagged user agents to review for false negatives."""
    classified, _ = _classify_new_agents(spark, data, run_date)
    return verdict_reports.sample_unflagged(materialize(classified))


def unflagged_families(
    spark: SparkSession, data: WarehouseSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Group new user agents with no votes into families, as a basis for new detection patterns."""
    classified, _ = _classify_new_agents(spark, data, run_date)
    return verdict_reports.group_unflagged_agents(classified)


def _classify_new_agents(
    spark: SparkSession, data: WarehouseSource, run_date: date
) -> tuple[DataFrame, int]:
    """Classify new user agents and return them with the number of detectors in the ensemble."""
    ensemble = load_ensemble(open_warehouse(spark, data))
    agents = new_user_agents(spark, data, run_date).drop("ua_key")
    return classify(agents, ensemble), len(ensemble.detectors)
