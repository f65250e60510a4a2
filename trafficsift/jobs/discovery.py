"""Discover bots that are not yet in the registry and publish them as a delta."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

from trafficsift.operators.agents import (
    DISCOVERY_LOOKBACK_DAYS,
    build_bot_delta,
    is_recent,
    find_new_agents,
)
from trafficsift.operators.classify import Ensemble, classify
from trafficsift.operators.verdict_reports import (
    EXPECTED_DELTA_ROWS,
    count_bots_by_category,
    summarize_discovery,
)
from trafficsift.sources.csv_files import AUDIT_LAYOUT, DELTA_LAYOUT, CsvLayout
from trafficsift.sources.scratch import materialize
from trafficsift.sources.versions import VersionedFolder
from trafficsift.sources.warehouse import RULES_TABLE, DatasetScan, Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
# Subfolder of a published version with bot counts per category. CSV readers skip "_" prefixes.
CATEGORIES = "_categories"


@dataclass(frozen=True)
class DiscoveryReport:
    """Results of a discovery run. ``delta`` is read from ``delta_path`` if it was published.

    ``classified`` contains every new agent with its verdict, and ``categories`` contains the bot
    count per category.
    """

    delta: DataFrame = field(repr=False)
    classified: DataFrame = field(repr=False)
    categories: DataFrame = field(repr=False)
    delta_path: str | None
    audit_path: str | None
    n_new_agents: int
    n_bots: int
    bot_percent: float
    status: str
    skipped_datasets: dict[str, str] = field(default_factory=dict)


def load_ensemble(warehouse: Warehouse, min_votes: int = 1) -> Ensemble:
    """Build an ensemble from the warehouse's rules table."""
    return Ensemble.from_rules(warehouse.table(RULES_TABLE), min_votes)


def run_discovery(
    warehouse: Warehouse,
    output: str,
    run_date: date,
    *,
    days: int = DISCOVERY_LOOKBACK_DAYS,
    min_votes: int | None = None,
    datasets: Iterable[str] | None = None,
    registry: str | None = None,
    audit_path: str | None = None,
    dry_run: bool = False,
    ensemble: Ensemble | None = None,
    layout: CsvLayout = DELTA_LAYOUT,
) -> DiscoveryReport:
    """Discover bots seen in the last ``days`` and publish them as the next version in ``output``.

    Datasets that fail to open or fail mid-read are skipped and reported. The registry is not
    modified. ``ensemble`` defaults to one built from the warehouse's rules table, and
    ``min_votes`` defaults to the ensemble's own setting.
    """
    recent_scan = (
        warehouse.needing("ts", "user_agent")
        .scan(datasets)
        .where(is_recent(run_date, days))
    )
    known = warehouse.registered_keys(registry)
    ensemble = ensemble or load_ensemble(warehouse)
    if min_votes is not None:
        ensemble = replace(ensemble, min_votes=min_votes)
    options = {"audit_path": audit_path, "dry_run": dry_run, "layout": layout}

    def discover_from_scan(scan: DatasetScan) -> DiscoveryReport:
        report = discover(scan.hits, known, ensemble, output, **options)
        return replace(report, skipped_datasets=scan.skipped)

    return recent_scan.attempt(discover_from_scan)


def discover(
    hits: DataFrame,
    known: DataFrame,
    ensemble: Ensemble,
    output: str,
    *,
    audit_path: str | None = None,
    dry_run: bool = False,
    layout: CsvLayout = DELTA_LAYOUT,
    expected_rows: int = EXPECTED_DELTA_ROWS,
) -> DiscoveryReport:
    """Classify agents in ``hits`` that are not in ``known``, write the audit and publish the bots.

    The delta and the audit are each committed as the next version in their folder.
    :data:`CATEGORIES` is written with the delta, or with the audit if no delta is published.
    An empty delta is never published, since an empty file can break downstream ingestion. A delta
    larger than ``expected_rows`` is published with a warning.
    """
    spark = hits.sparkSession
    classified = materialize(
        classify(find_new_agents(hits, known), ensemble).drop("ua_key")
    )
    category_counts = count_bots_by_category(classified)
    summary = summarize_discovery(
        classified, len(ensemble.detectors), expected_rows
    ).first()
    n_bots = summary.n_bots
    n_new_agents = summary.n_new_agents
    log.info(
        "%d of %d new agents are bots (%.1f%%)",
        n_bots,
        n_new_agents,
        summary.bot_percent,
    )
    if summary.status == "above_limit":
        log.warning("Found %d bots; at most %d were expected", n_bots, expected_rows)

    delta = build_bot_delta(classified)
    should_publish = n_bots > 0 and not dry_run

    def publish(
        file_layout: CsvLayout, df: DataFrame, folder: str, include_counts: bool
    ) -> str:
        with VersionedFolder(spark, folder).commit() as version:
            file_layout.write(df, version.path)
            if include_counts:
                category_counts.write.parquet(f"{version.path}/{CATEGORIES}")
        log.info(
            "Published %s%s",
            version.path,
            f" with {CATEGORIES}" if include_counts else "",
        )
        return version.path

    audit_path = (
        publish(AUDIT_LAYOUT, classified, audit_path, not should_publish)
        if audit_path
        else None
    )
    delta_path = publish(layout, delta, output, True) if should_publish else None
    return DiscoveryReport(
        delta=layout.read(spark, delta_path) if delta_path else delta,
        classified=classified,
        categories=category_counts,
        delta_path=delta_path,
        audit_path=audit_path,
        n_new_agents=n_new_agents,
        n_bots=n_bots,
        bot_percent=summary.bot_percent,
        status=summary.status,
    )
