"""Preview the results of a discovery run before publishing a delta."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from trafficsift.jobs.discovery import (
    PREVIEW_ROWS,
    DiscoveryReport,
    load_ensemble,
    run_discovery,
)
from trafficsift.operators.agents import DISCOVERY_LOOKBACK_DAYS
from trafficsift.operators.classify import Ensemble
from trafficsift.operators.verdict_reports import build_run_report, sample_unflagged
from trafficsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExplorationReport:
    """A dry run's report, its ``sections`` as one table, and a ``sample`` of unflagged agents."""

    report: DiscoveryReport
    sections: DataFrame
    sample: DataFrame


def explore_discovery(
    warehouse: Warehouse,
    output: str,
    run_date: date,
    days: int = DISCOVERY_LOOKBACK_DAYS,
    ensemble: Ensemble | None = None,
) -> ExplorationReport:
    """Dry-run discovery, write ``<output>/audit``, and log a delta preview and unflagged sample."""
    ensemble = ensemble or load_ensemble(warehouse)
    options = {"days": days, "ensemble": ensemble, "audit_path": f"{output}/audit"}
    report = run_discovery(warehouse, output, run_date, dry_run=True, **options)
    sample = sample_unflagged(report.classified)
    for title, df in (
        ("The delta starts", report.delta.limit(PREVIEW_ROWS)),
        ("Passed", sample),
    ):
        log.info(
            "%s:%s", title, "".join(f"\n  {row.user_agent!r}" for row in df.collect())
        )
    return ExplorationReport(
        report, build_run_report(report.classified, len(ensemble.detectors)), sample
    )
