"""Jobs that ingest CSV files of user agents and regex patterns."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.operators.classify import Ensemble, classify_repeated
from trafficsift.operators.intake import (
    parse_agent_records,
    to_rule_table,
    parse_pattern_records,
)
from trafficsift.sources.csv_files import AUDIT_LAYOUT
from trafficsift.sources.scratch import materialize
from trafficsift.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvReport:
    """Classification results for a set of CSV files, and the lines that could not be parsed."""

    verdicts: DataFrame = field(repr=False)
    set_aside: DataFrame = field(repr=False)
    n_flagged: int
    n_agents: int
    n_set_aside: int

    @property
    def percent(self) -> float:
        """Percentage of user agents classified as bots."""
        return 100 * self.n_flagged / max(self.n_agents, 1)


def classify_agent_files(
    lines: DataFrame,
    ensemble: Ensemble,
    column: str = "user_agent",
    output: str | None = None,
) -> CsvReport:
    """Classify each record's user agent, including duplicates, and write a new version to ``output`` if set.

    Malformed lines are reported separately. Raises ``ValueError`` if no file contains the column.
    """
    records = materialize(parse_agent_records(lines, column))
    classified = classify_repeated(records, ensemble)
    is_ok = F.col("status") == "ok"
    is_rejected = F.col("status").isin("malformed", "no_column")
    n_flagged, n_agents, n_rejected, is_column_missing = classified.agg(
        F.count_if("is_bot"),
        F.count_if(is_ok),
        F.count_if(is_rejected),
        F.every(F.col("status") == "no_column"),
    ).first()
    if is_column_missing:
        raise ValueError(f"No file has a column named {column!r}")

    verdicts = classified.where(is_ok).select(*AUDIT_LAYOUT.columns)
    if output:
        with VersionedFolder(lines.sparkSession, output).commit() as version:
            AUDIT_LAYOUT.write(verdicts, version.path)
        verdicts = AUDIT_LAYOUT.read(lines.sparkSession, version.path)
    rejected_lines = records.where(is_rejected).drop("user_agent")
    report = CsvReport(verdicts, rejected_lines, n_flagged, n_agents, n_rejected)
    log.info("%d of %d agents are bots (%.1f%%)", n_flagged, n_agents, report.percent)
    log.info("%d lines were set aside", n_rejected)
    return report


def import_pattern_file(lines: DataFrame, detector: str, output: str) -> DataFrame:
    """Validate and import a rule pack release, returning the status of each line.

    Commits a new version to ``output`` with valid patterns in the ``rules`` table and all other
    lines in ``quarantine``.
    """
    records = parse_pattern_records(lines)
    with VersionedFolder(lines.sparkSession, output).commit() as release:
        to_rule_table(records, detector).orderBy("priority").write.parquet(
            f"{release.path}/rules"
        )
        records.where(F.col("status") != "ok").write.parquet(
            f"{release.path}/quarantine"
        )
    return records


def read_rule_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest imported rule pack at ``path``, falling back to an unversioned Parquet table."""
    releases = VersionedFolder(spark, path)
    return spark.read.parquet(
        f"{releases.latest_path()}/rules" if releases.versions() else path
    )
