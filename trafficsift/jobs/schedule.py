"""Daily discovery with registry write-back. Each bot is published exactly once across restarts."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.functions.agents import agent_key
from trafficsift.functions.times import midnight, utc_date
from trafficsift.operators.agents import (
    DISCOVERY_LOOKBACK_DAYS,
    build_bot_delta,
    exclude_registered,
    lookback,
    normalize_agents,
)
from trafficsift.operators.classify import Ensemble, classify
from trafficsift.sources.csv_files import DELTA_LAYOUT
from trafficsift.sources.registry import Registry
from trafficsift.sources.scratch import materialize, scratch_scope
from trafficsift.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


class DiscoverySchedule:
    """Daily runs at UTC midnight with a shared registry, published to ``deltas/version=YYYYMMDD``.

    A run publishes its delta, registers the published bots, and then writes a completion marker.
    Each step is idempotent, so a failure between steps loses no data.
    """

    def __init__(
        self,
        registry: Registry,
        ensemble: Ensemble,
        output: str,
        days: int = DISCOVERY_LOOKBACK_DAYS,
    ):
        self.registry = registry
        self.ensemble = ensemble
        self.days = days
        self.deltas = VersionedFolder(registry.spark, f"{output}/deltas")
        self._finished = VersionedFolder(registry.spark, f"{output}/finished")

    def runs_until(self, run_date: date, since: date | None = None) -> list[date]:
        """List the dates through ``run_date``, from ``since`` or else after the last finished run."""
        last_version = self._finished.latest()
        start_date = since or (
            min(_run_date(last_version) + timedelta(1), run_date)
            if last_version
            else run_date
        )
        return [
            start_date + timedelta(offset)
            for offset in range((run_date - start_date).days + 1)
        ]

    def catch_up(self, hits: DataFrame, run_dates: Iterable[date]) -> None:
        """Execute pending runs in date order. Each uses only the hits received before it.

        Any run interrupted between publishing and write-back is completed first, even if its date
        is not in ``run_dates``.
        """
        for version in sorted({*self.deltas.versions()} - {*self._finished.versions()}):
            self._finish(_run_date(version))
        pending_dates = sorted(
            {day for day in run_dates if _version(day) not in self._finished}
        )
        if not pending_dates:
            return
        with scratch_scope(self.registry.spark):
            new_bots = materialize(self._discoveries(hits, pending_dates))
            dates_with_bots = {
                day for (day,) in new_bots.select("run_date").distinct().collect()
            }
            for run_date in pending_dates:
                if run_date in dates_with_bots:
                    delta = build_bot_delta(
                        new_bots.where(F.col("run_date") == run_date)
                    )
                    with self.deltas.commit(_version(run_date)) as version:
                        DELTA_LAYOUT.write(delta, version.path)
                self._finish(run_date)

    def published(self) -> DataFrame:
        """Return every bot in the published deltas with its ``run_date``."""
        paths = [self.deltas.path_of(version) for version in self.deltas.versions()]
        version = F.regexp_extract(F.input_file_name(), "version=([0-9]{8})/[^/]*$", 1)
        return DELTA_LAYOUT.read(self.registry.spark, paths).select(
            agent_key().alias("ua_key"),
            F.to_date(version, "yyyyMMdd").alias("run_date"),
            "user_agent",
            "category",
        )

    def _discoveries(self, hits: DataFrame, run_dates: list[date]) -> DataFrame:
        """Return each new bot with the earliest of ``run_dates`` on which it is detected.

        Write-back only excludes a key from later runs, so missed runs can be computed in one
        batch that reads the hits once and classifies each raw user agent once.
        """
        agent_days = (
            lookback(hits, run_dates[0], self.days)
            .where(F.col("received_at") < midnight(run_dates[-1]))
            .groupBy("user_agent", utc_date("ts").alias("day"))
            .agg(utc_date(F.min("received_at")).alias("arrival"))
        )
        eligible_runs = F.filter(
            F.lit(run_dates),
            lambda run_date: (run_date > F.col("arrival"))
            & (run_date <= F.date_add("day", self.days)),
        )
        agents = (
            agent_days.withColumn("run_date", F.explode(eligible_runs))
            .groupBy("user_agent")
            .agg(F.collect_set("run_date").alias("run_dates"))
        )
        classified = classify(
            exclude_registered(agents, self.registry.keys()), self.ensemble
        )
        run_verdicts = (
            normalize_agents(classified)
            .withColumn("run_date", F.explode("run_dates"))
            .groupBy("ua_key", "run_date")
            .agg(
                F.min(F.struct("run_date", "user_agent", "is_bot", "category")).alias(
                    "verdict"
                )
            )
        )
        first_detections = (
            run_verdicts.where("verdict.is_bot")
            .groupBy("ua_key")
            .agg(F.min("verdict").alias("bot"))
        )
        return first_detections.select("bot.*")

    def _finish(self, run_date: date) -> None:
        """Register the run's published bots, if any, and write its completion marker."""
        version = _version(run_date)
        if version in self.deltas:
            delta = DELTA_LAYOUT.read(self.registry.spark, self.deltas.path_of(version))
            self.registry.add(delta.withColumn("registered_at", midnight(run_date)))
        with self._finished.commit(version) as marker:
            marker.create()
        log.info("Finished the run of %s", run_date)


def _version(run_date: date) -> int:
    return int(f"{run_date:%Y%m%d}")


def _run_date(version: int) -> date:
    return date.fromisoformat(str(version))
