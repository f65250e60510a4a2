"""Tables maintained by incremental loads.

Each load commits as one version numbered by its load ID, so retries are idempotent: after a
failure, a load is either rerun from scratch or skipped as already committed. A load writes only
its changes, which are periodically compacted into a snapshot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficsift.functions.times import SECONDS_PER_DAY, midnight, period_index
from trafficsift.operators import spans
from trafficsift.operators.agents import aggregate_agent_traffic
from trafficsift.operators.classify import (
    VERDICT_COLUMNS,
    VERDICT_SCHEMA,
    Ensemble,
    classify,
)
from trafficsift.operators.joins import lookup
from trafficsift.operators.sessions import (
    ROLLUP_COLUMNS,
    ROLLUP_SCHEMA,
    SESSION_GAP_SECONDS,
    filter_sessionizable_hits,
)
from trafficsift.sources.scratch import materialize, scratch_scope
from trafficsift.sources.versions import VersionedFolder

LOADS_PER_SNAPSHOT = 30

# Filters on stored history use at most this many time ranges, widened to cover every day needed.
_MAX_TIME_RANGES = 32


def split_into_loads(
    hits: DataFrame, split_dates: Sequence[date]
) -> Iterator[tuple[int, DataFrame]]:
    """Split ``hits`` by ``received_at`` at each date's midnight into loads numbered from 1."""
    received_at = F.col("received_at")
    for load_id, (start, end) in enumerate(
        pairwise([None, *sorted(split_dates), None]), 1
    ):
        load_hits = hits.where(received_at >= midnight(start)) if start else hits
        yield load_id, (
            load_hits.where(received_at < midnight(end)) if end else load_hits
        )


class LoadLog:
    """Append-only log of named parts, each read as the latest snapshot plus subsequent loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.loads = VersionedFolder(spark, f"{path}/loads")
        self._snapshots = VersionedFolder(spark, f"{path}/snapshots")

    def is_finished(self, load_id: int) -> bool:
        """Return whether the load is committed. Raise if it would be applied out of order."""
        committed_ids = self.loads.versions()
        if (
            committed_ids
            and load_id < committed_ids[-1]
            and load_id not in committed_ids
        ):
            raise ValueError(
                f"Load {load_id} cannot be applied after load {committed_ids[-1]}"
            )
        return load_id in committed_ids

    def recent_loads(self) -> list[int]:
        """Return the load IDs after the latest snapshot. Readers need no rows of earlier loads."""
        snapshot_id = self._snapshots.latest()
        return [
            load_id
            for load_id in self.loads.versions()
            if snapshot_id is None or load_id > snapshot_id
        ]

    def read(self, part: str, schema: str) -> DataFrame:
        """Read all rows of a part."""
        snapshot = self._snapshots.read(self._snapshots.versions()[-1:], schema, part)
        return snapshot.unionByName(self.loads.read(self.recent_loads(), schema, part))

    def snapshot(self, **parts: DataFrame) -> None:
        """Write ``parts`` as a snapshot that supersedes all loads so far."""
        for load_id in self.recent_loads()[-1:]:
            with self._snapshots.commit(load_id) as version:
                for part, df in parts.items():
                    df.write.parquet(f"{version.path}/{part}")


class VerdictTable:
    """Verdict and traffic totals for every raw user agent seen. Each agent is classified once."""

    SCHEMA = (
        f"user_agent string, {VERDICT_SCHEMA}, "
        "first_load int, n_hits bigint, last_received_at timestamp"
    )

    def __init__(self, spark: SparkSession, path: str, ensemble: Ensemble):
        self.ensemble = ensemble
        self._log = LoadLog(spark, path)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed load."""
        changes = self._log.read("agents", self.SCHEMA)
        return changes.groupBy("user_agent").agg(
            *(F.max(name).alias(name) for name in (*VERDICT_COLUMNS, "first_load")),
            F.sum("n_hits").alias("n_hits"),
            F.max("last_received_at").alias("last_received_at"),
        )

    def apply(self, load_id: int, hits: DataFrame) -> None:
        """Append a load's traffic per agent, with verdicts for new agents only."""
        if self._log.is_finished(load_id):
            return
        classified = self._log.read("agents", self.SCHEMA).where(
            F.col("first_load").isNotNull()
        )
        traffic = aggregate_agent_traffic(hits).join(
            classified["user_agent", "first_load"], "user_agent", "left"
        )
        is_new = F.col("first_load").isNull()
        changes = classify(
            traffic, self.ensemble, F.when(is_new, F.col("user_agent"))
        ).select(
            "user_agent",
            *(F.when(is_new, F.col(name)).alias(name) for name in VERDICT_COLUMNS),
            F.when(is_new, load_id).alias("first_load"),
            "n_hits",
            "last_received_at",
        )
        with self._log.loads.commit(load_id) as version:
            changes.write.parquet(f"{version.path}/agents")
        if len(self._log.recent_loads()) >= LOADS_PER_SNAPSHOT:
            self.compact()

    def compact(self) -> None:
        """Compact the change log into a snapshot with one row per agent."""
        self._log.snapshot(agents=self.read())


class SessionTable:
    """Sessions for all hits loaded so far, including late arrivals and incorrect timestamps.

    A load writes only its changes: new or extended sessions, and a tombstone for each stored
    session they replace. It scans stored data only for the affected days and processes only the
    visitors in the load. Distinct page counts are not additive, so the pages visited in each time
    slot are stored as well.
    """

    _CHANGES = f"{ROLLUP_SCHEMA}, last_load int, is_deletion boolean"
    _VISITS = "visitor_id string, slot bigint, page_url string"
    _ROW_KEY = ("visitor_id", "session_start", "session_end", "last_load")

    def __init__(self, spark: SparkSession, path: str, gap: int = SESSION_GAP_SECONDS):
        self.spark = spark
        self.gap = gap
        # Sessions with different timeouts cannot be merged, so each timeout has its own folder.
        self._log = LoadLog(spark, f"{path}/gap={gap}")

    def read(self) -> DataFrame:
        """Read the sessions as of the latest committed load."""
        return self._alive(self._log.read("changes", self._CHANGES))

    def apply(self, load_id: int, hits: DataFrame) -> None:
        """Merge a load's hits into the stored sessions that they extend, precede or bridge."""
        if self._log.is_finished(load_id):
            return
        hits = filter_sessionizable_hits(hits)
        with scratch_scope(self.spark), self._log.loads.commit(load_id) as version:
            affected_spans = materialize(self._touched_spans(load_id, hits))
            tombstones = affected_spans.where(F.col("last_load") != load_id).select(
                *self._ROW_KEY
            )

            new_visits = (
                spans.page_visits(hits, self.gap)
                .distinct()
                .sortWithinPartitions("slot")
            )
            new_visits.write.parquet(f"{version.path}/visits")
            visits = self.spark.read.schema(self._VISITS).parquet(
                f"{version.path}/visits"
            )
            visits = visits.unionByName(self._stored_visits(tombstones))

            sessions = spans.count_pages(
                spans.merge_spans(affected_spans), visits, self.gap
            ).select(
                *ROLLUP_COLUMNS,
                F.lit(load_id).alias("last_load"),
                F.lit(False).alias("is_deletion"),
            )
            changes = sessions.unionByName(
                tombstones.withColumn("is_deletion", F.lit(True)),
                allowMissingColumns=True,
            )
            changes.sortWithinPartitions("session_start").write.parquet(
                f"{version.path}/changes"
            )
        if len(self._log.recent_loads()) >= LOADS_PER_SNAPSHOT:
            self.compact()

    def compact(self) -> None:
        """Compact the log into a time-sorted snapshot of current sessions and distinct visits."""
        self._log.snapshot(
            changes=self.read()
            .withColumn("is_deletion", F.lit(False))
            .orderBy("session_start"),
            visits=self._log.read("visits", self._VISITS)
            .distinct()
            .orderBy("slot", "page_url"),
        )

    def _alive(self, changes: DataFrame) -> DataFrame:
        inserts = changes.where(~F.col("is_deletion"))
        tombstones = changes.where("is_deletion")
        current_sessions = inserts.join(tombstones, list(self._ROW_KEY), "left_anti")
        return current_sessions.select(*ROLLUP_COLUMNS, "last_load")

    def _touched_spans(self, load_id: int, hits: DataFrame) -> DataFrame:
        """Return the load's spans and the stored sessions they merge with, numbered by session."""
        margin = self.gap + 1
        in_range = _any(
            (F.col("session_end") >= F.timestamp_seconds(F.lit(start - margin)))
            & (F.col("session_start") <= F.timestamp_seconds(F.lit(end + margin)))
            for start, end in (
                _covering_time_ranges(hits, "ts", "ts")
                if self._log.loads.versions()
                else []
            )
        )
        new_spans = materialize(spans.build_slot_spans(hits, self.gap).drop("slot"))
        existing = self._log.read("changes", self._CHANGES).where(in_range)
        existing = lookup(
            existing, new_spans.select("visitor_id"), "visitor_id", how="left_semi"
        )
        existing = self._alive(existing).drop("unique_pages")
        all_spans = new_spans.withColumn("last_load", F.lit(load_id)).unionByName(
            existing
        )
        latest_load = F.max("last_load").over(Window.partitionBy(*spans.SESSION))
        numbered_spans = spans.number_spans(all_spans, self.gap).withColumn(
            "newest", latest_load
        )
        return numbered_spans.where(F.col("newest") == load_id).drop("newest")

    def _stored_visits(self, sessions: DataFrame) -> DataFrame:
        """Read the stored page visits for the days covered by ``sessions``."""

        def to_slot(epoch_seconds: int) -> Column:
            return spans.time_slot(F.timestamp_seconds(F.lit(epoch_seconds)), self.gap)

        time_ranges = _covering_time_ranges(sessions, "session_start", "session_end")
        in_range = _any(
            F.col("slot").between(to_slot(start), to_slot(end))
            for start, end in time_ranges
        )
        return self._log.read("visits", self._VISITS).where(in_range)


def _covering_time_ranges(
    df: DataFrame, start_col: str, end_col: str
) -> list[tuple[int, int]]:
    """Return a bounded list of epoch-second ranges covering all rows, split at the largest gaps.

    A single min-to-max range is not enough: one bad timestamp could extend it over the entire
    history. Only distinct days are collected, so the result on the driver stays small.
    """
    day_indices = F.sequence(
        period_index(start_col, SECONDS_PER_DAY), period_index(end_col, SECONDS_PER_DAY)
    )
    days = sorted(
        day for (day,) in df.select(F.explode(day_indices)).distinct().collect()
    )
    if not days:
        return []
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_TIME_RANGES - 1]
    boundaries = [
        days[0],
        *(day for gap in sorted(largest_gaps) for day in gap),
        days[-1],
    ]
    return [
        (first_day * SECONDS_PER_DAY, (last_day + 1) * SECONDS_PER_DAY)
        for first_day, last_day in zip(boundaries[::2], boundaries[1::2])
    ]


def _any(conditions: Iterator[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
