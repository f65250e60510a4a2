"""Sessionize hits by visitor.

Nearly all visitors have few hits, so one shuffle by visitor serves every window and aggregation.
However, a single bot can generate a large share of all traffic. To handle this skew,
:func:`apply_per_session` routes heavy visitors through a plan that never puts all of a visitor's
hits in one task. Both plans apply the same transform and produce the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsift.functions.names import column_names
from trafficsift.functions.times import seconds_between, whole_seconds_between
from trafficsift.operators import spans
from trafficsift.operators.aggregates import fill_missing_groups
from trafficsift.operators.joins import (
    MAX_BROADCAST_BYTES,
    estimate_key_table_bytes,
    lookup,
)
from trafficsift.operators.ordering import (
    LARGE_GROUP_ORDERING,
    SMALL_GROUP_ORDERING,
    Ordering,
)
from trafficsift.operators.spans import SESSION
from trafficsift.sources.scratch import materialize

SESSION_GAP_SECONDS = 1800

HEAVY_HITS_SETTING = "spark.trafficsift.heavyVisitorHits"
DEFAULT_HEAVY_HITS = 50_000

ROLLUP_SCHEMA = (
    "visitor_id string, n_hits bigint, session_start timestamp, session_end timestamp, "
    "unique_pages bigint, n_clicks bigint, n_cart_adds bigint, useragent string, referrer string"
)
ROLLUP_COLUMNS = column_names(ROLLUP_SCHEMA)

SessionTransform = Callable[[DataFrame, Ordering], DataFrame]


def filter_sessionizable_hits(hits: DataFrame) -> DataFrame:
    """Keep hits with a non-null visitor ID and timestamp."""
    return hits.where(F.col("visitor_id").isNotNull() & F.col("ts").isNotNull())


def find_heavy_visitors(hits: DataFrame) -> DataFrame:
    """Return a materialized table of each ``visitor_id`` with too many hits for one task."""
    threshold = int(
        hits.sparkSession.conf.get(HEAVY_HITS_SETTING, str(DEFAULT_HEAVY_HITS))
    )
    counts = hits.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").count()
    return materialize(counts.where(F.col("count") > threshold).select("visitor_id"))


def apply_per_session(
    hits: DataFrame, transform: SessionTransform, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize ``hits``, apply ``transform``, and add ``session_id`` as the first column.

    A hit starts a new session when it occurs more than ``gap`` whole seconds after the visitor's
    previous hit. ``transform`` receives hits with a ``session_no`` and an :class:`Ordering` that
    is safe for their group size. It must preserve ``visitor_id`` and ``session_no``.
    """
    if gap < 0:
        raise ValueError(f"The session gap must not be negative, but is {gap}")
    heavy_visitors = find_heavy_visitors(hits)
    hits = filter_sessionizable_hits(hits)
    if n_bytes := estimate_key_table_bytes(heavy_visitors):
        heavy_visitors = (
            F.broadcast(heavy_visitors)
            if n_bytes <= MAX_BROADCAST_BYTES
            else heavy_visitors
        )
        regular_hits = lookup(hits, heavy_visitors, "visitor_id", how="left_anti")
        heavy_hits = lookup(hits, heavy_visitors, "visitor_id", how="left_semi")
        regular_result = transform(
            _sessionize_by_window(regular_hits, gap), SMALL_GROUP_ORDERING
        )
        heavy_result = transform(
            _sessionize_by_slot(heavy_hits, gap), LARGE_GROUP_ORDERING
        )
        result = regular_result.unionByName(heavy_result)
    else:
        result = transform(_sessionize_by_window(hits, gap), SMALL_GROUP_ORDERING)
    return result.select(F.concat_ws("_", *SESSION).alias("session_id"), "*").drop(
        "session_no"
    )


def hit_gaps(hits: DataFrame, ordering: Ordering = LARGE_GROUP_ORDERING) -> DataFrame:
    """Add ``gap_seconds``: whole seconds since the visitor's previous hit; null for the first."""
    lagged = ordering.previous(hits, ["visitor_id"], ["ts", "hit_id"], "ts")
    gap = whole_seconds_between("previous_ts", "ts")
    return lagged.withColumn("gap_seconds", gap).drop("previous_ts")


def sessionize(hits: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return each sessionizable hit with its ``session_id`` and ``gap_seconds``."""
    return apply_per_session(hits, hit_gaps, gap)


def session_rollup(
    hits: DataFrame, gap: int = SESSION_GAP_SECONDS, **aggregates: Column
) -> DataFrame:
    """Return one row per session with its ID, :data:`ROLLUP_COLUMNS` and any extra ``aggregates``.

    A session's user agent and referrer are the maximum values among its hits.
    """
    named_aggs = {"unique_pages": F.count_distinct("page_url")} | aggregates
    agg_exprs = [
        *spans.hit_aggregates(),
        *(expr.alias(name) for name, expr in named_aggs.items()),
    ]
    sessions = apply_per_session(
        hits, lambda numbered, _: numbered.groupBy(*SESSION).agg(*agg_exprs), gap
    )
    return sessions.select("session_id", *ROLLUP_COLUMNS, *aggregates)


def session_gap_sweep(hits: DataFrame, gaps: Sequence[int]) -> DataFrame:
    """Compute session statistics for each timeout in ``gaps``, in a single pass over the hits."""
    spans_with_gaps = spans.with_inactivity_gaps(
        spans.build_slot_spans(filter_sessionizable_hits(hits), min(gaps))
    )
    timeouts = F.explode(F.lit(sorted(set(gaps)))).alias("gap_seconds")
    window_spec = Window.partitionBy("visitor_id", "gap_seconds").orderBy(
        "session_start"
    )
    session_no = F.sum(
        spans.session_start_flag(F.col("pause"), F.col("gap_seconds"))
    ).over(window_spec)
    numbered = spans_with_gaps.select("*", timeouts).withColumn(
        "session_no", session_no
    )
    stats = (
        spans.merge_spans(numbered, "gap_seconds")
        .groupBy("gap_seconds")
        .agg(
            F.count("*").alias("n_sessions"),
            F.count_if(F.col("n_hits") == 1).alias("n_single_hit"),
            F.max("n_hits").alias("max_hits"),
            F.avg(seconds_between("session_start", "session_end")).alias(
                "mean_duration_seconds"
            ),
        )
    )
    return fill_missing_groups(stats, "gap_seconds", gaps).fillna(
        0, ["n_sessions", "n_single_hit"]
    )


def _sessionize_by_window(hits: DataFrame, gap: int) -> DataFrame:
    window_spec = Window.partitionBy("visitor_id").orderBy("ts")
    hits_with_gaps = hits.withColumn(
        "pause", whole_seconds_between(F.lag("ts").over(window_spec), "ts")
    )
    session_no = F.sum(spans.session_start_flag(F.col("pause"), gap)).over(window_spec)
    return hits_with_gaps.withColumn("session_no", session_no).drop("pause")


def _sessionize_by_slot(hits: DataFrame, gap: int) -> DataFrame:
    slotted_hits = hits.withColumn("slot", spans.time_slot("ts", gap))
    slot_spans = slotted_hits.groupBy("visitor_id", "slot").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end")
    )
    session_lookup = materialize(
        spans.number_spans(slot_spans, gap).select(*SESSION, "slot")
    )
    return lookup(slotted_hits, session_lookup, "visitor_id", "slot").drop("slot")
