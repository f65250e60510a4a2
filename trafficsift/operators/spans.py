"""Sessionization by interval merging, which scales to any number of hits per visitor.

Time is bucketed into *slots* short enough that all of a visitor's hits in one slot share a session.
Hits are pre-aggregated to one *span* per visitor and slot before the shuffle, and spans within the
timeout of each other are merged into sessions. A visitor's window partition is therefore bounded
by the time range (48 rows per day at the default timeout) rather than by hit count. A completed
session is itself a span, so stored sessions merge with new hits in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsift.functions.times import period_index, whole_seconds_between
from trafficsift.operators.joins import lookup

SESSION = ("visitor_id", "session_no")

# Maps each span column to the aggregate function that merges it across spans.
_MERGE = {
    "n_hits": F.sum,
    "session_start": F.min,
    "session_end": F.max,
    "n_clicks": F.sum,
    "n_cart_adds": F.sum,
    "useragent": F.max,
    "referrer": F.max,
}


def hit_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarize hits into a span."""
    return [
        F.count("*").alias("n_hits"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count_if(F.col("event_type") == "click").alias("n_clicks"),
        F.count_if("cart_add").alias("n_cart_adds"),
        F.max("user_agent").alias("useragent"),
        F.max("referrer").alias("referrer"),
    ]


def time_slot(ts: Column | str, gap: int) -> Column:
    """Return the slot of ``ts``. Timestamps in one slot are at most ``gap`` whole seconds apart."""
    return period_index(ts, gap + 1)


def build_slot_spans(hits: DataFrame, gap: int) -> DataFrame:
    """Aggregate hits into one span per visitor and ``slot``."""
    return hits.groupBy("visitor_id", time_slot("ts", gap).alias("slot")).agg(
        *hit_aggregates()
    )


def with_inactivity_gaps(spans: DataFrame) -> DataFrame:
    """Add ``pause``: whole seconds since the visitor's earlier spans ended; null for the first."""
    window_spec = Window.partitionBy("visitor_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn(
        "pause", whole_seconds_between(previous_end, "session_start")
    )


def session_start_flag(idle_seconds: Column, gap: Column | int) -> Column:
    """Return 1 if ``idle_seconds`` is null or strictly greater than ``gap``, otherwise 0."""
    return F.when(idle_seconds <= gap, 0).otherwise(1)


def number_spans(spans: DataFrame, gap: int) -> DataFrame:
    """Add ``session_no``, numbering each visitor's sessions from 1. Spans may overlap."""
    window_spec = Window.partitionBy("visitor_id").orderBy("session_start")
    session_no = F.sum(session_start_flag(F.col("pause"), gap)).over(window_spec)
    return (
        with_inactivity_gaps(spans).withColumn("session_no", session_no).drop("pause")
    )


def span_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple spans into one."""
    return [merge(name).alias(name) for name, merge in _MERGE.items()]


def merge_spans(numbered_spans: DataFrame, *keys: str) -> DataFrame:
    """Merge spans into one row per session and any additional grouping ``keys``."""
    return numbered_spans.groupBy(*SESSION, *keys).agg(*span_aggregates())


def page_visits(hits: DataFrame, gap: int) -> DataFrame:
    """Return ``visitor_id, slot, page_url`` for each hit with a URL.

    Spans do not retain URLs, so these rows are needed to count distinct pages.
    """
    visits = hits.select("visitor_id", time_slot("ts", gap).alias("slot"), "page_url")
    return visits.where(F.col("page_url").isNotNull())


def explode_session_slots(sessions: DataFrame, gap: int) -> DataFrame:
    """Return ``visitor_id, slot, session_start`` for every slot that a session covers."""
    slots = F.sequence(time_slot("session_start", gap), time_slot("session_end", gap))
    return sessions.select(
        "visitor_id", F.explode(slots).alias("slot"), "session_start"
    )


def count_pages(sessions: DataFrame, visits: DataFrame, gap: int) -> DataFrame:
    """Add ``unique_pages`` to merged spans from the :func:`page_visits` in their slots."""
    join_keys = ["visitor_id", "session_start"]
    session_visits = lookup(
        visits, explode_session_slots(sessions, gap), "visitor_id", "slot", how="inner"
    )
    counts = session_visits.groupBy(*join_keys).agg(
        F.count_distinct("page_url").alias("unique_pages")
    )
    return sessions.join(counts, join_keys, "left").fillna({"unique_pages": 0})
