"""Streaming sessionization. Each session is emitted once, with its features, when it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficsift.operators import spans
from trafficsift.operators.features import label_sessions, session_features
from trafficsift.operators.learning import CUTOFF, BotModel, is_candidate
from trafficsift.operators.sessions import (
    ROLLUP_COLUMNS,
    ROLLUP_SCHEMA,
    SESSION_GAP_SECONDS,
)
from trafficsift.session import configured
from trafficsift.sources.scratch import materialize
from trafficsift.sources.versions import VersionedFolder
from trafficsift.streaming.open_pages import PageVisitBuffer
from trafficsift.streaming.runner import (
    BatchHandler,
    KnownKeysSource,
    get_registered_keys,
    start,
)
from trafficsift.streaming.timeliness import (
    EVENT_TIME,
    arrival,
    update_arrival_report,
    with_event_time,
)

# Merge sessions within each partition first, so high-volume visitors shuffle few rows.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

_SESSION_SCHEMA = (
    f"{ROLLUP_SCHEMA}, duration_seconds double, hits_per_second_peak double, "
    "interaction_ratio double, pages_per_hit double, referrer_missing boolean, "
    "single_hit_session boolean"
)
_SCORED_SCHEMA = (
    f"{_SESSION_SCHEMA}, ua_key string, known_bot_by_ua int, xgb_bot_proba double, "
    "is_candidate boolean"
)


def start_sessions(
    hits: DataFrame,
    output: str,
    gap: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize on-time hits and append each closed session to ``<output>/sessions``."""
    table = VersionedFolder(hits.sparkSession, f"{output}/sessions")
    return _start_session_query(hits, table.write, output, gap, interval)


def read_closed_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read all closed sessions written by :func:`start_sessions`."""
    return VersionedFolder(spark, f"{output}/sessions").read_all(_SESSION_SCHEMA)


def start_scoring(
    hits: DataFrame,
    model: BotModel,
    known: KnownKeysSource,
    output: str,
    cutoff: float = CUTOFF,
    gap: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Score closed sessions into ``<output>/scored``; candidates also go to ``<output>/review``."""
    scored_table = VersionedFolder(hits.sparkSession, f"{output}/scored")
    review_table = VersionedFolder(hits.sparkSession, f"{output}/review")

    def score_sessions(sessions: DataFrame, batch_id: int) -> None:
        scored_df = model.score(label_sessions(sessions, get_registered_keys(known)))
        written_df = scored_table.write(
            scored_df.withColumn("is_candidate", is_candidate(cutoff)), batch_id
        )
        review_table.write(written_df.where("is_candidate"), batch_id)

    return _start_session_query(hits, score_sessions, output, gap, interval)


def read_scored_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read all scored sessions written by :func:`start_scoring`."""
    return VersionedFolder(spark, f"{output}/scored").read_all(_SCORED_SCHEMA)


def read_review_candidates(spark: SparkSession, output: str) -> DataFrame:
    """Read all review candidates written by :func:`start_scoring`."""
    return VersionedFolder(spark, f"{output}/review").read_all(_SCORED_SCHEMA)


def _start_session_query(
    hits: DataFrame,
    batch_handler: BatchHandler,
    output: str,
    gap: int,
    interval: str | None,
) -> StreamingQuery:
    """Start a session window query that passes each batch's closed sessions to ``batch_handler``.

    State holds a few aggregates per open session. A session's set of pages is unbounded, as a
    crawler may never pause, so page visits bypass the state store and are buffered in a table
    until their session closes. They are then counted in parallel across all tasks and dropped.
    """
    spark = hits.sparkSession
    hits = with_event_time(hits)
    visit_buffer = PageVisitBuffer(spark, f"{output}/open_pages")
    is_on_time = F.col(EVENT_TIME).isNotNull()
    window = F.session_window(EVENT_TIME, f"{gap} seconds")
    grouped_hits = hits.where(is_on_time).groupBy("visitor_id", window)
    session_aggs = grouped_hits.agg(*spans.hit_aggregates()).drop("session_window")
    visit = F.when(is_on_time, F.struct("visitor_id", "ts", "page_url")).alias("visit")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Window state only advances if the batch is consumed, so do that first, even on replay.
        materialized_df = materialize(batch_df, spark)
        if visit_buffer.is_settled(batch_id):
            return
        update_arrival_report(materialized_df, batch_id, output)
        visit_buffer.add(
            batch_id, spans.page_visits(materialized_df.select("visit.*"), gap)
        )
        closed_sessions = materialized_df.where(F.col("visitor_id").isNotNull()).select(
            *session_aggs.columns
        )
        visits = visit_buffer.take(
            batch_id, spans.explode_session_slots(closed_sessions, gap)
        )
        if visits is not None:
            sessions = spans.count_pages(closed_sessions, visits, gap).select(
                *ROLLUP_COLUMNS
            )
            batch_handler(session_features(sessions), batch_id)
        visit_buffer.settle(batch_id, visits)

    combined_stream = session_aggs.unionByName(
        hits.select(arrival(), visit), allowMissingColumns=True
    )
    with configured(spark, _MERGE_BEFORE_SHUFFLE):
        return start(combined_stream, process_batch, output, interval)
