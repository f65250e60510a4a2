"""Behavioural session features and training labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.functions.names import quoted
from trafficsift.functions.times import seconds_between
from trafficsift.operators.agents import mark_registered
from trafficsift.operators.joins import lookup
from trafficsift.operators.sessions import SESSION_GAP_SECONDS

LABEL = "known_bot_by_ua"

# Model inputs, in feature vector order.
NUMERIC_FEATURES = (
    "n_hits",
    "duration_seconds",
    "unique_pages",
    "hits_per_second_peak",
    "interaction_ratio",
    "pages_per_hit",
)
FEATURES = (*NUMERIC_FEATURES, "referrer_missing", "single_hit_session")

# A duration above this multiple of the session timeout suggests a clock or ID problem.
MAX_DURATION_TIMEOUT_MULTIPLIER = 5


def with_session_duration(sessions: DataFrame) -> DataFrame:
    """Add ``duration_seconds``, preserving fractional seconds."""
    return sessions.withColumn(
        "duration_seconds", seconds_between("session_start", "session_end")
    )


def session_features(sessions: DataFrame) -> DataFrame:
    """Add the derived :data:`FEATURES` to a session rollup.

    ``hits_per_second_peak`` is actually the mean rate; review files depend on that name. For the
    true peak, see :func:`trafficsift.operators.signals.peak_rates`.
    """
    n_hits = F.col("n_hits")
    return with_session_duration(sessions).withColumns(
        {
            "hits_per_second_peak": n_hits / F.greatest("duration_seconds", F.lit(1.0)),
            "interaction_ratio": (F.col("n_clicks") + F.col("n_cart_adds")) / n_hits,
            "pages_per_hit": F.col("unique_pages") / n_hits,
            "referrer_missing": F.coalesce("referrer", F.lit("")) == "",
            "single_hit_session": n_hits == 1,
        }
    )


def is_suspicious_duration(gap_seconds: int = SESSION_GAP_SECONDS) -> Column:
    """Return whether a session's duration is negative or implausibly long."""
    return ~F.col("duration_seconds").between(
        0, MAX_DURATION_TIMEOUT_MULTIPLIER * gap_seconds
    )


def filter_suspicious_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the sessions that match :func:`is_suspicious_duration`."""
    return with_session_duration(sessions).where(is_suspicious_duration(gap_seconds))


def feature_value(name: str) -> Column:
    """Cast a feature to double for model input, replacing null and NaN with 0."""
    return F.expr(f"zeroifnull(nanvl(double({quoted(name)}), 0D))")


def build_feature_matrix(
    sessions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace each feature column with its :func:`feature_value`."""
    return sessions.withColumns({name: feature_value(name) for name in features})


def label_sessions(sessions: DataFrame, known_agents: DataFrame) -> DataFrame:
    """Add ``ua_key`` and :data:`LABEL`: 1 for a registered agent. 0 means unlabeled, not human."""
    labelled = mark_registered(sessions, known_agents, "useragent", LABEL)
    return labelled.withColumn(LABEL, F.col(LABEL).cast("int"))


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each visitor's latest conclusive ``verdict`` (``bot`` or ``human``)."""
    valid_reviews = reviews.withColumn("verdict", F.lower(F.trim("verdict"))).where(
        F.col("verdict").isin("bot", "human") & F.col("visitor_id").isNotNull()
    )
    latest_verdict = F.max_by("verdict", F.struct("reviewed_at", "review_id"))
    return valid_reviews.groupBy("visitor_id").agg(latest_verdict.alias("verdict"))


def with_review_verdicts(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the visitor's latest ``verdict`` to each row, or null if no review is conclusive."""
    return lookup(df, get_latest_verdicts(reviews), "visitor_id")


def correct_labels(labelled: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``label`` and ``label_source``, with review verdicts overriding registry labels."""
    verdict = F.col("verdict")
    corrected = with_review_verdicts(labelled, reviews).withColumns(
        {
            "label": F.coalesce((verdict == "bot").cast("int"), F.col(LABEL)),
            "label_source": F.when(verdict.isNull(), "registry").otherwise("review"),
        }
    )
    return corrected.drop("verdict")
