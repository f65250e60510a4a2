"""Unsupervised anomaly detection queries for the main site's sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.functions.times import midnight
from trafficsift.jobs.baseline import save_baseline, score_with_baseline
from trafficsift.jobs.review import REVIEW_DAYS
from trafficsift.operators import aggregates, anomaly, distributions, quality, sketches
from trafficsift.operators.anomaly import IS_ANOMALY, SCORE
from trafficsift.operators.features import (
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    with_review_verdicts,
)
from trafficsift.plans.common import (
    RUN_DATE,
    WarehouseSource,
    load_session_features,
    load_labelled_sessions,
    open_warehouse,
    resolve_output_folder,
)
from trafficsift.sources.scratch import materialize
from trafficsift.sources.warehouse import REVIEWS_TABLE


def robust_scale(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Centre and scale features by median and interquartile range, which are robust to outliers."""
    return distributions.robust_scale(_materialize_features(spark, data))


def ecod_scores(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Compute each session's ECOD anomaly score from the tail probabilities of its features."""
    return anomaly.compute_ecod_scores(_materialize_features(spark, data)).drop(
        *FEATURES
    )


def flag_anomalies(
    spark: SparkSession,
    data: WarehouseSource,
    contamination: float = anomaly.CONTAMINATION,
) -> DataFrame:
    """Score sessions and flag the top ``contamination`` fraction (2% by default) as anomalies."""
    scored = materialize(ecod_scores(spark, data).select("session_id", SCORE))
    return anomaly.flag_anomalies(scored, contamination)


def explain_anomalies(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return per-feature score contributions for each anomalous session."""
    scored = materialize(
        anomaly.compute_ecod_scores(_materialize_features(spark, data), keep_tails=True)
    )
    return anomaly.explain_scores(
        anomaly.flag_anomalies(scored).where(F.col(IS_ANOMALY) == 1)
    )


def top_anomalies(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the 15 sessions with the highest anomaly scores, including known bots."""
    scored = anomaly.compute_ecod_scores(
        _materialize_labelled_features(spark, data, "useragent")
    )
    return anomaly.top_anomalies(scored).select(
        "session_id",
        "row_rank",
        "n_hits",
        "duration_seconds",
        "unique_pages",
        "interaction_ratio",
        LABEL,
        SCORE,
        "useragent",
    )


def anomaly_overlap(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Count known bots among the top 100 anomalies and mark unlabelled sessions to inspect."""
    top_sessions = anomaly.anomaly_overlap(
        anomaly.compute_ecod_scores(_materialize_labelled_features(spark, data))
    )
    return top_sessions.select(
        "session_id", "row_rank", SCORE, LABEL, "to_inspect", "n_known", "n_unlabeled"
    )


def flag_rate(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Compute the share of sessions that are known bots, anomalous or both, as a sanity check."""
    flagged = _flag_labelled_sessions(spark, data)
    flags = flagged.select(
        LABEL, IS_ANOMALY, (F.col(LABEL) * F.col(IS_ANOMALY)).alias("both")
    )
    unpivoted = flags.unpivot([], flags.columns, "flag", "is_set")
    return aggregates.compute_flag_rate(unpivoted, "is_set", by=["flag"])


def suspect_agents(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return unregistered user agents with anomalous sessions, as candidates for new rules."""
    return anomaly.suspect_agents(
        _flag_labelled_sessions(spark, data, "ua_key", "visitor_id")
    )


def contamination_sweep(
    spark: SparkSession,
    data: WarehouseSource,
    permilles: Sequence[int] = (5, 10, 20, 50, 100),
) -> DataFrame:
    """Evaluate the flags at each contamination rate against the registry and manual reviews."""
    scored = anomaly.compute_ecod_scores(
        _materialize_labelled_features(spark, data, "visitor_id")
    )
    reviewed = with_review_verdicts(
        scored, open_warehouse(spark, data).table(REVIEWS_TABLE)
    )
    materialized = materialize(reviewed.select(SCORE, LABEL, "verdict"))
    return anomaly.contamination_sweep(materialized, permilles)


def score_against_baseline(
    spark: SparkSession,
    data: WarehouseSource,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Score the last three days of sessions against a baseline saved from all earlier sessions."""
    path = resolve_output_folder(spark, output)
    sessions = _materialize_features(spark, data, "session_start")
    is_baseline = F.col("session_start") < midnight(run_date - timedelta(REVIEW_DAYS))
    save_baseline(sessions.where(is_baseline), path)
    scored = score_with_baseline(sessions.where(~is_baseline), path)
    return scored.select("session_id", SCORE, IS_ANOMALY)


def pr_auc(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Compute known-bot PR AUC for the anomaly score and each feature, as a model baseline."""
    scored = anomaly.compute_ecod_scores(_materialize_labelled_features(spark, data))
    return quality.compute_pr_auc_per_score(scored, [SCORE, *FEATURES])


def approx_feature_quantiles(
    spark: SparkSession,
    data: WarehouseSource,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate numeric feature quantiles separately for known bots and other sessions."""
    labelled = load_labelled_sessions(open_warehouse(spark, data))
    return sketches.estimate_class_quantiles(labelled, NUMERIC_FEATURES, percentiles)


def approx_anomalies(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Score and flag sessions using approximate distributions, avoiding a global ranking."""
    flagged = sketches.flag_approximate_anomalies(_materialize_features(spark, data))
    return flagged.select(
        "session_id",
        F.col(SCORE).alias("approx_score"),
        F.col(IS_ANOMALY).alias("is_anomaly"),
    )


def _materialize_features(
    spark: SparkSession, data: WarehouseSource, *extra_columns: str
) -> DataFrame:
    sessions = load_session_features(open_warehouse(spark, data))
    return materialize(sessions.select("session_id", *FEATURES, *extra_columns))


def _materialize_labelled_features(
    spark: SparkSession, data: WarehouseSource, *extra_columns: str
) -> DataFrame:
    sessions = load_labelled_sessions(open_warehouse(spark, data))
    return materialize(sessions.select("session_id", *FEATURES, LABEL, *extra_columns))


def _flag_labelled_sessions(
    spark: SparkSession, data: WarehouseSource, *extra_columns: str
) -> DataFrame:
    scored = anomaly.compute_ecod_scores(
        _materialize_labelled_features(spark, data, *extra_columns)
    )
    return anomaly.flag_anomalies(
        materialize(scored.select(SCORE, LABEL, *extra_columns))
    )
