"""Turn raw hits into a review queue of bot-like sessions from unregistered agents.

Behavioural scores are probabilistic, so the queue is for manual review and never updates the
registry.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.operators import anomaly, learning
from trafficsift.operators.agents import lookback
from trafficsift.operators.features import (
    FEATURES,
    LABEL,
    is_suspicious_duration,
    label_sessions,
    session_features,
)
from trafficsift.operators.sessions import SESSION_GAP_SECONDS, session_rollup
from trafficsift.operators.signals import extended_features
from trafficsift.sources.csv_files import write_csv
from trafficsift.sources.scratch import materialize
from trafficsift.sources.versions import VersionedFolder
from trafficsift.sources.warehouse import NETWORKS_TABLE, Warehouse

log = logging.getLogger(__name__)

REVIEW_DAYS = 3


@dataclass(frozen=True)
class ReviewReport:
    """All scored sessions, the path of the review queue, and summary metrics for the run."""

    sessions: DataFrame = field(repr=False)
    review_path: str
    n_sessions: int
    n_flagged: int
    n_suspicious_durations: int
    label_percent: float
    anomaly_percent: float
    importances: dict[str, float]


def run_review(
    warehouse: Warehouse,
    output: str,
    run_date: date,
    *,
    dataset: str | None = None,
    days: int = REVIEW_DAYS,
    gap: int = SESSION_GAP_SECONDS,
    contamination: float = anomaly.CONTAMINATION,
    cutoff: float = learning.CUTOFF,
    registry: str | None = None,
    boosting: learning.Boosting = learning.Boosting(),
    model: learning.BotModel | None = None,
    outlier_score: str = anomaly.SCORE,
) -> ReviewReport:
    """Sessionize and label one site's last ``days`` of hits, then run :func:`review_sessions`."""
    hits = warehouse.hits(dataset or warehouse.main_site)
    sessions = session_rollup(lookback(hits, run_date, days), gap)
    labelled = label_sessions(
        session_features(sessions), warehouse.registered_keys(registry)
    )
    return review_sessions(
        materialize(labelled),
        output,
        gap=gap,
        contamination=contamination,
        cutoff=cutoff,
        boosting=boosting,
        model=model,
        outlier_score=outlier_score,
    )


def write_feature_table(
    warehouse: Warehouse, output: str, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Write labelled sessions with extended features for the full history of all sites."""
    sessions = extended_features(warehouse.hits(), warehouse.table(NETWORKS_TABLE), gap)
    labelled = label_sessions(sessions, warehouse.registered_keys())
    return VersionedFolder(warehouse.spark, output).write(labelled)


def review_sessions(
    labelled: DataFrame,
    output: str,
    *,
    model_features: Sequence[str] = FEATURES,
    gap: int = SESSION_GAP_SECONDS,
    contamination: float = anomaly.CONTAMINATION,
    cutoff: float = learning.CUTOFF,
    boosting: learning.Boosting = learning.Boosting(),
    model: learning.BotModel | None = None,
    outlier_score: str = anomaly.SCORE,
) -> ReviewReport:
    """Score materialized, labelled sessions with ECOD and the model, and publish those flagged.

    The CSV is written as the next version in ``output``. If no ``model`` is given, one is trained
    on these sessions. ``outlier_score`` names the score column used to flag outliers. Sessions with
    suspicious durations are counted but not filtered out.
    """
    if model is None:
        model = learning.train(
            learning.stratified_split(labelled), model_features, LABEL, boosting
        )
    # User agents and referrers are long strings, so keep them out of the ECOD scoring joins.
    ecod_scored = anomaly.compute_ecod_scores(labelled.select("session_id", *FEATURES))
    ecod_scored = labelled.join(
        ecod_scored.select("session_id", outlier_score), "session_id"
    )
    scored = materialize(model.score(ecod_scored))
    flagged = anomaly.flag_anomalies(scored, contamination, outlier_score)
    score_cols = (
        outlier_score,
        anomaly.IS_ANOMALY,
        learning.PROBABILITY,
        learning.IS_FLAGGED,
    )
    sessions = learning.flag_for_review(flagged, cutoff).select(
        *labelled.columns, *score_cols
    )

    with VersionedFolder(labelled.sparkSession, output).commit() as version:
        write_csv(learning.build_review_queue(sessions), version.path)

    metrics = sessions.agg(
        F.count("*").alias("n_sessions"),
        F.count_if(learning.IS_FLAGGED).alias("n_flagged"),
        F.count_if(is_suspicious_duration(gap)).alias("n_suspicious_durations"),
        F.zeroifnull(100 * F.avg(LABEL)).alias("label_percent"),
        F.zeroifnull(100 * F.avg(anomaly.IS_ANOMALY)).alias("anomaly_percent"),
    )
    metrics = metrics.first().asDict()
    report = ReviewReport(
        sessions, version.path, importances=model.importances(), **metrics
    )
    log.info("%s", report)
    return report
