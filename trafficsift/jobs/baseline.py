"""Outlier scoring against a saved baseline, so new bot traffic cannot skew the reference distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.operators import anomaly
from trafficsift.operators.features import FEATURES
from trafficsift.sources.versions import VersionedFolder


def save_baseline(
    sessions: DataFrame,
    path: str,
    features: Sequence[str] = FEATURES,
    contamination: float = anomaly.CONTAMINATION,
) -> None:
    """Save the feature distributions and score threshold of materialized sessions as a new version."""
    spark = sessions.sparkSession
    [threshold] = anomaly.compute_score_thresholds(
        anomaly.compute_ecod_scores(sessions, features), [contamination]
    )
    settings = spark.range(1, numPartitions=1).select(
        F.lit(list(features)).alias("features"),
        F.lit(threshold).cast("double").alias("threshold"),
    )
    with VersionedFolder(spark, path).commit() as baseline:
        anomaly.compute_feature_counts(sessions, features).write.parquet(
            f"{baseline.path}/counts"
        )
        settings.write.parquet(f"{baseline.path}/settings")


def score_with_baseline(sessions: DataFrame, path: str) -> DataFrame:
    """Score and flag each session independently against the latest baseline."""
    path = VersionedFolder(sessions.sparkSession, path).latest_path()
    reader = sessions.sparkSession.read
    features, threshold = reader.parquet(f"{path}/settings").first()
    scored = anomaly.compute_ecod_scores(
        sessions, features, baseline=reader.parquet(f"{path}/counts")
    )
    return anomaly.flag_above_threshold(scored, threshold)
