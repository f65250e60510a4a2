"""Sessionization and session feature queries. These use the main site unless noted otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.jobs.incremental import SessionTable, split_into_loads
from trafficsift.jobs.review import write_feature_table
from trafficsift.operators import distributions, features, sessions, signals
from trafficsift.operators.features import FEATURES, LABEL, NUMERIC_FEATURES
from trafficsift.plans.common import (
    LOAD_DAYS,
    WarehouseSource,
    load_session_features,
    load_labelled_sessions,
    open_warehouse,
    resolve_output_folder,
)
from trafficsift.sources.scratch import materialize


def sessionize(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return each identified visitor's hits with a session ID and the gap since the previous hit."""
    hits = _load_main_site_hits(spark, data).select("hit_id", "visitor_id", "ts")
    return sessions.sessionize(hits).select(*hits.columns, "gap_seconds", "session_id")


def session_rollup(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Aggregate hits into one summary row per session."""
    return sessions.session_rollup(_load_main_site_hits(spark, data))


def session_features(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return the eight session features used for anomaly scoring and classification."""
    return load_session_features(open_warehouse(spark, data)).select(
        "session_id", *FEATURES
    )


def label_sessions(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Label sessions with a registered user agent as positive training examples."""
    return load_labelled_sessions(open_warehouse(spark, data)).select(
        "session_id", "ua_key", LABEL
    )


def suspicious_sessions(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return sessions with implausible durations, as a data quality check before building features."""
    return features.filter_suspicious_sessions(session_rollup(spark, data)).select(
        "session_id", "visitor_id", "session_start", "n_hits", "duration_seconds"
    )


def describe_sessions(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Compute exact summary statistics for the numeric session columns."""
    columns = [*NUMERIC_FEATURES, "n_clicks", "n_cart_adds"]
    metrics = materialize(
        load_session_features(open_warehouse(spark, data)).select(*columns)
    )
    return distributions.describe(metrics, columns).withColumnRenamed(
        "n_rows", "n_sessions"
    )


def sessions_all_sites(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Build cross-site sessions for each visitor and count the distinct sites per session."""
    warehouse = open_warehouse(spark, data)
    n_datasets = sum(
        F.max((F.col("dataset") == name).cast("int")) for name in warehouse.datasets
    )
    return sessions.session_rollup(warehouse.hits(), n_datasets=n_datasets)


def session_gap_sweep(
    spark: SparkSession,
    data: WarehouseSource,
    gaps: Sequence[int] = (300, 900, 1800, 3600, 7200),
) -> DataFrame:
    """Count sessions under several inactivity timeouts to find the one that matches reporting."""
    return sessions.session_gap_sweep(_load_main_site_hits(spark, data), gaps)


def incremental_sessions(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Build the session table incrementally from daily loads, including late-arriving hits."""
    table = SessionTable(spark, resolve_output_folder(spark, output))
    for load, hits in split_into_loads(_load_main_site_hits(spark, data), LOAD_DAYS):
        table.apply(load, hits)
    return table.read()


def mixed_agent_sessions(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return sessions with multiple user agents, where a single label can hide a registered bot."""
    warehouse = open_warehouse(spark, data)
    return signals.find_mixed_agent_sessions(
        _load_main_site_hits(spark, data), warehouse.registered_keys()
    )


def path_entropy(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Compute per-session entropy of page paths and of path templates with numbers normalized."""
    return _compute_session_metrics(spark, data, signals.path_entropies)


def inter_hit_stats(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Compute per-session statistics on the gaps between hits to measure timing regularity."""
    return _compute_session_metrics(spark, data, signals.gap_statistics)


def peak_hit_rate(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Compute each session's peak hit count over one-second and one-minute sliding windows."""
    return _compute_session_metrics(spark, data, signals.peak_rates)


def sequential_walks(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Measure each session's longest run of consecutive product IDs, a sign of scraping."""
    return _compute_session_metrics(spark, data, signals.product_walks)


def extended_features(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Write and return the training table for all sites, with twelve features and the label."""
    feature_table = write_feature_table(
        open_warehouse(spark, data), resolve_output_folder(spark, output)
    )
    return feature_table.select("session_id", *signals.EXTENDED_FEATURES, LABEL)


def _load_main_site_hits(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    warehouse = open_warehouse(spark, data)
    return warehouse.hits(warehouse.main_site)


def _compute_session_metrics(
    spark: SparkSession, data: WarehouseSource, transform: sessions.SessionTransform
) -> DataFrame:
    return sessions.apply_per_session(
        _load_main_site_hits(spark, data), transform
    ).drop("visitor_id")
