"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

Every row is scanned, but only fixed-size sketches are shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.functions.times import midnight, utc_date
from trafficsift.operators import anomaly
from trafficsift.operators.agents import (
    DISCOVERY_LOOKBACK_DAYS,
    lookback,
    mark_registered,
    normalize_agents,
)
from trafficsift.operators.aggregates import fill_missing_groups
from trafficsift.operators.distributions import melt
from trafficsift.operators.features import FEATURES, LABEL, build_feature_matrix

# 2**16 registers give a standard error of 0.4% in at most 64 kB.
_HLL_LG_CONFIG_K = 16
# Tracking this many keys bounds the count error at 1/4,600 of all hits.
_MAX_TRACKED_KEYS = 10_000
_MERGE_GROUPS = 64

RANK_ERROR = 1e-4
# Ratio between the tail probabilities of adjacent quantiles.
_TAIL_STEP = 0.97


def estimate_lookback_reach(
    hits: DataFrame,
    registered_keys: DataFrame,
    first_run: date,
    last_run: date,
    days: int = DISCOVERY_LOOKBACK_DAYS,
) -> DataFrame:
    """Estimate distinct visitors, agent keys and unregistered keys in each run's lookback window.

    Hits are aggregated into daily HyperLogLog sketches, which are unioned for each window.
    """
    lookback_hits = lookback(hits, first_run, days).where(
        F.col("ts") < midnight(last_run)
    )
    dated_hits = lookback_hits.withColumn("day", utc_date("ts"))

    def build_sketch(column: str, condition: Column) -> Column:
        # Hash values first, because the sketch would otherwise ignore empty strings.
        return F.hll_sketch_agg(F.when(condition, F.xxhash64(column)), _HLL_LG_CONFIG_K)

    visitor_sketches = dated_hits.groupBy("day").agg(
        build_sketch("visitor_id", F.col("visitor_id").isNotNull()).alias("n_visitors")
    )
    has_key = F.col("ua_key") != ""
    agent_sketches = (
        mark_registered(
            dated_hits.select("day", "user_agent").distinct(), registered_keys
        )
        .groupBy("day")
        .agg(
            build_sketch("ua_key", has_key).alias("n_agent_keys"),
            build_sketch("ua_key", has_key & ~F.col("is_registered")).alias(
                "n_new_keys"
            ),
        )
    )
    daily_sketches = visitor_sketches.join(agent_sketches, "day")
    later_runs = F.sequence(F.date_add("day", 1), F.date_add("day", days))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in daily_sketches.columns[1:]
    )
    reach = (
        daily_sketches.withColumn("run_date", F.explode(later_runs))
        .groupBy("run_date")
        .agg(*estimates)
    )
    run_dates = [
        first_run + timedelta(n) for n in range((last_run - first_run).days + 1)
    ]
    return fill_missing_groups(reach, "run_date", run_dates).fillna(0)


def estimate_frequent_agents(
    hits: DataFrame, registered_keys: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find keys with roughly ``min_share`` of all hits or more, using a frequent-items sketch.

    Counts are never underestimated, so there are no false negatives. Sketches are merged in two
    stages so that no task receives one from every input partition.
    """
    max_tracked = max(_MAX_TRACKED_KEYS, math.ceil(10 / min_share))
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    keys = normalize_agents(hits).select("ua_key", merge_group.alias("group"))
    partial_sketches = keys.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(ua_key, {max_tracked})").alias("sketch"),
        F.count("*").alias("n_hits"),
    )
    # Group by a constant so empty partitions don't emit an empty sketch, which causes a failure.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n_hits").alias("n_hits"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    estimates = merged.select(F.inline(top_k).alias("agent", "est_hits"), "n_hits")
    frequent_agents = estimates.where(
        F.col("est_hits") >= F.floor(F.col("n_hits") * min_share)
    )
    return mark_registered(frequent_agents, registered_keys, "agent").select(
        "ua_key", "est_hits", "is_registered"
    )


def estimate_class_quantiles(
    labelled: DataFrame, features: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` per label, ``feature`` and ``pct``, within :data:`RANK_ERROR` in rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("value", probabilities, round(1 / RANK_ERROR))
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), estimates).alias(
        "by_percent"
    )
    quantiles = (
        melt(labelled, features, LABEL).groupBy(LABEL, "feature").agg(percentile_map)
    )
    return quantiles.select(
        LABEL, "feature", F.explode("by_percent").alias("pct", "estimate")
    )


def flag_approximate_anomalies(
    sessions: DataFrame,
    features: Sequence[str] = FEATURES,
    contamination: float = anomaly.CONTAMINATION,
) -> DataFrame:
    """Approximate exact scoring and :func:`anomaly.flag_anomalies` without a join or shuffle.

    Each feature is summarized by a few hundred approximate quantiles concentrated in both
    tails, which dominate the score. Features are returned as doubles.
    """
    matrix = build_feature_matrix(sessions, features)
    n_rows, *skewness = matrix.agg(F.count("*"), *map(F.skewness, features)).first()
    n_rows = max(n_rows, 1)
    ranks = _tail_ranks(n_rows)
    quantiles = _approx_values_at_ranks(matrix, features, ranks, n_rows)
    bucket_specs = [
        _build_tail_buckets(np.array(values or [0.0]), ranks, n_rows)
        for values in quantiles
    ]

    tail_cols = [anomaly.tail_column(name) for name in features]
    bucketed = Bucketizer(
        splitsArray=[splits for splits, _ in bucket_specs],
        inputCols=list(features),
        outputCols=tail_cols,
    ).transform(matrix)
    term_type = "array<struct<left: double, right: double>>"
    with_tails = bucketed.withColumns(
        {
            name: F.from_json(F.lit(json.dumps(terms)), term_type)[
                F.col(name).cast("int")
            ]
            for name, (_, terms) in zip(tail_cols, bucket_specs)
        }
    )
    left_skewed = {
        name for name, skew in zip(features, skewness) if anomaly.is_left_skewed(skew)
    }
    scored = anomaly.sum_tail_scores(with_tails, features, left_skewed).drop(*tail_cols)
    threshold_rank = math.floor((1 - contamination) * (n_rows - 1)) + 1
    [threshold] = _approx_values_at_ranks(
        scored, [anomaly.SCORE], np.array([threshold_rank]), n_rows
    )
    return anomaly.flag_above_threshold(scored, threshold[0] if threshold else None)


def _tail_ranks(n_rows: int) -> np.ndarray:
    """Return ranks from 1 to ``n_rows``, geometrically spaced from the median into both tails."""
    n_steps = math.ceil(math.log(2 * RANK_ERROR, _TAIL_STEP))
    lower_half = np.append(np.ceil(n_rows / 2 * _TAIL_STEP ** np.arange(n_steps)), 1)
    return np.union1d(lower_half, n_rows + 1 - lower_half)


def _approx_values_at_ranks(
    df: DataFrame, columns: Sequence[str], ranks: np.ndarray, n_rows: int
) -> list[list[float]]:
    """Return each column's approximate values at ``ranks``, or empty lists if ``df`` is empty."""
    return df.approxQuantile(
        list(columns), ((ranks - 0.5) / n_rows).tolist(), RANK_ERROR
    )


def _build_tail_buckets(
    quantiles: np.ndarray, ranks: np.ndarray, n_rows: int
) -> tuple[list, list]:
    """Build bucket splits and each bucket's tail score terms from the quantiles at ``ranks``.

    Each quantile value gets its own bucket, because a value shared by many rows has much larger
    tail probabilities than the values immediately next to it.
    """
    lower_bounds = np.append(
        -np.inf, np.union1d(quantiles, np.nextafter(quantiles, np.inf))
    )
    # After the k-th quantile, the cumulative row count lies between the k-th rank and the next.
    cumulative_counts = np.concatenate(
        [[0], (ranks[:-1] + ranks[1:] - 1) / 2, [n_rows]]
    )
    at_or_below = cumulative_counts[
        np.searchsorted(quantiles, lower_bounds, side="right")
    ]
    at_or_above = (
        n_rows
        - cumulative_counts[np.searchsorted(quantiles, lower_bounds, side="left")]
    )
    left, right = (
        np.log(n_rows / np.maximum(counts, 1)) for counts in (at_or_below, at_or_above)
    )
    terms = [
        {"left": lower, "right": upper}
        for lower, upper in zip(left.tolist(), right.tolist())
    ]
    return [*lower_bounds.tolist(), math.inf], terms
