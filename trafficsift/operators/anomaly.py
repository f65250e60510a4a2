"""Unsupervised outlier scores from the empirical tail probabilities of each feature.

The method is ECOD: Li et al., "Unsupervised Outlier Detection Using Empirical Cumulative
Distribution Functions" (IEEE TKDE, 2022). It depends only on ranks and on the sign of each
feature's skewness, so features need no scaling. The functions here scan their input more than
once; pass a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsift.functions.flags import percent
from trafficsift.functions.names import quoted
from trafficsift.operators.aggregates import aggregate_to_rows
from trafficsift.operators.distributions import exact_quantiles, value_counts
from trafficsift.operators.features import (
    FEATURES,
    LABEL,
    build_feature_matrix,
    feature_value,
)
from trafficsift.operators.joins import lookup
from trafficsift.operators.ordering import LARGE_GROUP_ORDERING, top_k_rows
from trafficsift.sources.scratch import materialize

SCORE = "ecod_score"
PER_FEATURE_SCORE = "per_feature_score"
IS_ANOMALY = "ecod_is_anomaly"
SCORE_COLUMNS = ("left_sum", "right_sum", "auto_sum", SCORE, PER_FEATURE_SCORE)
SCORE_DECIMALS = 6
CONTAMINATION = 0.02

# Skewness closer to 0 than this is rounding noise in a symmetric distribution.
SKEWNESS_NOISE = 1e-10

# Broadcast a feature's tail lookup table if it has at most this many distinct values (~10 MB).
MAX_BROADCAST_VALUES = 200_000


def compute_ecod_scores(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    baseline: DataFrame | None = None,
    keep_tails: bool = False,
) -> DataFrame:
    """Add :data:`SCORE_COLUMNS`; a higher ``ecod_score`` means a more anomalous row.

    Rows are scored against each other, or against a ``baseline`` from
    :func:`compute_feature_counts`. In that case each row is ranked as if it alone were added to
    the baseline, which keeps the score finite for unseen values. ``keep_tails`` retains each
    feature's tail scores for :func:`explain_scores`.
    """
    counts = compute_feature_counts(df, features)
    if baseline is None:
        tails = _tails(counts, added_rows=0)
    else:
        combined_df = baseline.unionByName(counts.withColumn("n", F.lit(0)))
        tails = _tails(
            combined_df.groupBy("feature", "value").agg(F.sum("n").alias("n")),
            added_rows=1,
        )

    stats = _distribution_stats(tails).collect()
    broadcast_features = {
        row.feature for row in stats if row.n_values <= MAX_BROADCAST_VALUES
    }
    joined_df = df
    for name in features:
        lookup_df = tails.where(F.col("feature") == name).select("value", "terms")
        lookup_df = lookup_df.toDF("_value", tail_column(name))
        lookup_df = F.broadcast(lookup_df) if name in broadcast_features else lookup_df
        joined_df = lookup(
            joined_df.withColumn("_value", feature_value(name)), lookup_df, "_value"
        )

    left_skewed = {row.feature for row in stats if is_left_skewed(row.skewness)}
    scored_df = sum_tail_scores(joined_df.drop("_value"), features, left_skewed)
    return scored_df if keep_tails else scored_df.drop(*map(tail_column, features))


def compute_feature_counts(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the value counts used for scoring, as ``feature, value, n``."""
    return value_counts(build_feature_matrix(df, features), features)


def tail_column(feature: str) -> str:
    """Return the name of the column holding a feature's ``left`` and ``right`` tail scores."""
    return f"{feature}_tails"


def is_left_skewed(skewness: float | None) -> bool:
    """Return whether a feature's outliers are in its left tail. A constant has no skewness."""
    return skewness is not None and skewness < -SKEWNESS_NOISE


def sum_tail_scores(
    df: DataFrame, features: Sequence[str], left_skewed: Collection[str]
) -> DataFrame:
    """Add :data:`SCORE_COLUMNS` to rows that have a :func:`tail_column` for each feature."""
    left = [f"{quoted(tail_column(name))}.left" for name in features]
    right = [f"{quoted(tail_column(name))}.right" for name in features]
    auto = [
        low if name in left_skewed else high
        for name, low, high in zip(features, left, right)
    ]
    max_terms = [f"greatest({low}, {high})" for low, high in zip(left, right)]

    def sum_terms(terms: list[str]) -> Column:
        return F.expr(" + ".join(terms))

    sums = {
        "left_sum": sum_terms(left),
        "right_sum": sum_terms(right),
        "auto_sum": sum_terms(auto),
    }
    score = F.round(F.greatest(*sums.values()), SCORE_DECIMALS)
    return df.withColumns(
        sums | {SCORE: score, PER_FEATURE_SCORE: sum_terms(max_terms)}
    )


def compute_score_thresholds(
    scored_df: DataFrame, contaminations: Sequence[float], score: str = SCORE
) -> list[float | None]:
    """Return the rounded-score threshold for each contamination rate; ``None`` for empty input."""
    if not all(0 < rate < 1 for rate in contaminations):
        raise ValueError(
            f"Contamination must lie between 0 and 1, but is {contaminations}"
        )
    rounded_df = scored_df.select(F.round(score, SCORE_DECIMALS).alias(score))
    row = exact_quantiles(
        rounded_df, [score], [1 - rate for rate in contaminations]
    ).first()
    return row.quantiles if row else [None] * len(contaminations)


def flag_above_threshold(
    scored_df: DataFrame, threshold: float | None, score: str = SCORE
) -> DataFrame:
    """Add ``threshold`` and :data:`IS_ANOMALY`, which is 1 for rounded scores strictly above it."""
    threshold_col = F.lit(threshold).cast("double")
    is_anomaly = F.when(F.round(score, SCORE_DECIMALS) > threshold_col, 1).otherwise(0)
    return scored_df.withColumns({"threshold": threshold_col, IS_ANOMALY: is_anomaly})


def flag_anomalies(
    scored_df: DataFrame, contamination: float = CONTAMINATION, score: str = SCORE
) -> DataFrame:
    """Flag roughly the top ``contamination`` fraction of rows. Tied scores get the same flag.

    ``score`` is either :data:`SCORE` or :data:`PER_FEATURE_SCORE`, which uses the more extreme
    tail of each feature.
    """
    [threshold] = compute_score_thresholds(scored_df, [contamination], score)
    return flag_above_threshold(scored_df, threshold, score)


def explain_scores(
    scored_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the value, score contribution and tail direction for each session and feature."""

    def explain_feature(name: str) -> Column:
        tails = F.col(tail_column(name))
        return F.struct(
            F.lit(name).alias("feature"),
            feature_value(name).alias("feature_value"),
            F.greatest(tails["left"], tails["right"]).alias("contribution"),
            F.when(tails["left"] > tails["right"], "low")
            .otherwise("high")
            .alias("direction"),
        )

    return scored_df.select(
        "session_id", F.inline(F.array(*map(explain_feature, features)))
    )


def top_anomalies(scored_df: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most anomalous sessions with their ``row_rank``."""
    return top_k_rows(scored_df, k, F.desc(SCORE), "session_id")


def anomaly_overlap(
    scored_df: DataFrame, k: int = 100, n_to_inspect: int = 15
) -> DataFrame:
    """Return the top ``k`` sessions, counting known bots and marking the top others for review."""
    is_unlabeled = F.col(LABEL) == 0
    global_window = Window.partitionBy()
    running_unlabeled_count = F.count_if(is_unlabeled).over(
        global_window.orderBy("row_rank")
    )
    return top_anomalies(scored_df, k).withColumns(
        {
            "to_inspect": is_unlabeled & (running_unlabeled_count <= n_to_inspect),
            "n_known": F.count_if(~is_unlabeled).over(global_window),
            "n_unlabeled": F.count_if(is_unlabeled).over(global_window),
        }
    )


def suspect_agents(flagged_df: DataFrame) -> DataFrame:
    """Compute the anomaly rate of each unregistered ``ua_key`` that has an anomalous session.

    Only a few of a browser's sessions are anomalous, whereas most of an undetected bot's are.
    """
    unregistered_df = flagged_df.where((F.col(LABEL) == 0) & (F.col("ua_key") != ""))
    agents = unregistered_df.groupBy("ua_key").agg(
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.count("*").alias("n_sessions"),
        F.sum(IS_ANOMALY).alias("n_anomalous"),
        F.max(SCORE).alias("max_score"),
    )
    anomaly_rate = percent("n_anomalous", "n_sessions")
    return agents.where(F.col("n_anomalous") > 0).withColumn(
        "anomalous_percent", anomaly_rate
    )


def contamination_sweep(scored_df: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Count flagged sessions at each contamination rate. Requires label and ``verdict`` columns."""

    def build_metrics(permille: int, threshold: float | None) -> Column:
        threshold_col = F.lit(threshold).cast("double")
        is_flagged = F.col(SCORE) > threshold_col
        is_candidate = is_flagged & (F.col(LABEL) == 0)
        return F.struct(
            F.lit(permille).alias("contamination_permille"),
            threshold_col.alias("threshold"),
            F.count_if(is_flagged).alias("n_flagged"),
            F.count_if(is_flagged & (F.col(LABEL) == 1)).alias("n_known_flagged"),
            F.count_if(is_candidate).alias("n_candidates"),
            F.count_if(is_candidate & (F.col("verdict") == "bot")).alias("n_confirmed"),
            F.count_if(is_candidate & (F.col("verdict") == "human")).alias("n_refuted"),
        )

    thresholds = compute_score_thresholds(
        scored_df, [permille / 1000 for permille in permilles]
    )
    return aggregate_to_rows(scored_df, list(map(build_metrics, permilles, thresholds)))


def _tails(counts: DataFrame, added_rows: int) -> DataFrame:
    """Compute ``-log P(X <= value)`` and ``-log P(X >= value)`` for each feature and value."""
    weighted_df = counts.withColumn("mass", F.col("value") * F.col("n"))
    cumulative_df = LARGE_GROUP_ORDERING.running_totals(
        weighted_df, ["feature"], ["value"], "n", "mass"
    )
    n_at_or_above = F.col("n_total") - F.col("n_so_far") + F.col("n")

    def score_tail(count: Column) -> Column:
        return 0.0 - F.log((count + added_rows) / (F.col("n_total") + added_rows))

    terms = F.struct(
        score_tail(F.col("n_so_far")).alias("left"),
        score_tail(n_at_or_above).alias("right"),
    )
    deviation = F.col("value") - F.try_divide("mass_total", "n_total")
    return materialize(
        cumulative_df.select(
            *counts.columns, terms.alias("terms"), deviation.alias("deviation")
        )
    )


def _distribution_stats(tails: DataFrame) -> DataFrame:
    """Compute each feature's cardinality and skewness."""

    def central_moment(order: int) -> Column:
        return F.try_divide(F.sum(F.col("n") * F.pow("deviation", order)), F.sum("n"))

    has_variance = F.count_if(F.col("n") > 0) > 1
    skewness = F.when(
        has_variance, F.try_divide(central_moment(3), F.pow(central_moment(2), 1.5))
    )
    return tails.groupBy("feature").agg(
        F.count("*").alias("n_values"), skewness.alias("skewness")
    )
