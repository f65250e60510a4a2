"""Evaluation metrics for bot scores. ROC and PR curves are exact: one point per distinct score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsift.operators import anomaly
from trafficsift.operators.aggregates import aggregate_to_rows, fill_missing_groups
from trafficsift.operators.distributions import melt
from trafficsift.operators.features import LABEL, with_review_verdicts
from trafficsift.operators.learning import CUTOFF, PROBABILITY, is_candidate
from trafficsift.operators.ordering import LARGE_GROUP_ORDERING


def compute_auc_metrics(
    df: DataFrame, group_by: str, score: str, label: str = LABEL
) -> DataFrame:
    """Return ``n_rows``, ``n_positive``, ``roc_auc``, ``pr_auc_high`` and ``pr_auc_low`` per group.

    The last two are the trapezoidal areas under the precision-recall curve when ranking by
    descending and ascending score, respectively. A metric is null if a required class is missing.
    """
    score_counts = df.groupBy(group_by, score).agg(
        F.count("*").alias("n"), F.sum(label).alias("positive")
    )
    cumulative = LARGE_GROUP_ORDERING.running_totals(
        score_counts, [group_by], [score], "n", "positive"
    )
    n, n_positive = F.col("n"), F.col("positive")
    n_below = F.col("n_so_far") - n
    n_positive_below = F.col("positive_so_far") - n_positive

    def pr_auc_expr(n_flagged: Column, true_positives: Column) -> Column:
        precision = true_positives / n_flagged
        previous_precision = F.coalesce(
            F.try_divide(true_positives - n_positive, n_flagged - n), precision
        )
        return F.try_divide(
            F.sum(n_positive * (precision + previous_precision) / 2), F.sum(n_positive)
        )

    n_negative_below = n_below - n_positive_below + (n - n_positive) / 2
    n_pairs = F.sum(n_positive).cast("double") * F.sum(n - n_positive)
    return cumulative.groupBy(group_by).agg(
        F.sum(n).alias("n_rows"),
        F.sum(n_positive).alias("n_positive"),
        F.try_divide(F.sum(n_positive * n_negative_below), n_pairs).alias("roc_auc"),
        pr_auc_expr(
            F.col("n_total") - n_below, F.col("positive_total") - n_positive_below
        ).alias("pr_auc_high"),
        pr_auc_expr(F.col("n_so_far"), F.col("positive_so_far")).alias("pr_auc_low"),
    )


def compute_pr_auc_per_score(
    labelled: DataFrame, score_columns: Sequence[str]
) -> DataFrame:
    """Compute the precision-recall AUC of each score column in each ranking ``direction``."""
    metrics = compute_auc_metrics(
        melt(labelled, score_columns, LABEL), "feature", "value"
    )
    pr_aucs = fill_missing_groups(metrics, "feature", score_columns).select(
        F.col("feature").alias("score_name"),
        F.col("pr_auc_high").alias("high"),
        F.col("pr_auc_low").alias("low"),
    )
    return pr_aucs.unpivot("score_name", ["high", "low"], "direction", "pr_auc")


def evaluate_holdout(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute the model's PR AUC and ROC AUC on the train and test splits."""
    split_df = scored.withColumn(
        "split_name", F.when(F.col("is_test"), "test").otherwise("train")
    )
    metrics = compute_auc_metrics(split_df, "split_name", PROBABILITY, label)
    return fill_missing_groups(metrics, "split_name", ["train", "test"]).select(
        "split_name",
        F.coalesce("n_rows", F.lit(0)).alias("n_sessions"),
        F.coalesce("n_positive", F.lit(0)).alias("n_known"),
        F.when(F.col("roc_auc").isNotNull(), F.col("pr_auc_high")).alias("pr_auc"),
        "roc_auc",
    )


def sweep_thresholds(scored: DataFrame, cutoff_percents: Sequence[int]) -> DataFrame:
    """Compute known-bot recall and the number of review candidates at each probability cutoff."""
    is_known_bot = F.col(LABEL) == 1

    def count_at_cutoff(cutoff_percent: int) -> Column:
        is_flagged = F.col(PROBABILITY) > cutoff_percent / 100
        return F.struct(
            F.lit(cutoff_percent).alias("cutoff_percent"),
            F.count("*").alias("n_sessions"),
            F.count_if(is_known_bot).alias("n_known"),
            F.count_if(is_flagged & is_known_bot).alias("n_known_flagged"),
            F.count_if(is_flagged & ~is_known_bot).alias("n_candidates"),
        )

    counts = aggregate_to_rows(scored, list(map(count_at_cutoff, cutoff_percents)))
    return counts.withColumn(
        "recall", F.col("n_known_flagged") / F.greatest("n_known", F.lit(1))
    )


def evaluate_against_reviews(
    scored: DataFrame,
    reviews: DataFrame,
    contamination: float = anomaly.CONTAMINATION,
    cutoff: float = CUTOFF,
) -> DataFrame:
    """Count visitors with unlabeled sessions, and those each score flags, per manual verdict.

    ``scored`` is a materialized table of all sessions. For bots, ``review_share`` is the recall.
    """
    feature_flagged = anomaly.flag_anomalies(
        scored, contamination, anomaly.PER_FEATURE_SCORE
    )
    feature_flagged = feature_flagged.withColumnRenamed(
        anomaly.IS_ANOMALY, "by_feature"
    )
    sessions = anomaly.flag_anomalies(feature_flagged, contamination).where(
        F.col(LABEL) == 0
    )
    is_outlier = F.col(anomaly.IS_ANOMALY) == 1
    flags = {
        "n_visitors": F.lit(True),
        "n_by_outlier": is_outlier,
        "n_by_per_feature": F.col("by_feature") == 1,
        "n_by_model": is_candidate(cutoff),
        "n_in_review": is_outlier | is_candidate(cutoff),
    }
    visitors = sessions.groupBy("visitor_id").agg(
        *(F.max(flags[name]).alias(name) for name in flags)
    )
    visitor_verdicts = with_review_verdicts(visitors, reviews).fillna(
        {"verdict": "none"}
    )
    counts = visitor_verdicts.groupBy("verdict").agg(
        *(F.count_if(name).alias(name) for name in flags)
    )
    counts = fill_missing_groups(counts, "verdict", ["bot", "human", "none"]).fillna(0)

    def count_in_review(*verdicts: str) -> Column:
        matching_count = F.when(F.col("verdict").isin(*verdicts), F.col("n_in_review"))
        return F.sum(matching_count).over(Window.partitionBy())

    return counts.withColumns(
        {
            "review_share": F.try_divide("n_in_review", "n_visitors"),
            "review_precision": F.try_divide(
                count_in_review("bot"), count_in_review("bot", "human")
            ),
        }
    )
