"""Diagnostic reports for validating user agent classification results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsift.functions.agents import agent_family
from trafficsift.functions.flags import percent
from trafficsift.operators.aggregates import aggregate_to_rows, sum_hits_where
from trafficsift.operators.classify import VERDICT_COLUMNS, is_allowlisted
from trafficsift.operators.ordering import LARGE_GROUP_ORDERING, top_k_rows

# A delta larger than this is more likely caused by a bad rule than by a spike in new bots.
EXPECTED_DELTA_ROWS = 50_000


def summarize_discovery(
    classified: DataFrame,
    n_detectors: int,
    max_expected_rows: int = EXPECTED_DELTA_ROWS,
) -> DataFrame:
    """Return one row of counts with the delta's status: ``empty``, ``ok`` or ``above_limit``."""
    counts = classified.agg(
        F.count("*").alias("n_new_agents"),
        F.count_if("is_bot").alias("n_bots"),
        F.count_if(is_allowlisted()).alias("n_allowlisted"),
        F.count_if(_is_disputed(n_detectors)).alias("n_disputed"),
    )
    n_bots = F.col("n_bots")
    status = F.when(n_bots == 0, "empty").when(
        n_bots > max_expected_rows, "above_limit"
    )
    return counts.withColumns(
        {
            "bot_percent": percent("n_bots", "n_new_agents"),
            "status": status.otherwise("ok"),
        }
    )


def count_bots_by_category(classified: DataFrame, k: int | None = None) -> DataFrame:
    """Count bots per category and rank by descending count, optionally keeping the top ``k``.

    Ranking all categories uses an unpartitioned window. A rule pack has at most one category per
    rule; pass ``k`` for a categorizer with unbounded cardinality.
    """
    categorized_bots = classified.where(F.col("is_bot") & (F.col("category") != ""))
    counts = categorized_bots.groupBy("category").agg(
        F.count("*").alias("n_user_agents")
    )
    sort_keys = (F.desc("n_user_agents"), "category")
    if k is not None:
        return top_k_rows(counts, k, *sort_keys)
    return counts.withColumn(
        "row_rank", F.row_number().over(Window.orderBy(*sort_keys))
    )


def voter_combinations(classified: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` detector combinations by number of bots detected."""
    bots = classified.where("is_bot")
    counts = bots.groupBy("detected_by").agg(F.count("*").alias("n_user_agents"))
    return top_k_rows(counts, k, F.desc("n_user_agents"), "detected_by")


def disputed_agents(classified: DataFrame, n_detectors: int, k: int = 30) -> DataFrame:
    """Return the ``k`` user agents with the fewest votes among those where detectors disagree."""
    disputed = classified.where(_is_disputed(n_detectors))
    return top_k_rows(disputed, k, "votes", "user_agent").select(
        "user_agent",
        "row_rank",
        *VERDICT_COLUMNS,
        _row_count(disputed).alias("n_disputed"),
    )


def build_run_report(classified: DataFrame, n_detectors: int) -> DataFrame:
    """Union the ``voters``, ``categories``, ``disputed`` and full ``delta`` reports for a run.

    Each ``section`` has its own ``row_rank``. Columns that do not apply to a section are null.
    """
    bots = classified.where("is_bot").select("is_bot", "user_agent", "category")
    sections = {
        "voters": voter_combinations(classified),
        "categories": count_bots_by_category(classified),
        "disputed": disputed_agents(classified, n_detectors),
        "delta": LARGE_GROUP_ORDERING.ranks(bots, ["is_bot"], ["user_agent"]),
    }
    section_dfs = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
    )
    detail_columns = ("user_agent", "votes", "detected_by", "category", "n_user_agents")
    return report.select("section", F.col("row_rank").cast("int"), *detail_columns)


def sample_unflagged(classified: DataFrame, k: int = 30, seed: int = 0) -> DataFrame:
    """Sample ``k`` non-bot user agents by hash, so the result is independent of partitioning."""
    unflagged = classified.where(~F.col("is_bot"))
    sampled = unflagged.orderBy(
        F.xxhash64(F.lit(seed), "user_agent"), "user_agent"
    ).limit(k)
    return sampled.select(
        "user_agent", "votes", "detected_by", _row_count(unflagged).alias("n_unflagged")
    )


def group_unflagged_agents(classified: DataFrame) -> DataFrame:
    """Group undetected user agents by family, ignoring version numbers."""
    undetected = classified.where(F.col("detected_by") == "")
    return undetected.groupBy(agent_family().alias("family")).agg(
        F.count("*").alias("n_user_agents"), F.min("user_agent").alias("example_agent")
    )


def vote_threshold_sweep(classified: DataFrame, n_detectors: int) -> DataFrame:
    """Count bots and bot hits at each vote threshold. Requires ``n_hits`` and ``is_registered``."""

    def build_threshold_metrics(min_votes: int) -> Column:
        is_bot = ~is_allowlisted() & (F.col("votes") >= min_votes)
        return F.struct(
            F.lit(min_votes).alias("min_votes"),
            F.count("*").alias("n_agents"),
            F.count_if(is_bot).alias("n_bot_agents"),
            F.count_if(is_bot & F.col("is_registered")).alias("n_registered_bots"),
            sum_hits_where(is_bot).alias("n_bot_hits"),
        )

    return aggregate_to_rows(
        classified, [build_threshold_metrics(votes) for votes in range(n_detectors + 1)]
    )


def detector_ablation(classified: DataFrame, detectors: Sequence[str]) -> DataFrame:
    """Count the user agents and hits each detector matches, both in total and exclusively."""

    def build_detector_metrics(name: str) -> Column:
        is_match = F.find_in_set(F.lit(name), "detected_by") > 0
        is_sole_match = F.col("detected_by") == name
        return F.struct(
            F.lit(name).alias("detector"),
            F.count_if(is_match).alias("n_agents"),
            sum_hits_where(is_match).alias("n_hits"),
            F.count_if(is_sole_match).alias("n_sole_agents"),
            sum_hits_where(is_sole_match).alias("n_sole_hits"),
        )

    return aggregate_to_rows(
        classified, [build_detector_metrics(name) for name in detectors]
    )


def _is_disputed(n_detectors: int) -> Column:
    return F.col("votes").between(1, n_detectors - 1)


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
