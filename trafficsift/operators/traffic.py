"""Measure the impact of bot traffic on site metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficsift.functions.flags import percent
from trafficsift.functions.times import period_start, utc_date
from trafficsift.functions.urls import page_path
from trafficsift.operators.agents import (
    distinct_agents,
    exclude_registered,
    mark_registered,
)
from trafficsift.operators.aggregates import count_hits_per_agent, sum_hits_where
from trafficsift.operators.builtin_rules import AI_CATEGORIES
from trafficsift.operators.classify import Ensemble, classify, classify_repeated
from trafficsift.operators.features import with_review_verdicts
from trafficsift.operators.joins import lookup
from trafficsift.operators.sessions import (
    SESSION_GAP_SECONDS,
    filter_sessionizable_hits,
)
from trafficsift.operators.spans import merge_spans, number_spans, build_slot_spans
from trafficsift.sources.scratch import materialize

_SECONDS_PER_HOUR = 3600


def daily_bot_rate(
    hits: DataFrame, registered_keys: DataFrame, ensemble: Ensemble
) -> DataFrame:
    """Compute the bot rate per site and day from hits by registered or detected user agents."""
    timestamped_hits = hits.where(F.col("ts").isNotNull())
    counts = materialize(
        count_hits_per_agent(
            timestamped_hits, "dataset", utc_date("ts").alias("hit_day")
        )
    )
    return (
        mark_registered(classify_repeated(counts, ensemble), registered_keys)
        .groupBy("dataset", "hit_day")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            sum_hits_where("is_registered").alias("n_registered"),
            sum_hits_where("is_bot").alias("n_detected"),
            sum_hits_where(F.col("is_registered") | F.col("is_bot")).alias(
                "n_bot_hits"
            ),
        )
        .withColumn("bot_percent", percent("n_bot_hits", "n_hits"))
    )


def hourly_bot_hits(hits: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Count total, bot and AI agent hits per hour. The counts are additive across loads."""
    hour = period_start("ts", _SECONDS_PER_HOUR).alias("hour_start")
    counts = materialize(
        count_hits_per_agent(hits.where(F.col("ts").isNotNull()), hour)
    )
    return (
        classify_repeated(counts, ensemble)
        .groupBy("hour_start")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            sum_hits_where("is_bot").alias("n_bot_hits"),
            sum_hits_where(F.col("category").isin(*AI_CATEGORIES)).alias("n_ai_hits"),
        )
    )


def summarize_excluded_traffic(
    hits: DataFrame, registered_keys: DataFrame, new_keys: DataFrame
) -> DataFrame:
    """Count previously registered, newly registered and clean hits per site and received date."""
    counts = count_hits_per_agent(
        hits, "dataset", utc_date("received_at").alias("received_day")
    )
    marked = mark_registered(
        mark_registered(counts, registered_keys), new_keys, name="is_new"
    )
    return marked.groupBy("dataset", "received_day").agg(
        F.sum("n_hits").alias("n_hits"),
        sum_hits_where("is_registered").alias("n_known_hits"),
        sum_hits_where("is_new").alias("n_new_hits"),
        sum_hits_where(~F.col("is_registered") & ~F.col("is_new")).alias(
            "n_clean_hits"
        ),
    )


def top_crawler_pages(
    hits: DataFrame,
    ensemble: Ensemble,
    categories: Sequence[str] = AI_CATEGORIES,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` pages by hit count for each bot category."""
    verdicts = classify(distinct_agents(hits), ensemble).select(
        "user_agent", "category"
    )
    crawlers = materialize(verdicts.where(F.col("category").isin(*categories)))
    page_hits = hits.select("user_agent", page_path().alias("page")).where(
        F.col("page") != ""
    )
    page_counts = (
        lookup(page_hits, crawlers, "user_agent", how="inner")
        .groupBy("category", "page")
        .agg(
            F.count("*").alias("n_hits"),
            F.count_distinct("user_agent").alias("n_agents"),
        )
    )
    # Spark applies the rank limit in every task before it shuffles by category.
    rank_window = Window.partitionBy("category").orderBy(F.desc("n_hits"), "page")
    ranked = page_counts.withColumn("row_rank", F.row_number().over(rank_window))
    return ranked.where(F.col("row_rank") <= k)


def reporting_impact(
    hits: DataFrame,
    registered_keys: DataFrame,
    reviews: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Compute daily metrics for the ``all``, ``unregistered`` and ``reviewed`` traffic scopes.

    ``unregistered`` excludes hits from registered user agents, which can split a session, so it is
    sessionized separately. ``reviewed`` also excludes visitors manually labelled as bots, which
    removes whole visitors and leaves all other sessions unchanged.
    """
    reviewed = with_review_verdicts(
        _aggregate_visitor_days(exclude_registered(hits, registered_keys), gap_seconds),
        reviews,
    )
    scopes = F.when(F.col("verdict") == "bot", F.lit(["unregistered"])).otherwise(
        F.lit(["unregistered", "reviewed"])
    )
    visitor_days = (
        _aggregate_visitor_days(hits, gap_seconds)
        .withColumn("scope_name", F.lit("all"))
        .unionByName(
            reviewed.withColumn("scope_name", F.explode(scopes)).drop("verdict")
        )
    )
    return visitor_days.groupBy("scope_name", "session_day").agg(
        F.sum("n_sessions").alias("n_sessions"),
        F.count("*").alias("n_visitors"),
        F.sum("n_hits").alias("n_hits"),
        F.sum("n_cart_adds").alias("n_cart_adds"),
        (F.sum("n_bounces") / F.sum("n_sessions")).alias("bounce_rate"),
    )


def _aggregate_visitor_days(hits: DataFrame, gap_seconds: int) -> DataFrame:
    sessions = merge_spans(
        number_spans(
            build_slot_spans(filter_sessionizable_hits(hits), gap_seconds), gap_seconds
        )
    )
    return sessions.groupBy(
        "visitor_id", utc_date("session_start").alias("session_day")
    ).agg(
        F.count("*").alias("n_sessions"),
        F.count_if(F.col("n_hits") == 1).alias("n_bounces"),
        F.sum("n_hits").alias("n_hits"),
        F.sum("n_cart_adds").alias("n_cart_adds"),
    )
