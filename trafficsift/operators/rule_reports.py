"""Evaluate rule packs against real traffic. ``traffic`` has ``user_agent`` and ``n_hits``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.operators.builtin_rules import ALLOWLIST, KEYWORDS
from trafficsift.operators.classify import Ensemble, classify, matches_pack
from trafficsift.operators.rules import (
    RulePack,
    evaluate_once,
    load_packs,
    with_matches,
)
from trafficsift.sources.scratch import materialize

_RULE_COLUMNS = ("detector", "priority", "regex_pattern")
_COVER_SCHEMA = (
    "round_no int, detector string, priority int, regex_pattern string, "
    "n_agents bigint, n_hits bigint"
)


def rule_usage(traffic: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's matching agents and hits, and agents no other rule in its pack matches."""
    matched = with_matches(
        traffic, F.col("user_agent"), list(load_packs(rules).values())
    )
    exploded = matched.select(
        "n_hits", F.col("matches.detector").alias("packs"), F.inline("matches")
    )
    is_only_match = (
        F.size(F.filter("packs", lambda pack: pack == F.col("detector"))) == 1
    )
    usage = exploded.groupBy(*_RULE_COLUMNS).agg(
        F.count("*").alias("n_agents"),
        F.sum("n_hits").alias("n_hits"),
        F.count_if(is_only_match).alias("n_sole_agents"),
    )
    return (
        rules.select(*_RULE_COLUMNS).join(usage, list(_RULE_COLUMNS), "left").fillna(0)
    )


def count_traffic_by_rule(traffic: DataFrame, rules: DataFrame) -> DataFrame:
    """Count agents and hits per rule of a single pack, attributed to the first matching rule.

    Allowlisted agents are excluded.
    """
    packs = [ALLOWLIST, *load_packs(rules).values()]
    matched = with_matches(traffic, F.col("user_agent"), packs)
    non_allowlisted = matched.where(
        ~F.array_contains("matches.detector", ALLOWLIST.name)
    )
    usage = non_allowlisted.groupBy(
        F.get("matches", 0)["priority"].alias("priority")
    ).agg(F.count("*").alias("n_agents"), F.sum("n_hits").alias("n_hits"))
    return rules.join(usage, "priority", "left").fillna(0).fillna("", "category")


def select_covering_rules(
    traffic: DataFrame, rules: DataFrame, n_rules: int = 10
) -> DataFrame:
    """Greedily select the rules that cover the most traffic missed by the keyword rules.

    Agents that match the same rules are pre-aggregated into one weighted row, so the rules are
    evaluated only once and each iteration is a small aggregation.
    """
    packs = [ALLOWLIST, KEYWORDS, *load_packs(rules).values()]
    matched = with_matches(traffic, F.col("user_agent"), packs)
    matches_builtin = F.arrays_overlap(
        "matches.detector", F.lit([ALLOWLIST.name, KEYWORDS.name])
    )
    uncovered = materialize(
        matched.where((F.size("matches") > 0) & ~matches_builtin)
        .groupBy("matches")
        .agg(F.count("*").alias("n_agents"), F.sum("n_hits").alias("n_hits"))
    )
    selected_rules = []
    while len(selected_rules) < n_rules:
        best_rule = (
            uncovered.select(F.inline("matches"), "n_agents", "n_hits")
            .groupBy(*_RULE_COLUMNS)
            .agg(F.sum("n_agents").alias("n_agents"), F.sum("n_hits").alias("n_hits"))
            .orderBy(F.desc("n_hits"), "detector", "priority")
            .first()
        )
        if best_rule is None:
            break
        selected_rules.append((len(selected_rules) + 1, *best_rule))
        uncovered = uncovered.where(
            ~_matched_by(best_rule.detector, best_rule.priority)
        )
    return traffic.sparkSession.createDataFrame(selected_rules, _COVER_SCHEMA)


def compute_upgrade_impact(
    traffic: DataFrame, ensemble: Ensemble, new_pack: RulePack
) -> DataFrame:
    """Return the agents whose votes change if ``new_pack`` replaces the pack of the same name.

    The new pack is evaluated alongside the current packs, so each agent is scanned once.
    """
    candidate = replace(new_pack, name=f"next {new_pack.name}")
    classified = classify(traffic, ensemble.with_detector(candidate))

    def count_votes_without(pack: RulePack) -> Column:
        return F.col("votes") - (
            F.find_in_set(F.lit(pack.name), "detected_by") > 0
        ).cast("int")

    old_votes = count_votes_without(candidate)
    new_votes = count_votes_without(new_pack)
    was_bot = old_votes >= ensemble.min_votes
    is_bot = new_votes >= ensemble.min_votes
    effect = (
        F.when(was_bot == is_bot, "votes_only").when(is_bot, "gained").otherwise("lost")
    )
    return classified.where(old_votes != new_votes).select(
        "user_agent",
        old_votes.alias("old_votes"),
        new_votes.alias("new_votes"),
        effect.alias("effect"),
        "n_hits",
    )


def allowlist_overrides(traffic: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return allowlisted agents with the votes they would receive without the allowlist."""
    allowlisted = traffic.withColumn(
        "rescued", evaluate_once(matches_pack(F.col("user_agent"), ensemble.allowlist))
    ).where("rescued")
    return classify(allowlisted, ensemble.without_allowlist()).select(
        "user_agent",
        F.col("votes").alias("overruled_votes"),
        F.col("detected_by").alias("overruled_by"),
        "n_hits",
    )


def _matched_by(detector: str, priority: int) -> Column:
    return F.exists(
        "matches",
        lambda rule: (rule["detector"] == detector) & (rule["priority"] == priority),
    )
