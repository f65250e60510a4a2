"""Classify user agents with an allowlist and a voting ensemble, and categorize the bots."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.operators.builtin_rules import ALLOWLIST, KEYWORDS, STARTER_CATALOG
from trafficsift.operators.joins import bulk_lookup
from trafficsift.operators.rules import (
    RulePack,
    evaluate_once,
    load_packs,
    rule_matches,
    with_matches,
)
from trafficsift.sources.scratch import materialize

CATALOG = "catalog"
ALLOWLISTED = "allowlist"
STANDARD_PACKS = (CATALOG, "community", "crawlers")

DEFAULT_VERDICT = {"is_bot": False, "votes": 0, "detected_by": "", "category": ""}
VERDICT_COLUMNS = tuple(DEFAULT_VERDICT)
VERDICT_SCHEMA = "is_bot boolean, votes int, detected_by string, category string"


@dataclass(frozen=True)
class Detector:
    """A detector defined by a predicate on the agent column; a null result counts as no vote."""

    name: str
    fires: Callable[[Column], Column]


@dataclass(frozen=True)
class Ensemble:
    """An ordered set of detectors and the number of votes needed to classify an agent as a bot.

    ``categorizer`` labels the bots. It is the name of a voting pack, whose first matching rule
    gives the category, or a function from the agent column to a string column, or ``None``.
    """

    detectors: tuple[RulePack | Detector, ...] = (STARTER_CATALOG, KEYWORDS)
    min_votes: int = 1
    allowlist: RulePack = ALLOWLIST
    categorizer: str | Callable[[Column], Column] | None = CATALOG

    def __post_init__(self) -> None:
        valid_names = {name for name in self.names if name and "," not in name}
        if len(valid_names - {ALLOWLISTED, self.allowlist.name}) < len(self.names):
            raise ValueError(
                f"Detectors need names of their own, without commas: {self.names}"
            )
        if self.min_votes < 0:
            raise ValueError(f"min_votes must not be negative, but is {self.min_votes}")

    @classmethod
    def from_rules(cls, rules: DataFrame, min_votes: int = 1) -> Ensemble:
        """Build an ensemble from a rule table, with standard packs first and keywords last."""
        packs = {name: RulePack(name) for name in STANDARD_PACKS} | load_packs(rules)
        return cls((*packs.values(), KEYWORDS), min_votes)

    @property
    def names(self) -> list[str]:
        """The detectors' names, in voting order."""
        return [detector.name for detector in self.detectors]

    @property
    def packs(self) -> list[RulePack]:
        """The detectors that are rule packs."""
        return [
            detector for detector in self.detectors if isinstance(detector, RulePack)
        ]

    def with_detector(self, detector: RulePack | Detector) -> Ensemble:
        """Return a copy with this detector replacing one of the same name, or else appended."""
        by_name = {member.name: member for member in (*self.detectors, detector)}
        return replace(self, detectors=tuple(by_name.values()))

    def without_allowlist(self) -> Ensemble:
        """Return a copy with an empty allowlist."""
        return replace(self, allowlist=RulePack(ALLOWLISTED))


def matches_pack(agent: Column, pack: RulePack) -> Column:
    """Return whether any rule in the pack matches the agent."""
    return F.coalesce(F.size(rule_matches(agent, [pack])) > 0, F.lit(False))


def is_allowlisted() -> Column:
    """Return whether a classified row matched the allowlist."""
    return F.col("detected_by") == ALLOWLISTED


def classify(
    df: DataFrame, ensemble: Ensemble = Ensemble(), column: Column | str = "user_agent"
) -> DataFrame:
    """Add ``is_bot, votes, detected_by, category`` to a batch or streaming DataFrame.

    Each row is classified independently, without a shuffle; with many duplicate agents,
    :func:`classify_repeated` is cheaper. An allowlisted agent gets no votes. A null agent gets
    :data:`DEFAULT_VERDICT`. Agents below the threshold keep their votes but get no category.
    """
    agent = F.col(column) if isinstance(column, str) else column
    custom_detectors = [
        detector for detector in ensemble.detectors if isinstance(detector, Detector)
    ]
    matches_df = with_matches(
        df, agent, [ensemble.allowlist, *ensemble.packs], "_rules"
    )

    custom_votes = F.array(
        *(F.when(detector.fires(agent), detector.name) for detector in custom_detectors)
    )
    matched_names = F.concat("_rules.detector", custom_votes.cast("array<string>"))
    detector_names = F.lit(ensemble.names).cast("array<string>")
    allowlisted = F.array_contains("_rules.detector", ensemble.allowlist.name)
    # Null for allowlisted and null agents, which are excluded from voting.
    voters = F.when(~allowlisted, F.array_intersect(detector_names, matched_names))
    votes_df = matches_df.withColumn(
        "_voters", evaluate_once(voters) if custom_detectors else voters
    )

    votes = F.array_size("_voters")
    is_bot = votes >= ensemble.min_votes
    verdict = {
        "is_bot": is_bot,
        "votes": votes,
        "detected_by": F.when(allowlisted, ALLOWLISTED).otherwise(
            F.array_join("_voters", ",")
        ),
        "category": F.when(is_bot, _resolve_category(ensemble, F.when(is_bot, agent))),
    }
    output_cols = {
        name: F.coalesce(value, F.lit(DEFAULT_VERDICT[name]))
        for name, value in verdict.items()
    }
    return votes_df.withColumns(output_cols).drop("_rules", "_voters")


def classify_repeated(
    df: DataFrame, ensemble: Ensemble = Ensemble(), column: str = "user_agent"
) -> DataFrame:
    """Like :func:`classify`, but classify each distinct agent only once, for tables such as hits.

    The input is scanned more than once, first for the agent column only. Browsers, the majority
    of agents, get the default verdict and are left out of the lookup table.
    """
    verdicts = classify(df.select(column).distinct(), ensemble, column)
    non_default_df = materialize(
        verdicts.where(F.col("is_bot") | (F.col("detected_by") != ""))
    )
    return bulk_lookup(df.drop(*VERDICT_COLUMNS), non_default_df, column).fillna(
        DEFAULT_VERDICT
    )


def _resolve_category(ensemble: Ensemble, bot_agent: Column) -> Column:
    if callable(ensemble.categorizer):
        return ensemble.categorizer(bot_agent)
    pack_matches = F.filter(
        "_rules", lambda rule: rule["detector"] == F.lit(ensemble.categorizer)
    )
    return F.get(pack_matches, 0)["category"]
