"""Load rule packs (named lists of regex patterns) and match user agents against them."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, reduce
from itertools import groupby
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trafficsift.functions.patterns import (
    build_literal_scanner,
    clues,
    find_literals,
    fold_case,
    index_by_literal,
    is_valid_pattern,
    to_literal_text,
    to_search_pattern,
)
from trafficsift.operators.joins import lookup
from trafficsift.sources.scratch import materialize

# Up to this many rules are compiled into the query plan. A larger table is joined instead.
MAX_COMPILED_RULES = 50_000

# The join key is a prefix of a rule's required literal, truncated to one of these lengths.
# Rules without a required literal use length 0.
_KEY_LENGTHS = (0, 3, 5, 8, 12, 16)

# Spark map lookups are linear scans, so literals are hashed into many small maps.
_BUCKETS = 256

_RULE_FIELDS = ("detector", "priority", "regex_pattern", "category", "plain", "search")
_RULE_TYPE = (
    "struct<detector: string, priority: int, regex_pattern: string, category: string, "
    "plain: string, search: string>"
)


class Rule(NamedTuple):
    """A regex pattern, matched case-insensitively anywhere in the raw user agent."""

    priority: int
    regex_pattern: str
    category: str | None = None


@dataclass(frozen=True)
class RulePack:
    """A detector that fires when any rule in ``rules`` or the materialized ``table`` matches."""

    name: str
    rules: Sequence[Rule] = ()
    table: DataFrame | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "rules", tuple(self.rules))

    @classmethod
    def of(cls, name: str, patterns: Iterable[str]) -> RulePack:
        """Build a pack of uncategorized rules, prioritized in the order given."""
        return cls(
            name,
            tuple(
                Rule(priority, pattern) for priority, pattern in enumerate(patterns, 1)
            ),
        )


def load_packs(rules: DataFrame) -> dict[str, RulePack]:
    """The packs in a table of ``detector, priority, regex_pattern, category``, by name."""
    is_usable = is_valid_pattern(F.col("regex_pattern")) & (
        F.col("regex_pattern") != ""
    )
    checked_rules = rules.select("detector", *Rule._fields, is_usable.alias("usable"))
    rows = checked_rules.head(MAX_COMPILED_RULES + 1)
    if len(rows) > MAX_COMPILED_RULES:
        _raise_on_invalid_patterns(checked_rules.where(~F.col("usable")).head(1))
        return _materialize_packs(rules)
    _raise_on_invalid_patterns([row for row in rows if not row.usable])
    rows.sort(key=lambda row: (row.detector, row.priority))
    return {
        name: RulePack(
            name, tuple(Rule(r.priority, r.regex_pattern, r.category) for r in group)
        )
        for name, group in groupby(rows, key=lambda row: row.detector)
    }


def with_matches(
    df: DataFrame, agent: Column, packs: Sequence[RulePack], name: str = "matches"
) -> DataFrame:
    """Add all rules that match the agent, as an array sorted by detector and priority."""
    compiled_matches = rule_matches(
        agent, [replace(pack, table=None) for pack in packs]
    )
    matched = df.withColumn(name, evaluate_once(compiled_matches))
    tables = [pack.table for pack in packs if pack.table is not None]
    if not tables:
        return matched
    table_matches = _match_by_join(
        df.select(agent.alias("_agent")), reduce(DataFrame.union, tables)
    )
    all_matches = F.sort_array(F.concat(name, F.coalesce("_found", F.array())))
    joined = lookup(matched.withColumn("_agent", agent), table_matches, "_agent")
    return joined.withColumn(name, all_matches).drop("_agent", "_found")


def rule_matches(agent: Column, packs: Sequence[RulePack]) -> Column:
    """Build the :func:`with_matches` array as a column expression, for packs without a table.

    The agent is scanned once for the required literals of all packs. Only rules whose literal was
    found, plus the few without one, are evaluated, so cost grows slowly with the number of rules.
    """
    if any(pack.table is not None for pack in packs):
        raise ValueError("Stored rules can only be matched by a join; use with_matches")
    scanner, index_json, unindexed_rules = _compile_packs(tuple(packs))
    buckets = F.from_json(F.lit(index_json), "array<map<string, string>>")

    def get_rules_for_literal(literal: Column) -> Column:
        bucket = buckets[(F.crc32(literal) % _BUCKETS).cast("int")]
        return F.from_json(bucket[literal], f"array<{_RULE_TYPE}>")

    candidates = F.transform(find_literals(agent, scanner), get_rules_for_literal)
    indexed_matches = F.filter(
        F.array_distinct(F.flatten(candidates)), lambda rule: _matches_rule(agent, rule)
    )
    unindexed_matches = [
        F.when(
            agent.rlike(to_search_pattern(pattern)),
            F.from_json(F.lit(rule_json), _RULE_TYPE),
        )
        for pattern, rule_json in unindexed_rules
    ]
    return F.sort_array(
        F.concat(indexed_matches, F.array_compact(F.array(*unindexed_matches)))
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it into downstream filters."""
    return F.explode_outer(F.array(expr))


def match_rule_packs(
    agents: DataFrame, packs: Sequence[RulePack], column: str = "user_agent"
) -> DataFrame:
    """Return one row per agent and matching pack, with its match count and first matching rule."""
    matched = with_matches(agents, F.col(column), packs)
    per_pack = matched.withColumn(
        "detector", F.explode(F.array_distinct("matches.detector"))
    )
    pack_matches = F.filter(
        "matches", lambda rule: rule["detector"] == F.col("detector")
    )
    return per_pack.select(
        *agents.columns,
        "detector",
        F.size(pack_matches).cast("bigint").alias("n_rules"),
        pack_matches[0]["priority"].alias("first_priority"),
        pack_matches[0]["regex_pattern"].alias("first_pattern"),
        pack_matches[0]["category"].alias("first_category"),
    )


def _raise_on_invalid_patterns(rows: list[Row]) -> None:
    if rows:
        raise ValueError(
            f"Some patterns are empty or invalid, such as {rows[0].regex_pattern!r}"
        )


def _prepare_pattern(pattern: str) -> dict[str, str]:
    """Convert a pattern to literal text if possible, or to a search regex otherwise.

    Most patterns are literals, and a substring match avoids compiling a regex for each agent.
    """
    literal = to_literal_text(pattern)
    return {"plain": literal} if literal else {"search": to_search_pattern(pattern)}


def _matches_rule(agent: Column, rule: Column) -> Column:
    regex_match = F.when(rule["plain"].isNull(), F.regexp_like(agent, rule["search"]))
    return regex_match.otherwise(fold_case(agent).contains(rule["plain"]))


def _materialize_packs(rules: DataFrame) -> dict[str, RulePack]:
    """Materialize packs as tables with one row per rule and join ``key`` (a literal prefix)."""

    @F.udf("keys array<string>, plain string, search string", useArrow=True)
    def prepare(pattern: str) -> dict:
        literals = clues(pattern) or [""]
        keys = {
            literal[: max(n for n in _KEY_LENGTHS if n <= len(literal))]
            for literal in literals
        }
        return {"keys": sorted(keys), "plain": None, "search": None} | _prepare_pattern(
            pattern
        )

    prepared = rules.select("*", F.inline(F.array(prepare("regex_pattern"))))
    rule = F.struct(*_RULE_FIELDS).cast(_RULE_TYPE).alias("rule")
    table = materialize(
        prepared.select("detector", F.explode("keys").alias("key"), rule)
    )
    names = sorted(name for (name,) in table.select("detector").distinct().collect())
    return {
        name: RulePack(name, table=table.where(F.col("detector") == name))
        for name in names
    }


def _match_by_join(agents: DataFrame, table: DataFrame) -> DataFrame:
    """Join substrings of each distinct ``_agent`` to rule keys and evaluate the candidate rules."""
    agent = F.col("_agent")
    text = F.col("text")
    length = F.col("length")
    normalized = agents.distinct().select(
        agent,
        fold_case(agent).alias("text"),
        F.explode(F.lit(list(_KEY_LENGTHS))).alias("length"),
    )
    positions = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
    keys = F.array_distinct(
        F.transform(positions, lambda pos: F.substring(text, pos, length))
    )
    candidates = lookup(
        normalized.select(agent, F.explode(keys).alias("key")),
        table,
        "key",
        how="inner",
    )
    matched = candidates.where(_matches_rule(agent, F.col("rule")))
    return matched.groupBy(agent).agg(F.collect_set("rule").alias("_found"))


@lru_cache(maxsize=4)
def _compile_packs(
    packs: tuple[RulePack, ...],
) -> tuple[str, str, list[tuple[str, str]]]:
    """Return the literal scanner, a JSON rule index, and unindexed ``(pattern, rule)`` pairs.

    Rules stay serialized until their literal is found, which keeps each task's plan small.
    The result is cached because streaming queries request it for every micro-batch.
    """
    rules = [
        {
            "detector": pack.name,
            **rule._asdict(),
            **_prepare_pattern(rule.regex_pattern),
        }
        for pack in packs
        for rule in pack.rules
    ]
    patterns = [rule["regex_pattern"] for rule in rules]
    literal_index, unindexed_ids = index_by_literal(patterns)
    buckets: list[dict[str, str]] = [{} for _ in range(_BUCKETS)]
    for literal, rule_ids in literal_index.items():
        buckets[crc32(literal.encode()) % _BUCKETS][literal] = json.dumps(
            [rules[i] for i in rule_ids]
        )
    unindexed_rules = [(patterns[i], json.dumps(rules[i])) for i in unindexed_ids]
    return build_literal_scanner(literal_index), json.dumps(buckets), unindexed_rules
