import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import RULES_SCHEMA, make_agents_df, make_df, rows
from tests.compare import QUERIES
from trafficsift.functions.patterns import clues, index_by_literal
from trafficsift.operators import rules
from trafficsift.operators.rules import (
    Rule,
    RulePack,
    load_packs,
    match_rule_packs,
    rule_matches,
)


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("Fetcher", ("fetcher",)),
        (r"^Tool\/[1-4]\.\d+", ("tool/",)),
        (r"^Left |Right\/[5-9]", ("left ", "right/")),
        ("[a-z]*(indexer|prober)", ("indexer", "prober")),
        ("colou?r", ("colo",)),
        ("abc(definitely)?", ("abc",)),
        ("abc|x", ()),
        ("abc|", ()),
        (r"\x41bcd", ()),
        (r"\Qa|b\Ecdef", ()),
        ("[a-z&&[^b]]cdef", ()),
        ("(?x) a b c d", ()),
        ("УЗЕЛ", ()),
    ],
)
def test_extracts_required_literals_from_patterns(pattern, expected):
    assert clues(pattern) == expected


_REGEX_FRAGMENTS = [
    "abc",
    "Bca",
    "cab",
    "a",
    "b",
    "|",
    "(",
    ")",
    "(?:",
    "?",
    "*",
    "+",
    "{0,2}",
    "[ab]",
]
_REGEX_FRAGMENTS += [".", r"\.", r"\b", r"\d", "^", "$", " ", "[^a|(]"]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(_REGEX_FRAGMENTS), min_size=1, max_size=8).map("".join),
    st.randoms(),
)
def test_every_match_contains_an_extracted_literal(pattern, rng):
    try:
        compiled = re.compile(pattern, re.IGNORECASE)
    except re.error:
        return
    for _ in range(20):
        text = "".join(rng.choices(["abc", "BCA", "cab", "a", "b", ".", " ", "1"], k=4))
        if compiled.search(text) and clues(pattern):
            assert any(literal in text.lower() for literal in clues(pattern))


def test_index_merges_literal_with_its_prefix():
    assert index_by_literal(["scrapy", "scrap", r"\d"]) == ({"scrap": [0, 1]}, [2])


def test_index_avoids_literals_shared_by_many_patterns():
    index, _ = index_by_literal(
        [f"compatible; ?tool{letter}" for letter in "abcdefghijkl"]
    )
    assert sorted(index) == [f"tool{letter}" for letter in "abcdefghijkl"]


def _matched_priorities(spark, patterns, agents):
    matches = rule_matches(F.col("user_agent"), [RulePack.of("pack", patterns)])
    return dict(
        make_agents_df(spark, agents)
        .select("user_agent", matches["priority"])
        .collect()
    )


def _brute_force_priorities(patterns, agents):
    return {
        agent: [
            n
            for n, pattern in enumerate(patterns, 1)
            if re.search(pattern, agent, re.IGNORECASE)
        ]
        for agent in agents
    }


def test_prefiltered_matching_equals_brute_force(spark):
    rng = random.Random(1)
    tokens = ["abc", "bca", "cab", "abcab", "ABCD", "é", "É", " ", "/", "7", "_"]
    templates = [
        "{}{}",
        "^{}{}",
        "{}{}$",
        "{}|{}",
        "{}({})?",
        r"{}.*{}\d",
        r"\b({}|{})\b",
        "{}{}+",
    ]
    patterns = [
        rng.choice(templates).format(*rng.choices(tokens, k=2)) for _ in range(150)
    ]
    agents = {"".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(400)}
    assert _matched_priorities(spark, patterns, agents) == _brute_force_priorities(
        patterns, agents
    )


def test_literals_support_all_printable_ascii_characters(spark):
    agents = [f"{char}{char}{char}x" for char in map(chr, range(32, 127))]
    patterns = [re.escape(agent) for agent in agents]
    assert all(map(clues, patterns))
    assert _matched_priorities(spark, patterns, agents) == _brute_force_priorities(
        patterns, agents
    )


def test_preserves_leading_quantifier_semantics(spark):
    patterns = [
        "[a-z]*bot",
        "[a-z]+bot",
        ".*",
        ".+",
        r"\d+x|y",
        "[a-z]*+bot",
        "[^]*]x",
        r"\w+?bot",
    ]
    agents = ["", "bot", "abot", " bot", "1x", "x", "y", "]x"]
    assert _matched_priorities(spark, patterns, agents) == _brute_force_priorities(
        patterns, agents
    )


def test_catch_all_pattern_handles_very_long_token(spark):
    agent = "a" * 1_000_000 + " prober"
    assert _matched_priorities(spark, ["[a-z0-9_]*(indexer|prober)"], [agent]) == {
        agent: [1]
    }


def test_case_digits_whitespace_and_boundaries_are_unicode_aware(spark):
    patterns = [
        "spider",
        "okhttp",
        r"bot\b",
        r"java/\d",
        r"got\s*\(",
        "équipe",
        "УЗЕЛ",
        "end$",
    ]
    agents = [
        "ſpıder",
        "SPİDER",
        "o\u212ahttp",
        "boté",
        "bot_",
        "bot\u00a0",
        "java/٣",
        "got\u00a0(",
        "ÉQUIPE",
        "узел",
        "end\r",
        "",
        "x" * 20_000 + "spider",
    ]
    assert _matched_priorities(spark, patterns, agents) == _brute_force_priorities(
        patterns, agents
    )


def test_matching_pack_reports_top_priority_rule_and_match_count(spark):
    pack = RulePack(
        "first", (Rule(9, "tool", "late"), Rule(2, "TOOL"), Rule(5, "tool"))
    )
    agents_df = make_agents_df(spark, ["a tool", "none", None])
    matched_df = match_rule_packs(agents_df, [pack, RulePack("without rules")])
    assert rows(matched_df) == [("a tool", "first", 3, 2, "TOOL", None)]


def test_supports_pack_without_indexable_literals(spark):
    patterns = [f"^{number}$" for number in range(100)] + [
        rf"\d{{{n}}}x" for n in range(1, 200)
    ]
    agents = ["7", "42", "123x", "none"]
    assert _matched_priorities(spark, patterns, agents) == _brute_force_priorities(
        patterns, agents
    )


@pytest.mark.parametrize("pattern", ["", "open(", None])
def test_load_packs_rejects_empty_or_invalid_pattern(spark, pattern):
    with pytest.raises(ValueError, match="empty or invalid"):
        load_packs(make_df(spark, [("catalog", 1, pattern, None)], RULES_SCHEMA))


def test_results_are_unchanged_above_compiled_rule_limit(
    spark, small_tables, monkeypatch
):
    def run_queries():
        names = ("classify_agents", "match_rule_pack", "rule_usage")
        return [rows(QUERIES[name](spark, small_tables)) for name in names]

    compiled_results = run_queries()
    monkeypatch.setattr(rules, "MAX_COMPILED_RULES", 2)
    rules_df = make_df(
        spark, [("catalog", n, "abc", None) for n in range(3)], RULES_SCHEMA
    )
    assert load_packs(rules_df)["catalog"].table.count() == 3
    assert run_queries() == compiled_results
