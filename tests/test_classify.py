import importlib
import logging
import sys
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    BROWSER_USER_AGENT,
    RULES_SCHEMA,
    make_agents_df,
    make_df,
    rows,
)
from trafficsift import (
    KEYWORDS,
    Detector,
    Ensemble,
    Rule,
    RulePack,
    classify,
    classify_repeated,
    installed_parsers,
    python_categorizer,
    python_detector,
)

# These user agents are synthetic, built around the tokens that real clients send.
DECLARED_BOTS = [
    *(
        f"Mozilla/5.0 (compatible; {token}/3.4; +https://operator.example/about)"
        for token in """Googlebot bingbot AhrefsBot SemrushBot GPTBot ChatGPT-User OAI-SearchBot
        ClaudeBot Claude-User Claude-SearchBot PerplexityBot Perplexity-User meta-externalagent
        Applebot-Extended Amazonbot Bytespider CCBot""".split()
    ),
    *(
        f"{client}/9.1"
        for client in """facebookexternalhit python-requests curl Go-http-client okhttp axios Java
        Scrapy Wget PostmanRuntime""".split()
    ),
    "Mozilla/5.0 (compatible; Yahoo! Slurp)",
    f"{BROWSER_USER_AGENT} HeadlessChrome/131.0",
    f"{BROWSER_USER_AGENT} Chrome-Lighthouse",
    f"{BROWSER_USER_AGENT};OneTrust;",
]
HUMAN_AGENTS = [
    BROWSER_USER_AGENT,
    "Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 Chrome/131.0 Safari/537.36 Edg/131.0",
    "Mozilla/5.0 (iPad; CPU OS 18_2 like Mac OS X) Version/18.2 Mobile Safari/604.1",
    "Mozilla/5.0 (Linux; Android 14; Pixel 8) Chrome/130.0 Mobile Safari/537.36",
    "Mozilla/5.0 (Linux; Android 13; CUBOT P80) Chrome/121.0 Mobile Safari/537.36",
    "Robot  Vacuum Companion/2.0",
]

FOUR_DETECTOR_ENSEMBLE = Ensemble(
    (
        RulePack(
            "catalog",
            (Rule(1, "plain"), Rule(2, "one", "Watcher"), Rule(3, "one", "Other")),
        ),
        RulePack.of("community", ["two"]),
        RulePack.of("crawlers", ["three"]),
        KEYWORDS,
    )
)


def verdicts(spark, agents, ensemble=Ensemble()):
    return {
        row[0]: row[1:]
        for row in rows(classify(make_agents_df(spark, agents), ensemble))
    }


def test_builtin_rules_flag_declared_bots_but_not_humans(spark):
    results = verdicts(spark, DECLARED_BOTS + HUMAN_AGENTS)
    assert {agent for agent, verdict in results.items() if verdict[0]} == set(
        DECLARED_BOTS
    )


def test_builtin_catalog_distinguishes_ai_agent_categories(spark):
    expected = {
        "GPTBot/1": "AI Data Scraper",
        "ClaudeBot/1": "AI Data Scraper",
        "ChatGPT-User/1": "AI Assistant",
        "Claude-User/1": "AI Assistant",
        "OAI-SearchBot/1": "AI Search Crawler",
        "PerplexityBot/1": "AI Search Crawler",
        "Googlebot/1": "Search bot",
        "curl/8": "",
        BROWSER_USER_AGENT: "",
    }
    assert {
        agent: verdict[3] for agent, verdict in verdicts(spark, expected).items()
    } == expected


def test_keyword_rules_respect_word_boundaries(spark):
    matching = ["somebot", "the bots", "wget", "got (x)", "x bun/1", "Java/8", "curl/8"]
    non_matching = ["bottle", "robots", "swget", "gotcha(", "xbun/1", "java/x", "curl"]
    results = verdicts(spark, matching + non_matching, Ensemble((KEYWORDS,)))
    assert {agent for agent, verdict in results.items() if verdict[0]} == set(matching)
    assert len(KEYWORDS.rules) == 60


def test_classify_preserves_rows_and_appends_verdict_columns(spark):
    df = make_df(
        spark,
        [(1, "curl/8"), (1, "curl/8"), (2, None), (3, "")],
        "id int, agent string",
    )
    classified_df = classify(df, column="agent")
    assert classified_df.columns == [
        "id",
        "agent",
        "is_bot",
        "votes",
        "detected_by",
        "category",
    ]
    assert rows(classified_df) == [
        (1, "curl/8", True, 1, "regex", ""),
        (1, "curl/8", True, 1, "regex", ""),
        (2, None, False, 0, "", ""),
        (3, "", False, 0, "", ""),
    ]


def test_votes_follow_detector_order_and_only_bots_get_first_matching_category(spark):
    expected = {
        "curl/8 three two one": (
            True,
            4,
            "catalog,community,crawlers,regex",
            "Watcher",
        ),
        "one": (False, 1, "catalog", ""),
        "plain one two": (True, 2, "catalog,community", ""),
        "two three": (True, 2, "community,crawlers", ""),
        "CUBOT curl/8 one": (False, 0, "allowlist", ""),
    }
    assert (
        verdicts(spark, expected, replace(FOUR_DETECTOR_ENSEMBLE, min_votes=2))
        == expected
    )


@pytest.mark.parametrize("min_votes", [0, 1, 3, 5])
def test_classifying_distinct_agents_matches_per_row_classification(spark, min_votes):
    agents = [None, "", BROWSER_USER_AGENT, "one", "one ", "one two three", "botim"] * 2
    agents_df = make_agents_df(spark, agents)
    ensemble = replace(FOUR_DETECTOR_ENSEMBLE, min_votes=min_votes)
    expected = rows(classify(agents_df, ensemble))
    assert rows(classify_repeated(agents_df, ensemble)) == expected
    assert sum(row[1] for row in expected) == {0: 10, 1: 6, 3: 2, 5: 0}[min_votes]


def test_rule_table_can_omit_standard_packs_and_add_custom_packs(spark):
    ensemble = Ensemble.from_rules(
        make_df(spark, [("acme", 1, "abc", None)], RULES_SCHEMA)
    )
    names = [detector.name for detector in ensemble.detectors]
    assert names == ["catalog", "community", "crawlers", "acme", "regex"]


@pytest.mark.parametrize("name", ["regex", "allowlist", "", "a,b"])
def test_detector_names_must_be_unambiguous(name):
    with pytest.raises(ValueError, match="names"):
        Ensemble((KEYWORDS, RulePack(name)))


def test_column_detector_votes_in_ensemble_order(spark):
    length_detector = Detector("short", lambda agent: F.length(agent) < 7)
    assert verdicts(
        spark, ["curl/8", BROWSER_USER_AGENT], Ensemble((length_detector, KEYWORDS))
    ) == {
        "curl/8": (True, 2, "short,regex", ""),
        BROWSER_USER_AGENT: (False, 0, "", ""),
    }


def test_python_plugin_errors_only_affect_the_failed_vote_or_category(spark):
    ensemble = Ensemble(
        (KEYWORDS, python_detector("even", lambda agent: int(agent[-1]) % 2 == 0)),
        categorizer=python_categorizer(
            lambda agent: {"curl/8": 8, "curl/7": None}[agent]
        ),
    )
    assert verdicts(spark, ["curl/8", "curl/7", "curl/x", "", None], ensemble) == {
        "curl/8": (True, 2, "regex,even", "8"),
        "curl/7": (True, 1, "regex", ""),
        "curl/x": (True, 1, "regex", ""),
        "": (False, 0, "", ""),
        None: (False, 0, "", ""),
    }


def test_installed_parsers_vote_and_missing_parsers_are_logged(
    spark, tmp_path, caplog, monkeypatch
):
    # Stub module that implements the interface of one of the third-party parsers.
    stub_path = tmp_path / "crawleruseragents.py"
    stub_path.write_text("def is_crawler(agent):\n    return agent.index('!') > 0\n")
    monkeypatch.setattr(sys, "path", list(sys.path))
    spark.sparkContext.addPyFile(str(stub_path))
    find_spec = importlib.util.find_spec
    missing_modules = {"device_detector", "crawlerdetect"}
    monkeypatch.setattr(
        importlib.util,
        "find_spec",
        lambda name: None if name in missing_modules else find_spec(name),
    )
    with caplog.at_level(logging.WARNING):
        ensemble = installed_parsers()
    assert all(name in caplog.text for name in missing_modules)
    assert verdicts(spark, ["tool!", "curl/8"], ensemble) == {
        "tool!": (True, 1, "crawler_user_agents", ""),
        "curl/8": (True, 1, "regex", ""),
    }
