"""Test queries on a synthetic warehouse of edge-case rows, using the large-input code paths."""

import random

import pytest

from tests.builders import (
    BROWSER_USER_AGENT,
    DAY,
    at,
    make_registry_entry,
    hit,
    write_warehouse,
)
from tests.compare import LARGE_SCALE_CONF, QUERIES, SQL_STATEMENTS, assert_matches_sql
from trafficsift.session import configured

AGENTS = [
    None,
    "",
    "  ",
    BROWSER_USER_AGENT,
    "curl/8",
    " CURL/8 ",
    "Tool/1",
    " tool/1",
    "\tTool/1",
    "null",
]
AGENTS += [
    'Équipe, "Zoré" bot',
    "CUBOT Tool/2",
    "星 (ops@x.example)",
    "a" * 5000 + "indexer",
]
URLS = [None, "", "?q", "/a#x", "/a", *(f"/product/{n}" for n in range(1, 4))]
ADDRESSES = [None, "::1", "1.2.3", *(f"0.0.0.{n}" for n in range(0, 40, 3))]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    rng = random.Random(10)

    def make_edge_case_hit():
        day = rng.choice([-20_000, -18, -4, -1, 0, 0, 1, 4000])
        seconds = day * DAY + rng.choice(
            [-1e-6, 0, 0.5, 1, 60, 1800, 1800.9, 3601, 9000]
        )
        return hit(
            rng.choice(
                ["hot"] * 6 + [None, "", "a", "A", "a_1", *(f"v{n}" for n in range(6))]
            ),
            rng.choice([seconds] * 15 + [None]),
            dataset=rng.choice(["shop", "shop", "outlet", "market"]),
            event_type=rng.choice([None, "click", "Click", "pageview"]),
            user_agent=rng.choice(AGENTS),
            page_url=rng.choice(URLS),
            referrer=rng.choice([None, None, "", "r"]),
            cart_add=rng.choice([None, False, True]),
            client_ip=rng.choice(ADDRESSES),
            received_at=at(
                min(max(seconds, -6 * DAY), DAY) + rng.choice([0, 3600, DAY])
            ),
        )

    hits = [make_edge_case_hit() for _ in range(500)]
    hits += [make_edge_case_hit() | {"visitor_id": f"once{n}"} for n in range(40)]
    hot_key_hits = [hit("hot", 0.5, user_agent="Tool/1", page_url="/product/2")] * 280
    return write_warehouse(
        tmp_path_factory.mktemp("odd"),
        [*hits, *hits[:20], *hot_key_hits],
        bot_registry=[
            *[make_registry_entry(1, " Curl/8")] * 2,
            make_registry_entry(2, "curl/8", seconds=-DAY),
            make_registry_entry(3, "CUBOT Tool/2", seconds=None),
            make_registry_entry(4, " "),
            (5, None, None),
        ],
        bot_rules=[
            ("catalog", 1, "^tool", "AI Assistant"),
            ("catalog", 2, "équipe", None),
            ("catalog", 3, "zoré", "Search bot"),
            ("crawlers", 1, "[a-z]*(indexer|prober)", None),
            ("crawlers", 2, r"^x|tool/\d$", None),
            ("crawlers", 3, r"^x|tool/\d$", None),
        ],
        network_ranges=[(0, 9, 1, True), (12, 21, 1, None), (30, 2**20, 2, False)],
        visitor_reviews=[
            (1, "a", " BOT", at(0)),
            (2, "", "human", at(0)),
            (3, None, "bot", at(0)),
        ],
    )


@pytest.mark.parametrize(
    "name",
    """classify_hits rule_usage discovery_audit scheduled_discovery registry_recheck
    registration_lag sessionize session_gap_sweep sequential_walks extended_features bot_rate
    reporting_impact network_traffic contamination_sweep pr_auc""".split(),
)
def test_query_matches_reference_sql(spark, odd_tables, name):
    with configured(spark, LARGE_SCALE_CONF):
        assert_matches_sql(
            QUERIES[name](spark, odd_tables), SQL_STATEMENTS[name], odd_tables
        )
