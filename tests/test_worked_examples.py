"""Test reports on small synthetic warehouses against hand-calculated expected values."""

from datetime import date
from math import log

import pytest

from tests.builders import (
    BROWSER_USER_AGENT,
    DAY,
    at,
    make_registry_entry,
    hit,
    rows,
    write_warehouse,
)
from tests.compare import QUERIES

MONDAY = date(2024, 1, 29)
TUESDAY = date(2024, 1, 30)
HOSTED, HOME = "0.0.0.9", "0.0.0.10"


@pytest.fixture(scope="module")
def traffic(tmp_path_factory):
    helper_fields = {"user_agent": "Helper/1", "client_ip": HOSTED}
    hits = [
        hit("h", 0, page_url="/p/1?x", **helper_fields),
        hit("h", 0.5, page_url="/p/2", **helper_fields),
        hit("h", 2, page_url="/p/1", **helper_fields),
        hit("h", 3, page_url="/q", dataset="outlet", **helper_fields),
        hit("w", 0, user_agent="wget", client_ip=HOSTED),
        hit("w", 100, user_agent="wget", client_ip="0.0.0.21"),
        hit("p", 0, cart_add=True, client_ip=HOME),
        hit("p", 900, client_ip=HOME),
        hit("c", DAY, user_agent="Cubot probe"),
        *[hit(None, DAY, user_agent="probe/2", dataset="market")] * 2,
        hit(None, DAY, user_agent="curl/8", dataset="market"),
        hit(None, None, user_agent=None),
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("traffic"),
        hits,
        bot_registry=[
            make_registry_entry(1, "WGET", seconds=100),
            make_registry_entry(2, "cubot probe", seconds=None),
            make_registry_entry(3, "gone"),
        ],
        bot_rules=[
            ("catalog", 1, "^helper", "AI Assistant"),
            ("catalog", 2, "helper|probe", None),
            ("crawlers", 1, "probe", None),
            ("crawlers", 2, "unused", None),
        ],
        network_ranges=[(0, 9, 1, True), (10, 20, 2, None)],
        visitor_reviews=[(1, "h", " Bot", at(0))],
    )


TRAFFIC_REPORTS = {
    "rule_usage": [
        ("catalog", 1, "^helper", 1, 4, 0),
        ("catalog", 2, "helper|probe", 3, 7, 2),
        ("crawlers", 1, "probe", 2, 3, 2),
        ("crawlers", 2, "unused", 0, 0, 0),
    ],
    "fallback_rule_cover": [(1, "catalog", 2, "helper|probe", 2, 6)],
    "rule_upgrade_impact": [("probe/2", 2, 1, "votes_only", 2)],
    "allowlist_overrides": [("Cubot probe", 3, "catalog,crawlers,regex", 1, True)],
    "vote_threshold_sweep": [
        (0, 6, 5, 1, 11),
        (1, 6, 4, 1, 9),
        (2, 6, 1, 0, 2),
        (3, 6, 0, 0, 0),
        (4, 6, 0, 0, 0),
    ],
    "detector_ablation": [
        ("catalog", 2, 6, 1, 4),
        ("community", 0, 0, 0, 0),
        ("crawlers", 1, 2, 0, 0),
        ("regex", 2, 3, 2, 3),
    ],
    "voter_combinations": [
        ("catalog", 1, 1),
        ("catalog,crawlers", 1, 2),
        ("regex", 1, 3),
    ],
    "disputed_agents": [
        ("Helper/1", 1, True, 1, "catalog", "AI Assistant", 3),
        ("curl/8", 2, True, 1, "regex", "", 3),
        ("probe/2", 3, True, 2, "catalog,crawlers", "", 3),
    ],
    "discover_and_exclude": [
        ("market", TUESDAY, 3, 0, 3, 0),
        ("outlet", MONDAY, 1, 0, 1, 0),
        ("shop", MONDAY, 8, 2, 3, 3),
        ("shop", TUESDAY, 1, 1, 0, 0),
    ],
    "registry_recheck": [
        ("cubot probe", "cubot probe", 0, "allowlisted", 1, at(DAY)),
        ("gone", "gone", 0, "unconfirmed", 0, None),
        ("wget", "WGET", 1, "confirmed", 2, at(100)),
    ],
    "registration_lag": [("wget", at(100), 1, at(0), 100)],
    "bot_rate": [
        ("market", TUESDAY, 3, 0, 3, 3, 100),
        ("outlet", MONDAY, 1, 0, 1, 1, 100),
        ("shop", MONDAY, 7, 2, 5, 5, 500 / 7),
        ("shop", TUESDAY, 1, 1, 0, 1, 100),
    ],
    "reporting_impact": [
        ("all", MONDAY, 3, 3, 7, 1, 0),
        ("all", TUESDAY, 1, 1, 1, 0, 1),
        ("reviewed", MONDAY, 1, 1, 2, 1, 0),
        ("unregistered", MONDAY, 2, 2, 5, 1, 0),
    ],
    "ai_crawler_pages": [
        ("AI Assistant", "/p/1", 2, 1, 1),
        ("AI Assistant", "/p/2", 1, 1, 2),
        ("AI Assistant", "/q", 1, 1, 3),
    ],
    "network_traffic": [(1, 5, 2, 1, 5, 4), (2, 2, 1, 0, 0, 0)],
    "session_gap_sweep": [
        (300, 5, 3, 3, 102 / 5),
        *((gap, 4, 1, 3, 1002 / 4) for gap in (900, 1800, 3600, 7200)),
    ],
    "sessions_all_sites": [
        ("c_1", "c", 1, at(DAY), at(DAY), 1, 0, 0, "Cubot probe", None, 1),
        ("h_1", "h", 4, at(0), at(3), 4, 0, 0, "Helper/1", None, 2),
        ("p_1", "p", 2, at(0), at(900), 1, 0, 1, BROWSER_USER_AGENT, None, 1),
        ("w_1", "w", 2, at(0), at(100), 1, 0, 0, "wget", None, 1),
    ],
    "extended_features": [
        ("c_1", 1, 0, 1, 1, 0, 1, True, True, 0, 0, 1, 0, 1),
        ("h_1", 4, 3, 4, 4 / 3, 0, 1, True, False, 2 - 0.75 * log(3, 2), 0.25, 2, 1, 0),
        ("p_1", 2, 900, 1, 2 / 900, 0.5, 0.5, True, False, 0, 0, 1, 0, 0),
        ("w_1", 2, 100, 1, 0.02, 0, 0.5, True, False, 0, 0, 1, 0.5, 1),
    ],
}


@pytest.fixture(scope="module")
def outliers(tmp_path_factory):
    """Build five single-hit sessions: only visitor a has a click, and only a and b lack a referrer."""
    hits = [hit("a", event_type="click"), hit("b", user_agent="wget")]
    return write_warehouse(
        tmp_path_factory.mktemp("outliers"),
        hits + [hit(visitor, referrer="r") for visitor in "cde"],
        bot_registry=[make_registry_entry(1, "wget")],
        visitor_reviews=[
            (1, "a", "human", at(0)),
            (2, "a", "bot", at(0)),
            (3, "a", None, at(9)),
        ],
    )


A, B, REST = (
    round(score, 6) for score in (log(5) + log(5 / 2), log(5 / 2), log(5 / 4 * 5 / 3))
)

OUTLIER_REPORTS = {
    "explain_anomalies": [
        ("a_1", "duration_seconds", 0, 0, "high"),
        ("a_1", "hits_per_second_peak", 1, 0, "high"),
        ("a_1", "interaction_ratio", 1, log(5), "high"),
        ("a_1", "n_hits", 1, 0, "high"),
        ("a_1", "pages_per_hit", 1, 0, "high"),
        ("a_1", "referrer_missing", 1, log(5 / 2), "high"),
        ("a_1", "single_hit_session", 1, 0, "high"),
        ("a_1", "unique_pages", 1, 0, "high"),
    ],
    "top_anomalies": [
        ("a_1", 1, 1, 0, 1, 1, 0, A, BROWSER_USER_AGENT),
        ("b_1", 2, 1, 0, 1, 0, 1, B, "wget"),
        *(
            (f"{v}_1", rank, 1, 0, 1, 0, 0, REST, BROWSER_USER_AGENT)
            for rank, v in enumerate("cde", 3)
        ),
    ],
    "anomaly_overlap": [
        ("a_1", 1, A, 0, True, 1, 4),
        ("b_1", 2, B, 1, False, 1, 4),
        *((f"{v}_1", rank, REST, 0, True, 1, 4) for rank, v in enumerate("cde", 3)),
    ],
    "contamination_sweep": [
        (permille, A - (A - B) * permille / 250, 1, 0, 1, 1, 0)
        for permille in (5, 10, 20, 50, 100)
    ],
    "suspect_agents": [(BROWSER_USER_AGENT.lower(), 4, 4, 1, A, 25)],
}


def assert_rows_close(result, expected):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert rows(result) == [tuple(map(approx_if_float, row)) for row in expected]


@pytest.mark.parametrize("name", TRAFFIC_REPORTS)
def test_traffic_report(spark, traffic, name):
    assert_rows_close(QUERIES[name](spark, traffic), TRAFFIC_REPORTS[name])


@pytest.mark.parametrize("name", OUTLIER_REPORTS)
def test_outlier_report(spark, outliers, name):
    assert_rows_close(QUERIES[name](spark, outliers), OUTLIER_REPORTS[name])
