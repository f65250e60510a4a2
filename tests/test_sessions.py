import pytest

from tests.builders import at, hit, make_hits_df, make_ua_keys_df, rows
from tests.compare import LARGE_SCALE_CONF
from trafficsift import session_features, session_rollup, sessionize
from trafficsift.operators import signals
from trafficsift.operators.features import FEATURES, filter_suspicious_sessions
from trafficsift.operators.sessions import HEAVY_HITS_SETTING, apply_per_session
from trafficsift.session import configured


@pytest.fixture(autouse=True, params=["light visitors", "heavy visitors"])
def route(request, spark):
    heavy_visitor_conf = LARGE_SCALE_CONF | {HEAVY_HITS_SETTING: "0"}
    with configured(
        spark, heavy_visitor_conf if request.param == "heavy visitors" else {}
    ):
        yield


def make_hits_from_times(spark, **seconds_by_visitor):
    hits = [
        hit(visitor, second)
        for visitor, seconds in seconds_by_visitor.items()
        for second in seconds
    ]
    return make_hits_df(spark, hits)


def make_hits_from_urls(spark, **urls_by_visitor):
    hits = [
        hit(visitor, second, page_url=url)
        for visitor, urls in urls_by_visitor.items()
        for second, url in enumerate(urls)
    ]
    return make_hits_df(spark, hits)


def collect_session_metrics(hits_df, metric_fn):
    return rows(apply_per_session(hits_df, metric_fn).drop("visitor_id"))


def test_sessions_split_when_gap_in_whole_seconds_exceeds_timeout(spark):
    duplicate = hit("a", 3601)
    hits = [
        hit("a", 0),
        hit("a", 1800),
        duplicate,
        duplicate,
        hit("", 0.1),
        hit("", 1800.9),
    ]
    hits += [hit(None, 5), hit("a", None)]
    assert rows(sessionize(make_hits_df(spark, hits)), "session_id", "gap_seconds") == [
        ("_1", None),
        ("_1", 1800),
        ("a_1", None),
        ("a_1", 1800),
        ("a_2", 0),
        ("a_2", 1801),
    ]


def test_rollup_and_features(spark):
    hits = [
        hit("a", 0, event_type="click", cart_add=True, page_url=None, user_agent=None),
        hit("b", 0.5, page_url="", referrer="r", user_agent="z", event_type=None),
        hit("b", 4.5, page_url="/x", referrer="", user_agent="é", event_type="Click"),
    ]
    sessions_df = session_features(session_rollup(make_hits_df(spark, hits)))
    assert rows(sessions_df, "session_id", "session_start", "useragent", *FEATURES) == [
        ("a_1", at(0), None, 1, 0, 0, 1, 2, 0, True, True),
        ("b_1", at(0.5), "é", 2, 4, 2, 0.5, 0, 1, False, False),
    ]


def test_session_longer_than_five_timeouts_is_suspicious(spark):
    hits_df = make_hits_from_times(
        spark, five=range(0, 9001, 1800), six=range(0, 10801, 1800)
    )
    assert rows(filter_suspicious_sessions(session_rollup(hits_df)), "session_id") == [
        ("six_1",)
    ]


def test_entropy_of_paths_and_templates(spark):
    hits_df = make_hits_from_urls(
        spark, a=["/a", "/a?x", "/b", "/b#y"], b=["/1", "/22", None], c=[None]
    )
    assert collect_session_metrics(hits_df, signals.path_entropies) == [
        ("a_1", 1, 1),
        ("b_1", 1, 0),
        ("c_1", 0, 0),
    ]


def test_gap_statistics(spark):
    hits_df = make_hits_from_times(
        spark, a=[0, 1, 4, 9000], b=[0, 0], c=[n * 1799.100001 for n in range(30)]
    )
    assert collect_session_metrics(hits_df, signals.gap_statistics) == [
        ("a_1", 2, 2, 2),
        ("a_2", 0, None, None),
        ("b_1", 1, 0, None),
        ("c_1", 29, 1799.100001, 0),
    ]


def test_peak_rates_use_half_open_intervals(spark):
    hits_df = make_hits_from_times(
        spark, a=[0, 0.5, 1], b=[0, 59.999999, 60, 60, 60, 120]
    )
    assert collect_session_metrics(hits_df, signals.peak_rates) == [
        ("a_1", 2, 3),
        ("b_1", 4, 4),
    ]


def test_product_walks_ignore_non_product_pages_and_duplicates(spark):
    product_urls = [f"/product/{product_id}" for product_id in (4, 5, 5, 6)]
    hits_df = make_hits_from_urls(
        spark, a=[*product_urls, "/cart", "/product/7?x"], b=["/cart"]
    )
    assert collect_session_metrics(hits_df.union(hits_df), signals.product_walks) == [
        ("a_1", 5, 3)
    ]


def test_detects_registered_agent_masked_by_max_user_agent(spark):
    agents_by_visitor = {
        "a": ["Curl/8", "curl/8 ", "zebra", None],
        "b": ["x", "X", " "],
    }
    hits = [
        hit(visitor, user_agent=agent)
        for visitor, agents in agents_by_visitor.items()
        for agent in agents
    ]
    mixed_df = signals.find_mixed_agent_sessions(
        make_hits_df(spark, hits), make_ua_keys_df(spark, "curl/8")
    )
    assert rows(mixed_df) == [("a_1", 2, 4, 2, 0)]
