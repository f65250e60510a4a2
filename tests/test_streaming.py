import random
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    DAY,
    REGISTRY_SCHEMA,
    at,
    make_registry_entry,
    make_df,
    hit,
    make_hits_df,
    make_ua_keys_df,
    rows,
    write_site,
)
from trafficsift import (
    Ensemble,
    Registry,
    Warehouse,
    classify,
    session_features,
    session_rollup,
)
from trafficsift.session import configured
from trafficsift.sources.versions import VersionedFolder
from trafficsift.streaming import agents, bursts, sessions
from trafficsift.streaming.backfill import backfill
from trafficsift.streaming.open_pages import PageVisitBuffer
from trafficsift.streaming.runner import read_hit_stream, send_heartbeat, start
from trafficsift.streaming.timeliness import (
    read_arrival_report,
    count_excluded_hits,
    filter_on_time_hits,
)

HOUR = 3600


class Site:
    """Test harness with a file-based hit stream and an output directory for the query."""

    def __init__(self, spark, base_dir):
        self._data, self._n_files = base_dir / "data", 0
        self._warehouse = Warehouse(spark, str(self._data))
        self.output = str(base_dir / "output")

    def receive(self, *hits, dataset="shop"):
        self._n_files += 1
        write_site(self._data, dataset, hits, part=str(self._n_files))

    def stream(self, *other_datasets, **options):
        return read_hit_stream(self._warehouse, "shop", *other_datasets, **options)


@pytest.fixture
def site(spark, tmp_path):
    return Site(spark, tmp_path)


def crash_after_each_new_batch(monkeypatch, module):
    """Fail each micro-batch once after its output is written, so that Spark replays it."""
    failed_batch_ids = set()

    def start_with_failures(stream, batch_handler, *args):
        def handle_then_crash(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise RuntimeError("planned crash")

        return start(stream, handle_then_crash, *args)

    monkeypatch.setattr(module, "start", start_with_failures)


def catch_up(start_query):
    while True:
        query = start_query()
        try:
            query.awaitTermination()
            return query
        except StreamingQueryException as error:
            if "planned crash" not in str(error):
                raise


def test_classify_supports_streaming_input(spark, site):
    site.receive(hit(user_agent="curl/8"))
    writer = classify(site.stream()).writeStream.format("memory").queryName("judged")
    writer.trigger(availableNow=True).start().awaitTermination()
    assert rows(spark.table("judged"), "is_bot") == [(True,)]


def test_aqe_skew_join_is_enabled_in_stateless_batches(site):
    conf_values = []

    def capture_conf(batch_df, batch_id):
        for key in ("enabled", "skewJoin.enabled"):
            conf_values.append(
                batch_df.sparkSession.conf.get(f"spark.sql.adaptive.{key}")
            )

    site.receive(hit())
    start(site.stream(), capture_conf, site.output).awaitTermination()
    assert conf_values == ["true", "true"]


def test_tagging_writes_hits_exactly_once(spark, site, monkeypatch):
    crash_after_each_new_batch(monkeypatch, agents)
    registered_keys = make_ua_keys_df(spark, "wget")
    duplicate = hit(seconds=None, user_agent="curl/8")
    for batch_hits in (
        [duplicate, hit(user_agent=" WGET")],
        [duplicate, hit(user_agent=None)],
    ):
        site.receive(*batch_hits)
        catch_up(
            lambda: agents.start_tagging(
                site.stream(), Ensemble(), site.output, registered_keys
            )
        )
    tagged = rows(agents.read_tagged_hits(spark, site.output), "user_agent", "is_bot")
    assert tagged == [(None, False), ("curl/8", True), ("curl/8", True)]


def test_tagging_keeps_hot_key_distributed_across_partitions(spark, site):
    for _ in range(4):
        site.receive(*(hit() for _ in range(50)), hit(user_agent="Wget"))
    registered_keys = make_ua_keys_df(spark, "wget")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        agents.start_tagging(
            site.stream(), Ensemble(), site.output, registered_keys
        ).awaitTermination()
    files_df = agents.read_tagged_hits(spark, site.output).selectExpr(
        "input_file_name() AS file"
    )
    rows_per_file = [n_rows for _, n_rows in files_df.groupBy("file").count().collect()]
    assert sum(rows_per_file) == 200 and max(rows_per_file) < 200


def test_discovery_registers_each_key_once(spark, site, monkeypatch):
    crash_after_each_new_batch(monkeypatch, agents)
    seed_df = make_df(spark, [make_registry_entry(1, "wget")], REGISTRY_SCHEMA)
    registry = Registry.seeded(seed_df, f"{site.output}/registry")
    for batch_agents in (
        ["gptbot/1", "Wget", "app", None],
        ["GPTBot/1", "curl/8", " curl/8"],
    ):
        site.receive(
            *(hit(seconds=-900 * DAY, user_agent=agent) for agent in batch_agents)
        )
        catch_up(
            lambda: agents.start_discovery(
                site.stream(), Ensemble(), registry, site.output
            )
        )
    assert rows(registry.additions(), "user_agent", "category") == [
        (" curl/8", ""),
        ("gptbot/1", "AI Data Scraper"),
    ]


def test_late_hits_update_hourly_rates_exactly_once(spark, site, monkeypatch):
    crash_after_each_new_batch(monkeypatch, agents)
    initial_hits = [
        hit(seconds=0),
        hit(seconds=HOUR, user_agent="curl/8"),
        hit(seconds=None),
    ]
    late_hits = [hit(seconds=HOUR - 1, user_agent="GPTBot/1", received_at=at(9 * DAY))]
    for batch_hits in (initial_hits, late_hits):
        site.receive(*batch_hits)
        catch_up(
            lambda: agents.start_hourly_rates(site.stream(), Ensemble(), site.output)
        )
    hourly_rates = rows(agents.read_hourly_rates(spark, site.output))
    assert hourly_rates == [(at(0), 2, 1, 1, 50), (at(HOUR), 1, 1, 0, 100)]


def test_open_sessions_survive_restarts_and_closed_session_state_is_evicted(
    spark, site, monkeypatch
):
    def run_query():
        return catch_up(lambda: sessions.start_sessions(site.stream(), site.output))

    def collect_closed_sessions():
        closed_df = sessions.read_closed_sessions(spark, site.output)
        return rows(closed_df, "visitor_id", "n_hits", "unique_pages")

    future_hit = hit("fast clock", 900 * DAY, received_at=at(0))
    site.receive(
        hit("a", 0), hit("b", 3 * HOUR), future_hit, hit(None, 5), hit("c", None)
    )
    run_query()
    assert count_excluded_hits(spark, site.output) == 3
    assert collect_closed_sessions() == [("a", 1, 1)]

    crash_after_each_new_batch(monkeypatch, sessions)
    site.receive(
        hit("b", 3.5 * HOUR), hit("b", 4 * HOUR, page_url="/new"), hit("d", 9 * HOUR)
    )
    site.receive(hit(None, 9 * HOUR))
    query = run_query()
    assert count_excluded_hits(spark, site.output) == 4
    assert collect_closed_sessions() == [("a", 1, 1), ("b", 3, 2)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert rows(
        PageVisitBuffer(spark, f"{site.output}/open_pages").ledger(), "n_open"
    ) == [(1,)]


def test_watermark_follows_slowest_dataset(spark, site, tmp_path):
    def run_queries():
        stream = site.stream(
            "outlet", files_per_batch=1, heartbeats=f"{tmp_path}/beats"
        )
        queries = [
            sessions.start_sessions(stream, site.output),
            bursts.start_burst_alerts(
                stream, make_ua_keys_df(spark), f"{tmp_path}/bursts", min_hits=1
            ),
        ]
        for query in queries:
            query.awaitTermination()
        closed_sessions = rows(
            sessions.read_closed_sessions(spark, site.output), "visitor_id", "n_hits"
        )
        alerts_df = bursts.read_burst_alerts(spark, f"{tmp_path}/bursts")
        assert closed_sessions == rows(alerts_df, "visitor_id", "n_hits")
        return closed_sessions

    site.receive(hit("ahead", 9 * DAY), dataset="outlet")
    for day in range(4):
        site.receive(hit(f"v{day}", day * DAY))
    assert run_queries() == [("v0", 1), ("v1", 1), ("v2", 1)]

    site.receive(hit("out of order", 60))
    for dataset in ("shop", "outlet"):
        send_heartbeat(spark, f"{tmp_path}/beats", dataset, at(9 * DAY))
    assert run_queries() == [("v0", 1), ("v1", 1), ("v2", 1), ("v3", 1)]
    report = rows(
        read_arrival_report(spark, site.output),
        "dataset",
        "n_set_aside",
        "n_out_of_order",
    )
    assert report == [("outlet", 0, 0), ("shop", 0, 1)]


def test_page_visits_of_long_running_session_are_written_once(spark, site):
    for part in range(4):
        site.receive(
            *(
                hit("a", part * HOUR + n * 360, page_url=f"/{part}/{n}")
                for n in range(10)
            )
        )
    sessions.start_sessions(
        site.stream(files_per_batch=1), site.output
    ).awaitTermination()
    visits_df = VersionedFolder(spark, f"{site.output}/open_pages/visits").read_all()
    assert rows(visits_df.groupBy("batch").count(), "count") == [(10,)] * 4

    site.receive(hit("clock", DAY, page_url=None))
    sessions.start_sessions(site.stream(), site.output).awaitTermination()
    assert rows(sessions.read_closed_sessions(spark, site.output), "unique_pages") == [
        (40,)
    ]
    assert PageVisitBuffer(spark, f"{site.output}/open_pages").ledger().isEmpty()


def test_bot_registered_mid_stream_is_excluded_from_next_batch(spark, site):
    registry = Registry.seeded(
        make_df(spark, [], REGISTRY_SCHEMA), f"{site.output}/registry"
    )
    site.receive(hit("before", user_agent="curl/8"))
    query = agents.start_tagging(
        site.stream(), Ensemble(), site.output, registry, "0 seconds"
    )
    query.processAllAvailable()
    schema = "user_agent string, category string, registered_at timestamp"
    registry.add(make_df(spark, [("curl/8", "", at(0))], schema))
    site.receive(hit("after", user_agent="curl/8"), hit("person"))
    query.processAllAvailable()
    query.stop()
    assert rows(agents.read_tagged_hits(spark, site.output), "visitor_id") == [
        ("before",),
        ("person",),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_registered_bots_are_excluded_from_burst_state(
    spark, site, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(bursts, "MAX_BROADCAST_BYTES", broadcast_bytes)
    site.receive(hit("person"), *(hit(f"bot{n}", user_agent="Wget") for n in range(50)))
    query = bursts.start_burst_alerts(
        site.stream(), make_ua_keys_df(spark, "wget"), site.output
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_hit_exactly_one_hour_late_still_extends_session(spark, site):
    first_batch = [hit("a", 0.2), hit("clock", 1800.9 + HOUR)]
    second_batch = [hit("a", 1800.9, received_at=at(1800.9 + HOUR)), hit("clock", DAY)]
    for batch_hits in (first_batch, second_batch):
        site.receive(*batch_hits)
        sessions.start_sessions(site.stream(), site.output).awaitTermination()
    assert ("a", 2) in rows(
        sessions.read_closed_sessions(spark, site.output), "visitor_id", "n_hits"
    )


@pytest.fixture
def delayed_hits(spark):
    rng = random.Random(9)

    def make_delayed_hit():
        second = rng.uniform(0, DAY)
        delay = rng.choice([0, 1, HOUR, HOUR + 0.001, -0.001, rng.uniform(0, HOUR)])
        visitor = rng.choice(["a", "b", "", None])
        page = rng.choice(["/a", "/b", "", None])
        return hit(visitor, second, page_url=page, received_at=at(second + delay))

    return make_hits_df(spark, [make_delayed_hit() for _ in range(400)] * 2)


def assert_equal_to_batch_sessions(hits_df, output):
    expected_df = session_features(session_rollup(filter_on_time_hits(hits_df))).drop(
        "session_id"
    )
    assert rows(sessions.read_closed_sessions(hits_df.sparkSession, output)) == rows(
        expected_df
    )


def test_backfilled_sessions_equal_batch_sessions(delayed_hits, site):
    start_query = partial(sessions.start_sessions, output=site.output)
    n_excluded = backfill(delayed_hits, start_query, site.output)
    assert n_excluded == 800 - filter_on_time_hits(delayed_hits).count()
    assert_equal_to_batch_sessions(delayed_hits, site.output)


def test_backfill_is_resumable_and_idempotent(delayed_hits, site):
    start_counter = count()

    def start_query(stream):
        if next(start_counter) == 1:
            raise KeyboardInterrupt
        return sessions.start_sessions(stream, site.output)

    with pytest.raises(KeyboardInterrupt):
        backfill(delayed_hits, start_query, site.output, hits_per_period=300)
    backfill(delayed_hits, start_query, site.output, hits_per_period=300)
    assert backfill(delayed_hits, start_query, site.output, hits_per_period=300) == 0
    assert_equal_to_batch_sessions(delayed_hits, site.output)


def test_backfill_ingests_new_hits_or_raises_descriptive_error(spark, site):
    start_query = partial(sessions.start_sessions, output=site.output)

    def run_backfill(*hits, close=False):
        backfill(make_hits_df(spark, hits), start_query, site.output, close=close)

    first_hit = hit("a", 0)
    new_hits = [hit("a", 60), hit("new", 60)]
    run_backfill(first_hit)
    with pytest.raises(ValueError, match="already covered"):
        run_backfill(first_hit, hit("inserted", -1))
    run_backfill(first_hit, *new_hits, close=True)
    closed_df = sessions.read_closed_sessions(spark, site.output)
    assert rows(closed_df, "visitor_id", "n_hits") == [("a", 2), ("new", 1)]
    with pytest.raises(ValueError, match="was closed"):
        run_backfill(first_hit, *new_hits, hit("newer", 99))
    site.receive(first_hit)
    with pytest.raises(ValueError, match="belongs to a backfill"):
        start_query(site.stream())


def test_burst_alert_is_emitted_once_when_window_closes(spark, site, monkeypatch):
    def run_query():
        registered_keys = make_ua_keys_df(spark, "wget")
        catch_up(
            lambda: bursts.start_burst_alerts(
                site.stream(), registered_keys, site.output, min_hits=3
            )
        )
        return rows(bursts.read_burst_alerts(spark, site.output))

    registered_hits = [hit("known", second, user_agent="Wget") for second in range(5)]
    cross_window_hits = [hit("split", second) for second in (58, 59, 60, 61)]
    site.receive(
        hit("a", 0, user_agent=None),
        hit("a", 1, page_url=None),
        *registered_hits,
        *cross_window_hits,
    )
    assert run_query() == []
    crash_after_each_new_batch(monkeypatch, bursts)
    site.receive(hit("a", 59.9, received_at=at(HOUR)), hit("clock", 2 * HOUR))
    assert run_query() == [("a", at(0), 3, 1)]
