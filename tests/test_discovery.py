import logging
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    BROWSER_USER_AGENT,
    DAY,
    REGISTRY_SCHEMA,
    START,
    make_agents_df,
    make_registry_entry,
    make_df,
    hit,
    make_hits_df,
    make_ua_keys_df,
    rows,
    write_warehouse,
)
from trafficsift import (
    Ensemble,
    Registry,
    Rule,
    RulePack,
    Warehouse,
    classify,
    run_discovery,
)
from trafficsift.jobs.discovery import CATEGORIES, discover
from trafficsift.jobs.exclusion import write_clean_traffic
from trafficsift.jobs.schedule import DiscoverySchedule
from trafficsift.operators.agents import lookback, find_new_agents
from trafficsift.operators.aggregates import compute_flag_rate
from trafficsift.operators.verdict_reports import summarize_discovery, sample_unflagged
from trafficsift.plans.inventory import scan_datasets
from trafficsift.sources.registry import registered_keys
from trafficsift.sources.versions import VersionedFolder

TOMORROW = START.date() + timedelta(1)


def test_lookback_starts_at_midnight_and_has_no_upper_bound(spark):
    hits = [
        hit("early", -1e-6),
        hit("midnight", 0),
        hit("future", 900 * DAY),
        hit("undated", None),
    ]
    recent = lookback(make_hits_df(spark, hits), TOMORROW, 1)
    assert rows(recent, "visitor_id") == [("future",), ("midnight",)]
    with pytest.raises(ValueError, match="at least one day"):
        lookback(recent, TOMORROW, 0)


def test_find_new_agents_deduplicates_and_excludes_registered_keys(spark):
    agents = make_agents_df(
        spark, ["curl/8", "CURL/8", "curl/8 ", "", "  ", None, "WGET"]
    )
    entries = make_df(
        spark,
        [
            make_registry_entry(1, " Wget"),
            make_registry_entry(2, "wget"),
            make_registry_entry(3, None),
        ],
        REGISTRY_SCHEMA,
    )
    assert rows(find_new_agents(agents, registered_keys(entries))) == [
        ("curl/8", "CURL/8")
    ]


def test_discover_publishes_sorted_delta_and_returns_report(spark, tmp_path, caplog):
    agents = make_agents_df(
        spark, ["wget, too", "GPTBot/1", " curl/8", BROWSER_USER_AGENT, "known-bot"]
    )
    with caplog.at_level(logging.WARNING):
        known_keys = make_ua_keys_df(spark, "known-bot")
        report = discover(
            agents, known_keys, Ensemble(), str(tmp_path), expected_rows=2
        )
    [delta_file] = Path(report.delta_path).glob("*.csv")
    assert delta_file.read_text().splitlines() == [
        "User_agent,BOT_FLAG,category",
        " curl/8,1,",
        "GPTBot/1,1,AI Data Scraper",
        '"wget, too",1,',
    ]
    assert (report.n_bots, report.bot_percent, report.status) == (3, 75, "above_limit")
    assert rows(report.categories) == [("AI Data Scraper", 1, 1)]
    assert "at most 2 were expected" in caplog.text


def test_every_category_is_reported_and_stored(spark, tmp_path):
    catalog = RulePack(
        "catalog", [Rule(n, f"^tool{n}$", f"kind {n:03}") for n in range(150)]
    )
    agents = make_agents_df(spark, [f"tool{n}" for n in range(150)])
    report = discover(
        agents, make_ua_keys_df(spark), Ensemble((catalog,)), str(tmp_path)
    )
    stored = spark.read.parquet(f"{report.delta_path}/{CATEGORIES}")
    expected = [(f"kind {n:03}", 1, n + 1) for n in range(150)]
    assert rows(report.categories) == rows(stored) == expected


def test_dataset_with_corrupt_file_is_skipped_entirely(spark, tmp_path):
    hits = [
        hit(dataset=name, user_agent=f"{name}-bot")
        for name in ("shop", "outlet", "market")
    ]
    data_dir = write_warehouse(tmp_path, hits)
    # Synthetic Parquet file, deliberately corrupt.
    (tmp_path / "outlet_hits.parquet" / "later.parquet").write_text(
        "PAR1 and then nothing"
    )
    report = run_discovery(Warehouse(spark, data_dir), f"{tmp_path}/deltas", TOMORROW)
    assert rows(report.delta, "user_agent") == [("market-bot",), ("shop-bot",)]
    assert list(report.skipped_datasets) == ["outlet"]
    assert "later.parquet" in report.skipped_datasets["outlet"]
    statuses = rows(
        scan_datasets(spark, data_dir, ["shop", "outlet"]),
        "dataset",
        "status",
        "n_hits",
    )
    assert statuses == [("outlet", "skipped", None), ("shop", "read", 1)]
    with pytest.raises(LookupError, match="No dataset"):
        run_discovery(
            Warehouse(spark, data_dir),
            f"{tmp_path}/deltas",
            TOMORROW,
            datasets=["outlet"],
        )


@pytest.mark.parametrize(
    ("agent", "dry_run"), [(BROWSER_USER_AGENT, False), ("curl/8", True)]
)
def test_empty_or_dry_run_writes_only_audit_output(spark, tmp_path, agent, dry_run):
    report = discover(
        make_agents_df(spark, [agent]),
        make_ua_keys_df(spark),
        Ensemble(),
        f"{tmp_path}/deltas",
        audit_path=f"{tmp_path}/audit",
        dry_run=dry_run,
    )
    assert report.delta_path is None and report.delta.count() == dry_run
    assert [path.name for path in tmp_path.iterdir()] == ["audit"]


@pytest.mark.parametrize(
    ("n_bots", "status"), [(0, "empty"), (50_000, "ok"), (50_001, "above_limit")]
)
def test_status_and_flag_rate_by_delta_size(spark, n_bots, status):
    bots = spark.range(n_bots).selectExpr(
        "true AS is_bot", "4 AS votes", "'regex' AS detected_by"
    )
    assert summarize_discovery(bots, 4).first().status == status
    assert compute_flag_rate(bots, "is_bot").first() == (
        n_bots,
        n_bots,
        100 if n_bots else 0,
    )


def test_sample_is_deterministic_uniform_and_excludes_bots(spark):
    agents = [f"app {n:03}" for n in range(600)] + ["cubot", "curl/8"]
    classified = classify(make_agents_df(spark, agents))
    sample = rows(sample_unflagged(classified))
    assert sample == rows(
        sample_unflagged(classified.orderBy(F.desc("user_agent")).repartition(5))
    )
    assert sample != rows(sample_unflagged(classified, seed=1))
    assert len(set(sample)) == 30 and {(row[1], row[3]) for row in sample} == {(0, 601)}
    assert 7 <= sum(row[0] < "app 300" for row in sample) <= 23
    small_df = classify(make_agents_df(spark, agents[-2:]))
    assert rows(sample_unflagged(small_df)) == [("cubot", 0, "allowlist", 1)]


def test_rerunning_exclusion_replaces_reporting_table(spark, tmp_path):
    hits = make_hits_df(
        spark, [hit(user_agent=agent) for agent in ("Curl/8 ", "wget", " ", None)]
    )
    write_clean_traffic(hits, make_ua_keys_df(spark), str(tmp_path))
    write_clean_traffic(hits, make_ua_keys_df(spark, "curl/8"), str(tmp_path))
    clean_hits = VersionedFolder(spark, str(tmp_path)).read_latest()
    assert clean_hits.columns == hits.columns
    assert rows(clean_hits, "user_agent") == [(None,), (" ",), ("wget",)]


class TestSchedule:
    RUNS = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1)]
    PUBLISHED = [
        ("tool/1", RUNS[0], "tool/1", ""),
        ("tool/2", RUNS[2], "tool/2", ""),
        ("tool/3", RUNS[2], "tool/3", ""),
    ]

    @pytest.fixture
    def hits(self, spark):
        return make_hits_df(
            spark,
            [
                hit(user_agent="tool/0"),
                hit(user_agent="tool/1"),
                hit(seconds=DAY, user_agent="TOOL/1"),
                # The padded variant wins deduplication but is not classified as a bot, so its
                # key goes undetected until this hit leaves the lookback window.
                hit(user_agent=" tool/2"),
                hit(seconds=DAY, user_agent="tool/2"),
                hit(seconds=DAY, user_agent="tool/3", received_at=START + timedelta(2)),
                hit(user_agent="tool/4", received_at=START + timedelta(2)),
            ],
        )

    def open(self, spark, base_dir):
        entries = make_df(spark, [make_registry_entry(1, "tool/0")], REGISTRY_SCHEMA)
        ensemble = Ensemble((RulePack.of("catalog", ["^tool"]),))
        registry = Registry.seeded(entries, f"{base_dir}/registry")
        return DiscoverySchedule(registry, ensemble, str(base_dir), days=2)

    def test_daily_runs_publish_each_bot_once(self, spark, hits, tmp_path):
        schedule = self.open(spark, tmp_path)
        for run_date in self.RUNS:
            schedule.catch_up(hits, [run_date])
        assert rows(schedule.published()) == self.PUBLISHED
        assert schedule.deltas.versions() == [20240130, 20240201]

        files_before = sorted(tmp_path.rglob("*"))
        self.open(spark, tmp_path).catch_up(hits, self.RUNS)
        assert sorted(tmp_path.rglob("*")) == files_before

    def test_runs_until_includes_missed_runs(self, spark, hits, tmp_path):
        schedule = self.open(spark, tmp_path)
        schedule.catch_up(hits, schedule.runs_until(self.RUNS[0]))
        assert schedule.runs_until(self.RUNS[2]) == self.RUNS[1:]

    @pytest.mark.parametrize("first_resumed", [0, 1])
    def test_recovers_from_interrupt_before_registry_update(
        self, spark, hits, tmp_path, first_resumed
    ):
        def raise_interrupt(bots):
            raise KeyboardInterrupt

        interrupted = self.open(spark, tmp_path)
        interrupted.registry.add = raise_interrupt
        with pytest.raises(KeyboardInterrupt):
            interrupted.catch_up(hits, self.RUNS)
        assert interrupted.deltas.versions() == [20240130]

        resumed = self.open(spark, tmp_path)
        resumed.catch_up(hits, self.RUNS[first_resumed:])
        assert rows(resumed.published()) == self.PUBLISHED
        assert rows(resumed.registry.additions(), "ua_key") == [
            row[:1] for row in self.PUBLISHED
        ]
