"""CSV ingestion and registry maintenance tests. Malformed lines are synthetic and intentional."""

import pytest

from tests.builders import (
    LINES_SCHEMA,
    REGISTRY_SCHEMA,
    make_agents_df,
    at,
    make_registry_entry,
    make_line_rows,
    make_df,
    rows,
)
from trafficsift import Ensemble, Registry, Rule, classify
from trafficsift.jobs.csv_intake import (
    classify_agent_files,
    import_pattern_file,
    read_rule_table,
)
from trafficsift.jobs.registry_upkeep import backfill_categories, merge_deltas
from trafficsift.operators.rules import load_packs
from trafficsift.sources.csv_files import DELTA_LAYOUT


def make_lines_df(spark, files):
    return make_df(spark, make_line_rows(files), LINES_SCHEMA)


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


def test_each_agent_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": [
            "\ufeffua,id",
            "curl/8,1",
            "curl/8,1\r",
            "NA,2",
            ",3",
            "",
            'x"y,4',
            "a,b,c",
        ],
        "b.csv": ["id,source,ua", '5,edge," "'],
        "c.csv": ["id", "6"],
    }
    report = classify_agent_files(
        make_lines_df(spark, files), Ensemble(), "ua", f"{tmp_path}/out"
    )
    assert rows(report.verdicts, "user_agent", "is_bot") == [
        (" ", False),
        ("NA", False),
        ("curl/8", True),
        ("curl/8", True),
    ]
    assert (report.n_flagged, report.n_agents, report.percent, report.n_set_aside) == (
        2,
        4,
        50,
        4,
    )
    assert rows(report.set_aside, "line_text") == [
        ("",),
        ("6",),
        ("a,b,c",),
        ('x"y,4',),
    ]


def test_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="'agent'"):
        classify_agent_files(
            make_lines_df(spark, {"a.csv": ["ua", "x"]}), Ensemble(), "agent"
        )


def test_pattern_import_preserves_order_and_quarantines_invalid_lines(spark, tmp_path):
    release = [
        "n,regex_pattern\r",
        "7, edge \r",
        r'2,"a, \/"',
        "3,",
        "4,(",
        "x,y",
        "5,a,b",
        "6,*a",
    ]
    import_pattern_file(
        make_lines_df(spark, {"next.csv": release}), "pack", f"{tmp_path}/next"
    )
    packs = load_packs(read_rule_table(spark, f"{tmp_path}/next"))
    assert packs["pack"].rules == (Rule(1, " edge "), Rule(2, r"a, \/"))
    quarantine = spark.read.parquet(f"{tmp_path}/next/version=0/quarantine")
    assert rows(quarantine, "line_no", "status") == [
        (4, "empty"),
        (5, "invalid"),
        (6, "malformed"),
        (7, "malformed"),
        (8, "invalid"),
    ]


def test_classification_uses_categories_from_latest_release(spark, tmp_path):
    old_release = ["n,regex_pattern", "1,gptbot"]
    new_release = [
        "n,regex_pattern,category\r",
        "1,gptbot,AI Data Scraper",
        '2,-User,"AI, too"',
        "3,x",
    ]
    for release in (old_release, new_release):
        import_pattern_file(
            make_lines_df(spark, {"a.csv": release}), "catalog", str(tmp_path)
        )
    ensemble = Ensemble.from_rules(read_rule_table(spark, str(tmp_path)))
    verdicts = classify(
        make_agents_df(spark, ["ChatGPT-User/1.0", "GPTBot/1.0", "x"]), ensemble
    )
    assert rows(verdicts, "user_agent", "is_bot", "category") == [
        ("ChatGPT-User/1.0", True, "AI, too"),
        ("GPTBot/1.0", True, "AI Data Scraper"),
        ("x", False, ""),
    ]


def test_merging_deltas_registers_each_new_key_once(spark, tmp_path):
    seed_entries = make_df(
        spark,
        [make_registry_entry(5, " Known/1"), make_registry_entry(9, None)],
        REGISTRY_SCHEMA,
    )
    registry = Registry.seeded(seed_entries, f"{tmp_path}/registry")
    uploads = {
        "first.csv": [
            DELTA_LAYOUT.header + "\r",
            'New/1,"1",',
            "known/1,1,X",
            "a,0,",
            " ,1,",
            "a,1",
        ],
        "second.csv": [DELTA_LAYOUT.header, "NEW/1,1,Later", '"b, c",1,Probe'],
        "drifted.csv": ["User_agent,BOT_FLAG,kind", "d,1,"],
        "writing.csv.tmp": [DELTA_LAYOUT.header, "e,1,"],
    }
    rejected = merge_deltas(
        make_lines_df(spark, uploads), registry, f"{tmp_path}/quarantine"
    )
    assert rows(rejected, "reason", "line_text") == [
        ("bad_flag", "a,0,"),
        ("blank_agent", " ,1,"),
        ("header_drift", "d,1,"),
        ("malformed", "a,1"),
    ]
    assert rows(registry.additions()) == [
        ("b, c", "b, c", 1, "Probe", at(1)),
        ("new/1", "New/1", 1, "", at(0)),
    ]
    entries = registry.entries()
    assert (
        entries.schema == seed_entries.schema
        and seed_entries.exceptAll(entries).isEmpty()
    )
    assert len(set(rows(entries, "entry_id"))) == 4

    files_before = list_parquet_files(tmp_path / "registry")
    reopened = Registry.seeded(seed_entries, f"{tmp_path}/registry")
    merge_deltas(make_lines_df(spark, uploads), reopened, f"{tmp_path}/quarantine")
    assert list_parquet_files(tmp_path / "registry") == files_before


def test_backfill_fills_only_missing_categories_and_is_idempotent(spark, tmp_path):
    seed_entries = [
        make_registry_entry(1, "GPTBot/1"),
        make_registry_entry(1, "GPTBot/1"),
        make_registry_entry(2, "GPTBot/2", ""),
        make_registry_entry(3, "GPTBot/3", "Stale"),
        make_registry_entry(4, "curl/8"),
        (5, None, None),
    ]
    registry = Registry.seeded(
        make_df(spark, seed_entries, REGISTRY_SCHEMA), str(tmp_path)
    )
    snapshot = registry.entries()
    assert backfill_categories(registry, Ensemble()) == 2
    assert rows(registry.entries(), "entry_id", "ns.bot.category") == [
        (1, "AI Data Scraper"),
        (2, "AI Data Scraper"),
        (3, "Stale"),
        (4, None),
        (5, None),
    ]
    assert snapshot.count() == len(seed_entries)

    files_before = list_parquet_files(tmp_path)
    assert backfill_categories(registry, Ensemble()) == 0
    assert list_parquet_files(tmp_path) == files_before
