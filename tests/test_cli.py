import pytest

from tests.builders import (
    BROWSER_USER_AGENT,
    START,
    make_registry_entry,
    make_df,
    hit,
    rows,
    write_warehouse,
)
from trafficsift import Warehouse, cli
from trafficsift.jobs.restatement import CleanTrafficTable
from trafficsift.operators.learning import Boosting, train
from trafficsift.plans.common import load_training_sessions
from trafficsift.sources.csv_files import AUDIT_LAYOUT, DELTA_LAYOUT

RUN_DATE_ARG = "--run-date 2024-01-31"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def data(tmp_path):
    hits = [
        hit(agent, user_agent=agent)
        for agent in ("curl/8", "wget", "Tool/1", BROWSER_USER_AGENT)
    ]
    return write_warehouse(
        tmp_path / "data",
        [*hits, hit(dataset="outlet", user_agent="outlet-bot")],
        bot_registry=[make_registry_entry(1, "wget")],
        bot_rules=[("catalog", 1, "^tool", "Probe")],
    )


def run(command_line: str) -> int:
    return cli.main(command_line.split())


def test_discover(spark, data, tmp_path):
    options = (
        f"--datasets SHOP,gone --registry bot_reg --audit-out {tmp_path}/audit --days 2"
    )
    for version in (0, 1):
        assert (
            run(
                f"discover --data {data} {RUN_DATE_ARG} --output {tmp_path}/out {options}"
            )
            == 0
        )
        delta_df = DELTA_LAYOUT.read(spark, f"{tmp_path}/out/version={version}")
        assert rows(delta_df) == [("Tool/1", 1, "Probe"), ("curl/8", 1, "")]
        assert AUDIT_LAYOUT.read_latest(spark, f"{tmp_path}/audit").count() == 3


def test_dry_run_prints_delta_without_writing(data, tmp_path, capsys):
    assert (
        run(f"discover --data {data} {RUN_DATE_ARG} --output {tmp_path}/out --dry-run")
        == 0
    )
    assert "outlet-bot" in capsys.readouterr().out and not (tmp_path / "out").exists()


def test_reports_run_on_catalog_with_custom_names(spark, data, tmp_path, capsys):
    spark.sql("CREATE DATABASE tenant")
    for target_table, source_table in (
        ("blog_web", "shop_hits"),
        ("known", "bot_registry"),
    ):
        renamed_df = spark.read.parquet(
            f"{data}/{source_table}.parquet"
        ).withColumnRenamed("ns", "acme")
        renamed_df.write.saveAsTable(f"tenant.{target_table}")
    options = "--database tenant --namespace acme --datasets blog --suffix _web --registry known"
    assert run(f"query label_sessions {options} --output {tmp_path}/q") == 0
    known_bots_df = spark.read.parquet(f"{tmp_path}/q").where("known_bot_by_ua = 1")
    assert rows(known_bots_df, "session_id") == [("wget_1",)]
    assert (
        run(f"query registry_keys {options}")
        == run(f"query scan_datasets {options}")
        == 0
    )
    assert "blog" in capsys.readouterr().out

    assert (
        run(f"explore {options} {RUN_DATE_ARG} --rules builtin --output {tmp_path}/e")
        == 0
    )
    sections_df = spark.read.parquet(f"{tmp_path}/e/sections/version=0")
    assert rows(sections_df) == [
        ("delta", 1, "curl/8", None, None, "", None),
        ("disputed", 1, "curl/8", 1, "regex", "", None),
        ("voters", 1, None, None, "regex", None, 1),
    ]


def test_restate_does_not_duplicate_hits_across_runs(spark, data, tmp_path):
    for day in (30, 31, 31):
        assert (
            run(f"restate --data {data} --run-date 2024-01-{day} --output {tmp_path}/t")
            == 0
        )
    assert CleanTrafficTable(spark, f"{tmp_path}/t").read().count() == 4


@pytest.mark.parametrize(
    "mistake",
    [
        "--days 0",
        "--datasets a-b",
        "--datasets gone",
        "--registry bot_r",
        "--field ts=nowhere",
    ],
)
def test_failed_run_exits_with_error_and_writes_no_output(data, tmp_path, mistake):
    assert run(f"discover --data {data} --output {tmp_path}/out {mistake}") == 1
    assert not (tmp_path / "out").exists()


def test_schedule_merge_and_exclude_share_a_writable_registry(spark, data, tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "a.csv").write_text(
        f"{DELTA_LAYOUT.header}\ntool/1,1,\nbad line\n"
    )
    common_options = f"--data {data} --store {tmp_path}/registry"
    assert (
        run(
            f"schedule {common_options} {RUN_DATE_ARG} --rules builtin --output {tmp_path}/s"
        )
        == 0
    )
    assert (
        run(
            f"merge {common_options} --input {tmp_path}/uploads --quarantine {tmp_path}/refused"
        )
        == 0
    )
    assert (
        run(
            f"exclude --data {data} --registry {tmp_path}/registry --output {tmp_path}/c"
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/c"), "user_agent") == [
        (BROWSER_USER_AGENT,)
    ]


def test_classify_csv_uses_imported_rules(spark, tmp_path):
    (tmp_path / "p.csv").write_text("n,regex_pattern\r\n1,^tool\r\n")
    (tmp_path / "log.csv").write_text('id,ua\n1,"Tool, curl/8"\n2,Tool/2\n')
    assert (
        run(
            f"import-rules --input {tmp_path}/p.csv --detector own --output {tmp_path}/p"
        )
        == 0
    )
    options = f"--column ua --min-votes 2 --rules {tmp_path}/p --output {tmp_path}/out"
    assert run(f"classify-csv --input {tmp_path}/log.csv {options}") == 0
    assert rows(AUDIT_LAYOUT.read_latest(spark, f"{tmp_path}/out")) == [
        ("Tool, curl/8", True, 2, "own,regex", ""),
        ("Tool/2", False, 1, "own", ""),
    ]


def test_review(spark, data, tmp_path):
    options = f"{RUN_DATE_ARG} --days 2 --session-gap 600 --cutoff 0.1 --trees 2"
    assert run(f"review --data {data} --output {tmp_path}/out {options}") == 0
    assert spark.read.csv(f"{tmp_path}/out/version=0", header=True).count() == 3
    assert (
        run(f"review --data {data} --output {tmp_path}/out {options} --dataset outlet")
        == 1
    )

    model = train(
        load_training_sessions(Warehouse(spark, data)), boosting=Boosting(n_trees=2)
    )
    for _ in range(2):
        model.save(spark, f"{tmp_path}/model")
    options += (
        f" --dataset outlet --model {tmp_path}/model --outlier-score per_feature_score"
    )
    assert run(f"review --data {data} --output {tmp_path}/out {options}") == 0
    assert (
        "per_feature_score"
        in spark.read.csv(f"{tmp_path}/out/version=1", header=True).columns
    )


def test_discover_requires_only_timestamp_and_user_agent(spark, data, tmp_path):
    blog_df = make_df(
        spark, [(START, {"ua": "curl/9"})], "seen timestamp, web struct<ua: string>"
    )
    blog_df.write.parquet(f"{data}/blog_log.parquet")
    options = "--datasets blog --suffix _log --field ts=seen --field user_agent=web.ua"
    options += " --header a,b,c"
    assert (
        run(f"discover --data {data} {RUN_DATE_ARG} --output {tmp_path}/o {options}")
        == 0
    )
    [output_file] = (tmp_path / "o").rglob("*.csv")
    assert output_file.read_text() == "a,b,c\ncurl/9,1,\n"


def test_stream(spark, data, tmp_path):
    assert (
        run(f"stream tag --data {data} --datasets outlet --output {tmp_path}/out") == 0
    )
    tagged_df = spark.read.parquet(f"{tmp_path}/out/hits")
    assert rows(tagged_df, "user_agent", "is_bot") == [("outlet-bot", True)]
    assert run(f"stream score --data {data} --output {tmp_path}/out") == 1


def test_query(data, capsys):
    assert run(f"query new_user_agents --data {data}") == 0
    assert "curl/8" in capsys.readouterr().out
    assert run(f"query new_user_agents --data {data} --run-date 2025-01-01") == 0
    assert "curl/8" not in capsys.readouterr().out
