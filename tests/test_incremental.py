import random

import pytest

from tests.builders import DAY, at, hit, make_hits_df, make_ua_keys_df, rows
from trafficsift import Ensemble, exclude_registered, session_rollup
from trafficsift.jobs import restatement
from trafficsift.jobs.incremental import SessionTable, VerdictTable
from trafficsift.jobs.restatement import CleanTrafficTable
from trafficsift.operators import spans
from trafficsift.operators.sessions import ROLLUP_COLUMNS


def test_stored_agents_are_not_reclassified_and_loads_are_idempotent(spark, tmp_path):
    first_batch = make_hits_df(spark, [hit(user_agent="curl/8"), hit(user_agent=None)])
    second_batch = make_hits_df(
        spark, [hit(seconds=9, user_agent=agent) for agent in ("curl/8", "wget")]
    )
    VerdictTable(spark, str(tmp_path), Ensemble()).apply(1, first_batch)
    strict_table = VerdictTable(spark, str(tmp_path), Ensemble(min_votes=2))
    for load_no, hits in [(3, second_batch), (3, second_batch), (1, first_batch)]:
        strict_table.apply(load_no, hits)
    strict_table.compact()
    assert rows(strict_table.read()) == [
        ("curl/8", True, 1, "regex", "", 1, 2, at(9)),
        ("wget", False, 1, "regex", "", 3, 1, at(9)),
    ]
    with pytest.raises(ValueError, match="after load 3"):
        strict_table.apply(2, second_batch)


def test_late_hits_merge_and_extend_stored_sessions(spark, tmp_path, monkeypatch):
    initial_hits = [
        hit("united", -1800),
        hit("united", 1800),
        hit("preceded", DAY),
        hit("idle", 0),
    ]
    initial_hits += [
        hit("extended", -1, page_url="/a"),
        hit("inside", 0),
        hit("inside", 10),
    ]
    late_hits = [
        hit("united", 0),
        hit("preceded", DAY - 1800),
        hit("extended", 5),
        hit("inside", 5),
    ]
    table = SessionTable(spark, str(tmp_path))
    table.apply(1, make_hits_df(spark, initial_hits))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(spans, "count_pages", lambda *_: 1 / 0)
        table.apply(2, make_hits_df(spark, late_hits))
    assert table.read().count() == 6

    table.apply(2, make_hits_df(spark, late_hits))
    table.apply(2, make_hits_df(spark, late_hits))
    columns = ("visitor_id", "session_start", "n_hits", "unique_pages", "last_load")
    assert rows(table.read(), *columns) == [
        ("extended", at(-1), 2, 2, 2),
        ("idle", at(0), 1, 1, 1),
        ("inside", at(0), 3, 1, 2),
        ("preceded", at(DAY - 1800), 2, 1, 2),
        ("united", at(-1800), 3, 1, 2),
    ]


def test_session_table_matches_full_rollup_after_each_load(spark, tmp_path):
    rng = random.Random(5)

    def make_random_hit():
        seconds = rng.randrange(-20, 20) * 90 * DAY + rng.uniform(-4000, 4000)
        return hit(
            rng.choice(["a", "", None]),
            seconds,
            page_url=rng.choice(["/a", "/b", None]),
        )

    table = SessionTable(spark, str(tmp_path))
    loaded_hits = []
    for load_no, batch_size in enumerate([150, 0, 150, 40], 1):
        hits = [make_random_hit() for _ in range(batch_size)]
        table.apply(load_no, make_hits_df(spark, hits))
        if load_no == 3:
            table.compact()
        loaded_hits += hits
        expected = session_rollup(make_hits_df(spark, loaded_hits))
        assert rows(table.read(), *ROLLUP_COLUMNS) == rows(expected, *ROLLUP_COLUMNS)


def test_load_writes_only_agents_in_its_batch(spark, tmp_path):
    table = VerdictTable(spark, str(tmp_path), Ensemble())
    table.apply(1, make_hits_df(spark, [hit(user_agent=f"bot {n}") for n in range(50)]))
    table.compact()
    table.apply(2, make_hits_df(spark, [hit(user_agent="bot 7")]))
    assert spark.read.parquet(f"{tmp_path}/loads/version=2/agents").count() == 1
    stored = rows(table.read(), "n_hits", "is_bot", "first_load")
    assert stored == [(1, True, 1)] * 49 + [(2, True, 1)]


def test_late_hits_across_all_days_reprocess_only_affected_visitors(
    spark, tmp_path, monkeypatch
):
    table = SessionTable(spark, str(tmp_path))
    number_spans = spans.number_spans
    input_counts = []
    table.apply(
        1, make_hits_df(spark, [hit(f"v{n}", n % 10 * DAY) for n in range(300)])
    )

    def number_spans_spy(spans_df, gap):
        input_counts.append(spans_df.count())
        return number_spans(spans_df, gap)

    monkeypatch.setattr(spans, "number_spans", number_spans_spy)
    table.apply(
        2, make_hits_df(spark, [hit(f"v{n}", n * DAY + 1) for n in range(10)] * 3)
    )
    assert (
        input_counts == [20]
        and rows(table.read(), "n_hits") == [(1,)] * 290 + [(4,)] * 10
    )


def test_clean_traffic_reflects_registry_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    agents_by_day = {0: "Old", 1: "late", 2: None, 3: "late "}
    initial_hits = [
        hit(seconds=day * DAY, user_agent=agent) for day, agent in agents_by_day.items()
    ] * 2
    loads = [
        (initial_hits, ["old"]),
        ([hit(seconds=3 * DAY)], ["old", "late"]),
        ([], ["late"]),
    ]
    loaded_hits = []
    for load_no, (hits, keys) in enumerate(loads, 1):
        table = CleanTrafficTable(spark, str(tmp_path))
        known_keys = make_ua_keys_df(spark, *keys)
        table.apply(load_no, make_hits_df(spark, hits), known_keys)
        table.apply(load_no, make_hits_df(spark, hits), known_keys)
        loaded_hits += hits
        assert rows(table.read()) == rows(
            exclude_registered(make_hits_df(spark, loaded_hits), known_keys)
        )
    written_partitions = [
        list(tmp_path.glob(f"loads/version={n}/hits/received_day=*")) for n in (1, 2, 3)
    ]
    assert list(map(len, written_partitions)) == [4, 2, 1]
    totals = (
        table.history()
        .groupBy("load_no")
        .sum("n_clean_hits", "n_removed", "n_restored")
    )
    assert rows(totals) == [(1, 6, 0, 0), (2, 3, 4, 0), (3, 5, 0, 2)]


def test_stored_hits_are_not_rejoined_to_full_registry(spark, tmp_path, monkeypatch):
    joined_counts = []
    mark_registered = restatement.mark_registered

    def mark_registered_spy(df, *args, **kwargs):
        if "hit_id" in df.columns:
            joined_counts.append(df.count())
        return mark_registered(df, *args, **kwargs)

    monkeypatch.setattr(restatement, "mark_registered", mark_registered_spy)
    initial_hits = [
        hit(user_agent=agent) for agent in ("Old ", "Withdrawn", "LATE", "app", None)
    ]
    table = CleanTrafficTable(spark, str(tmp_path))
    table.apply(
        1, make_hits_df(spark, initial_hits), make_ua_keys_df(spark, "old", "withdrawn")
    )
    table.apply(
        2,
        make_hits_df(spark, [hit(user_agent="late")]),
        make_ua_keys_df(spark, "old", "late"),
    )
    assert rows(table.read(), "user_agent") == [(None,), ("Withdrawn",), ("app",)]
    assert joined_counts == [5, 1]
