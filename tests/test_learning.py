import random
from pathlib import Path

import pandas as pd
import pytest

from tests.builders import (
    REVIEWS_SCHEMA,
    START,
    at,
    make_registry_entry,
    make_df,
    hit,
    rows,
    write_warehouse,
)
from tests.compare import LARGE_SCALE_CONF
from trafficsift import Warehouse, run_review
from trafficsift.operators import learning, quality
from trafficsift.operators.features import LABEL, correct_labels
from trafficsift.operators.learning import PROBABILITY, Boosting
from trafficsift.session import configured


def make_labelled_sessions(spark, n_unlabeled, n_known):
    sessions = [(f"s_{n}", int(n < n_known)) for n in range(n_known + n_unlabeled)]
    return make_df(spark, sessions, f"session_id string, {LABEL} int")


def test_stratified_split_is_exact_per_class_and_independent_of_partitioning(spark):
    sessions = make_labelled_sessions(spark, 203, 14)
    split = rows(learning.stratified_split(sessions))
    with configured(spark, LARGE_SCALE_CONF):
        assert rows(learning.stratified_split(sessions.repartition(3))) == split
    assert [sum(row[1:3] == (label, True) for row in split) for label in (0, 1)] == [
        40,
        2,
    ]
    assert {(row[1], row[3]) for row in split} == {(0, 1), (1, 163 / 12)}
    assert rows(learning.stratified_split(sessions, seed=1)) != split


@pytest.mark.parametrize("sizes", [(9, 0), (0, 9), (0, 0)])
def test_training_without_both_classes_raises(spark, sizes):
    split = learning.stratified_split(make_labelled_sessions(spark, *sizes)).selectExpr(
        "*", "1 AS x"
    )
    with pytest.raises(
        learning.SingleClassError, match="both known bots and other sessions"
    ):
        learning.train(split, ["x"])


def test_holdout_rows_do_not_leak_into_training(spark):
    train_rows = [(f"a{n}", n % 2, n % 2, False, 1.0) for n in range(10)]
    flipped_test_rows = [(f"b{n}", n % 2, 1 - n % 2, True, 1.0) for n in range(100)]
    schema = (
        f"session_id string, x int, {LABEL} int, is_test boolean, class_weight double"
    )
    split = make_df(spark, train_rows + flipped_test_rows, schema)
    scored = learning.train(split, ["x"], boosting=Boosting(n_trees=2)).score(split)
    assert all(
        (probability > 0.5) == x for x, probability in rows(scored, "x", PROBABILITY)
    )


def test_training_is_independent_of_input_partitioning(spark):
    noisy_sessions = make_labelled_sessions(spark, 300, 60).selectExpr(
        "*", f"hash(session_id) % 50 + 30 * {LABEL} AS x"
    )
    split = learning.stratified_split(noisy_sessions)
    original_scores, repartitioned_scores = (
        rows(learning.train(df, ["x"], boosting=Boosting(n_trees=3)).score(split))
        for df in (split, split.repartition(5))
    )
    assert original_scores == repartitioned_scores


def make_weighted_df(spark, x_expr):
    return spark.range(3000).selectExpr(
        "string(id) AS session_id",
        f"{x_expr} AS x",
        "nullif(id % 3, 0) AS y",
        "7 AS constant",
        f"int(pmod(hash(id), 40) < id % 20 + 5 * (id % 3)) AS {LABEL}",
        "false AS is_test",
        f"1D + 2 * {LABEL} AS class_weight",
    )


def test_merged_and_unmerged_rows_train_equivalent_models(spark, monkeypatch, tmp_path):
    example_counts = []
    fit = learning.GBTClassifier.fit

    def fit_spy(estimator, examples):
        example_counts.append(examples.count())
        return fit(estimator, examples)

    monkeypatch.setattr(learning.GBTClassifier, "fit", fit_spy)
    split = make_weighted_df(spark, "id % 20 - 5")
    features = ["x", "y", "constant"]
    unmerged_model = learning.train(split, features, boosting=Boosting(n_trees=3))
    monkeypatch.setattr(learning, "_MAX_UNMERGED_ROWS", 0)
    learning.train(split, features, boosting=Boosting(n_trees=3)).save(
        spark, str(tmp_path)
    )
    merged_model = learning.BotModel.load(str(tmp_path))
    expected, actual = (
        dict(rows(model.score(split), "session_id", PROBABILITY))
        for model in (unmerged_model, merged_model)
    )
    assert example_counts[0] == 3000 and example_counts[1] <= 20 * 3 * 2
    assert actual == pytest.approx(expected)
    assert merged_model.features == features
    assert merged_model.importances() == pytest.approx(unmerged_model.importances())


def test_continuous_feature_bins_have_similar_total_weight(spark):
    split = make_weighted_df(spark, "exp(id / 200)")
    binned = learning._fit_bucketizer(split, ["x"]).transform(split)
    weights = [
        weight for _, weight in binned.groupBy("_bin_0").sum("class_weight").collect()
    ]
    assert len(weights) == 32 and max(weights) < 1.1 * min(weights)


def test_auc_metrics_group_tied_scores(spark):
    points = [("g", 3, 1), ("g", 2, 1), ("g", 2, 0), ("g", 1, 0), ("no positive", 1, 0)]
    df = make_df(spark, points, f"name string, score int, {LABEL} int")
    assert rows(quality.compute_auc_metrics(df, "name", "score")) == [
        ("g", 4, 2, 0.875, pytest.approx(0.5 + 5 / 12), pytest.approx(1 / 12 + 5 / 24)),
        ("no positive", 1, 0, None, None, None),
    ]


def test_latest_conclusive_review_overrides_registry_label(spark):
    sessions = make_df(
        spark, [("a", 1), ("b", 0), ("c", 1)], f"visitor_id string, {LABEL} int"
    )
    reviews = [(1, "a", "bot", 0), (2, "a", " Human ", 0), (3, "a", "unsure", 9)]
    reviews += [
        (5, "b", "BOT", 5),
        (6, "b", "human", 4),
        (7, None, "human", 0),
        (8, "c", None, 0),
    ]
    reviews = make_df(
        spark, [(*review[:3], at(review[3])) for review in reviews], REVIEWS_SCHEMA
    )
    assert rows(
        correct_labels(sessions, reviews), "visitor_id", "label", "label_source"
    ) == [
        ("a", 0, "review"),
        ("b", 1, "review"),
        ("c", 1, "registry"),
    ]


def test_review_queue_contains_only_unlabeled_sessions_above_a_threshold(spark):
    cases = [
        ("level", 0, 0, 0.7),
        ("known", 1, 1, 0.99),
        ("odd", 0, 1, 0.1),
        ("bot", 0, 0, 0.8),
    ]
    schema = (
        f"session_id string, {LABEL} int, ecod_is_anomaly int, {PROBABILITY} double"
    )
    queue = learning.build_review_queue(
        learning.flag_for_review(make_df(spark, cases, schema))
    )
    assert [row.session_id for row in queue.collect()] == ["bot", "odd"]


def test_review_file_includes_bots_with_spoofed_user_agents(spark, tmp_path):
    rng = random.Random(8)
    hits = [
        hit(f"person{n}", step * rng.uniform(20, 90), referrer="r", event_type="click")
        for n in range(150)
        for step in range(rng.randint(1, 5))
    ]
    for prefix, n_visitors, agent in [
        ("declared", 25, "curl/8"),
        ("disguised", 4, "Browser/1"),
    ]:
        hits += [
            hit(f"{prefix}{n}", step * 0.4, user_agent=agent, page_url=f"/{step}")
            for n in range(n_visitors)
            for step in range(20 + n % 4)
        ]
    hits += [hit("slow", step * 1700, referrer="r") for step in range(8)]
    data_dir = write_warehouse(
        tmp_path / "data", hits, bot_registry=[make_registry_entry(1, "curl/8")]
    )
    files_before = sorted(Path(data_dir).rglob("*"))

    report = run_review(
        Warehouse(spark, data_dir),
        f"{tmp_path}/review",
        START.date(),
        boosting=Boosting(n_trees=5),
    )
    review = pd.concat(map(pd.read_csv, sorted(Path(report.review_path).glob("*.csv"))))
    assert list(review.columns) == report.sessions.columns
    assert sorted(review.session_id[:4]) == [f"disguised{n}_1" for n in range(4)]
    assert review[PROBABILITY].is_monotonic_decreasing and not review[LABEL].any()
    assert (report.n_sessions, report.n_flagged) == (180, len(review))
    assert (report.n_suspicious_durations, report.label_percent) == (1, 100 * 25 / 180)
    assert sorted(Path(data_dir).rglob("*")) == files_before
