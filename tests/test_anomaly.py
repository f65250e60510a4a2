from math import log

import numpy as np
import pytest

from tests.builders import make_df, rows
from tests.compare import LARGE_SCALE_CONF
from trafficsift.jobs.baseline import save_baseline, score_with_baseline
from trafficsift.operators import anomaly
from trafficsift.operators.anomaly import (
    IS_ANOMALY,
    SCORE,
    compute_ecod_scores,
    flag_anomalies,
)
from trafficsift.session import configured


def make_single_feature_df(spark, values):
    return make_df(spark, enumerate(values), "id int, x double")


def collect_ordered_by_id(df, column):
    return [value for _, value in rows(df, "id", column)]


def brute_force_scores(matrix):
    left_tail = -np.log((matrix[None] <= matrix[:, None]).mean(axis=1))
    right_tail = -np.log((matrix[None] >= matrix[:, None]).mean(axis=1))
    is_left_skewed = ((matrix - matrix.mean(axis=0)) ** 3).sum(axis=0) < -1e-9
    sums = [
        terms.sum(axis=1)
        for terms in (
            left_tail,
            right_tail,
            np.where(is_left_skewed, left_tail, right_tail),
        )
    ]
    return np.max(sums, axis=0)


def test_ties_count_in_both_tails(spark):
    scored_df = compute_ecod_scores(make_single_feature_df(spark, [1, 2, 2, 9]), ["x"])
    assert collect_ordered_by_id(scored_df, SCORE) == pytest.approx(
        [log(4), log(4 / 3), log(4 / 3), log(4)], abs=1e-6
    )


def test_scores_match_brute_force_and_are_scale_invariant(spark, monkeypatch):
    rng = np.random.default_rng(7)
    skewed_features = [rng.lognormal(size=200), -rng.poisson(1, 200)]
    matrix = np.column_stack([*skewed_features, np.arange(200) % 2, np.full(200, 0.1)])
    rescaled_rows = [
        (row_id, *row) for row_id, row in enumerate((matrix * 3 + 5).tolist())
    ]
    df = make_df(spark, rescaled_rows, "id int, a double, b double, c double, d double")
    monkeypatch.setattr(anomaly, "MAX_BROADCAST_VALUES", 10)
    with configured(spark, LARGE_SCALE_CONF):
        scores = collect_ordered_by_id(compute_ecod_scores(df, list("abcd")), SCORE)
    assert scores == pytest.approx(brute_force_scores(matrix), abs=1e-6)


def test_missing_values_are_treated_as_zero(spark):
    scores = collect_ordered_by_id(
        compute_ecod_scores(
            make_single_feature_df(spark, [None, float("nan"), 0, -0.0, 5]), ["x"]
        ),
        SCORE,
    )
    assert len(set(scores[:4])) == 1 and scores[4] > scores[0]


@pytest.mark.parametrize(
    ("scores", "n_flagged"), [([0.1] * 70, 0), (range(51), 1), (range(100), 2), ([], 0)]
)
def test_only_scores_strictly_above_the_threshold_are_flagged(spark, scores, n_flagged):
    flagged_df = flag_anomalies(
        make_single_feature_df(spark, scores).withColumnRenamed("x", SCORE)
    )
    assert sum(collect_ordered_by_id(flagged_df, IS_ANOMALY)) == n_flagged


def test_spike_in_new_sessions_does_not_change_baseline(spark, tmp_path):
    save_baseline(
        make_single_feature_df(spark, [1, 2, 2, 9]), f"{tmp_path}/baseline", ["x"]
    )
    scored_df = score_with_baseline(
        make_single_feature_df(spark, [2, 5] + [99] * 50), f"{tmp_path}/baseline"
    )
    assert collect_ordered_by_id(scored_df, SCORE) == pytest.approx(
        [log(5 / 4), log(5 / 2)] + [log(5)] * 50, abs=1e-6
    )
    assert collect_ordered_by_id(scored_df, IS_ANOMALY) == [0, 0] + [1] * 50


def test_empty_baseline_flags_no_anomalies(spark, tmp_path):
    save_baseline(make_single_feature_df(spark, []), f"{tmp_path}/baseline", ["x"])
    scored_df = score_with_baseline(
        make_single_feature_df(spark, [3]), f"{tmp_path}/baseline"
    )
    assert rows(scored_df, SCORE, IS_ANOMALY) == [(0, 0)]
