"""Quality tests for the full-size classifier. Most share one model trained on the main site."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import rows
from tests.compare import assert_matches_sql, run_sql
from tests.test_anomaly import brute_force_scores
from trafficsift import Warehouse, session_features, session_rollup
from trafficsift.operators.features import FEATURES, LABEL
from trafficsift.operators.learning import PROBABILITY, Boosting, BotModel, train
from trafficsift.operators.signals import EXTENDED_FEATURES
from trafficsift.plans import anomalies_sql, models, sessions_sql, streams
from trafficsift.plans.common import load_training_sessions
from trafficsift.plans.common_sql import (
    HITS,
    KNOWN_BOTS,
    LABELS,
    REVIEW_VERDICTS,
    sessions,
)
from trafficsift.streaming.sessions import read_review_candidates
from trafficsift.streaming.timeliness import filter_on_time_hits


def roc_auc(scores, labels):
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def assert_valid_model(scored, features=FEATURES, label=LABEL):
    feature_aucs = [roc_auc(scored[name], scored[label]) for name in features]
    min_auc = max(0.85, *feature_aucs, *(1 - auc for auc in feature_aucs))
    assert roc_auc(scored[PROBABILITY], scored[label]) >= min_auc
    assert scored[PROBABILITY][scored[label] == 1].mean() > 0.6
    assert scored[PROBABILITY].between(0, 1).all()
    assert scored.groupby(list(features))[PROBABILITY].nunique().max() == 1


def assert_outliers_equal_brute_force(scored):
    scores = brute_force_scores(scored[list(FEATURES)].to_numpy(float)).round(6)
    assert scored.ecod_score.to_numpy() == pytest.approx(scores, abs=2e-6)
    assert (scored.ecod_is_anomaly == (scores > np.quantile(scores, 0.98))).all()


def assert_review_file_matches_flagged(scored, output_dir):
    is_suspicious = (scored.ecod_is_anomaly == 1) | (scored[PROBABILITY] > 0.7)
    assert (
        scored.flagged_behavioral_bot == (is_suspicious & (scored[LABEL] == 0))
    ).all()
    review = pd.concat(map(pd.read_csv, sorted(output_dir.rglob("*.csv"))))
    assert sorted(review.session_id) == sorted(
        scored.session_id[scored.flagged_behavioral_bot]
    )
    assert review[PROBABILITY].is_monotonic_decreasing


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models") / "shop")


@pytest.fixture(scope="module", autouse=True)
def scored(spark, tables, model_path):
    features = run_sql(sessions_sql.SESSION_FEATURES, tables).to_pandas()
    return models.train_pu_model(spark, tables, model_path).toPandas().merge(features)


def test_saved_model_preserves_hyperparameters_and_feature_order(model_path):
    model = BotModel.load(model_path)
    gbt_model = model.stages.stages[-1]
    assert model.features == list(FEATURES)
    assert (
        gbt_model.getNumTrees,
        gbt_model.getMaxDepth(),
        gbt_model.getStepSize(),
    ) == (200, 4, 0.1)


def test_model_outperforms_single_feature_baselines(scored):
    assert_valid_model(scored)


def test_model_trained_on_downsampled_data_scores_every_session(spark, tables, scored):
    split = load_training_sessions(Warehouse(spark, tables))
    model = train(split, boosting=Boosting(n_trees=10, max_rows=400))
    n_rows = (
        model.stages.stages[-1].trees[0]._java_obj.rootNode().impurityStats().rawCount()
    )
    predictions = model.score(split).toPandas()
    assert 200 < n_rows < 450 and len(predictions) == len(scored)
    assert roc_auc(predictions[PROBABILITY], predictions[LABEL]) >= 0.8


def test_model_is_trained_on_published_split(spark, tables, scored):
    split = models.stratified_split(spark, tables).toPandas()
    assert len(split.merge(scored)) == len(split) == len(scored)
    is_test_by_class = split.groupby(LABEL).is_test
    assert (is_test_by_class.sum() == is_test_by_class.size() // 5).all()
    weights = split[~split.is_test].groupby(LABEL).class_weight.sum()
    assert weights[1] == pytest.approx(weights[0])


def test_model_generalizes_to_holdout_sessions(spark, tables, model_path, scored):
    metrics = (
        models.holdout_quality(spark, tables, model_path)
        .toPandas()
        .set_index("split_name")
    )
    holdout = scored[scored.is_test]
    test_metrics = metrics.loc["test"]
    assert (
        metrics.n_sessions.sum() == len(scored)
        and test_metrics.n_known == holdout[LABEL].sum()
    )
    assert test_metrics.roc_auc == pytest.approx(
        roc_auc(holdout[PROBABILITY], holdout[LABEL])
    )
    assert (
        test_metrics.roc_auc >= 0.75
        and test_metrics.pr_auc >= 2 * test_metrics.n_known / test_metrics.n_sessions
    )


def test_feature_importances_are_ranked_and_sum_to_one(spark, tables, model_path):
    ranking = models.feature_importance(spark, tables, model_path).toPandas()
    assert set(ranking.feature) == set(
        FEATURES
    ) and ranking.importance.sum() == pytest.approx(1)
    assert ranking.sort_values("row_rank").importance.is_monotonic_decreasing


def test_threshold_sweep_counts_flagged_sessions_per_cutoff(
    spark, tables, model_path, scored
):
    sweep = models.threshold_sweep(spark, tables, model=model_path).collect()
    assert [row.cutoff_percent for row in sweep] == list(range(10, 100, 10))
    for row in sweep:
        flagged = scored[LABEL][scored[PROBABILITY] > row.cutoff_percent / 100]
        assert (row.n_known_flagged, row.n_candidates) == (
            flagged.sum(),
            (flagged == 0).sum(),
        )
    midpoint = sweep[4]
    assert (
        midpoint.recall
        - midpoint.n_candidates / (midpoint.n_sessions - midpoint.n_known)
        >= 0.5
    )


def test_all_bot_candidates_are_ranked_by_probability(
    spark, tables, model_path, scored
):
    candidates = models.disguised_candidates(spark, tables, model_path)
    expected = scored[(scored[LABEL] == 0) & (scored[PROBABILITY] > 0.7)]
    expected = expected.sort_values(
        [PROBABILITY, "session_id"], ascending=[False, True]
    )
    assert rows(candidates, "row_rank", "session_id") == list(
        enumerate(expected.session_id, 1)
    )
    assert 0 < len(expected) < (scored[LABEL] == 0).sum() / 3


def test_review_accuracy_counts_visitors_flagged_by_each_score(
    spark, tables, model_path, scored
):
    joined = scored.merge(run_sql(anomalies_sql.ECOD_SCORES, tables).to_pandas())
    ecod_scores, per_feature_scores = (
        joined[name].round(6) for name in ("ecod_score", "per_feature_score")
    )
    flags = pd.DataFrame(
        {
            "n_visitors": True,
            "n_by_outlier": ecod_scores > ecod_scores.quantile(0.98),
            "n_by_per_feature": per_feature_scores > per_feature_scores.quantile(0.98),
            "n_by_model": joined[PROBABILITY] > 0.7,
        }
    ).assign(n_in_review=lambda df: df.n_by_outlier | df.n_by_model)
    visitors = (
        flags[joined[LABEL] == 0]
        .groupby(joined.session_id.str.rpartition("_")[0])
        .max()
    )
    verdicts = dict(
        run_sql(f"WITH {REVIEW_VERDICTS} FROM reviewed", tables).to_pandas().to_numpy()
    )
    expected = visitors.groupby(lambda visitor: verdicts.get(visitor, "none")).sum()

    actual = (
        models.review_accuracy(spark, tables, model_path)
        .toPandas()
        .set_index("verdict")
    )
    assert actual[expected.columns].to_dict() == expected.to_dict()
    n_bots, n_humans, _ = expected.n_in_review
    assert set(actual.review_precision) == {n_bots / (n_bots + n_humans)}
    assert actual.review_share["bot"] >= max(0.2, 1.5 * actual.review_share["human"])


def test_model_generalizes_to_other_sites(spark, tables, model_path):
    predictions = models.score_other_sites(spark, tables, model_path).toPandas()
    assert set(predictions.dataset) == {"outlet", "market"}
    assert roc_auc(predictions[PROBABILITY], predictions[LABEL]) >= 0.75


def test_streamed_scores_equal_batch_scores(spark, tables, model_path, tmp_path):
    streamed = streams.stream_score_sessions(spark, tables, model_path, str(tmp_path))
    sessions = session_rollup(
        filter_on_time_hits(Warehouse(spark, tables).hits("outlet"))
    )
    batch = BotModel.load(model_path).score(session_features(sessions))
    columns = ("visitor_id", "session_start", "n_hits", PROBABILITY)
    assert rows(streamed, *columns) == rows(batch, *columns)
    candidates = streamed.where(f"{LABEL} = 0 AND {PROBABILITY} > 0.7")
    assert rows(read_review_candidates(spark, str(tmp_path)), *columns) == rows(
        candidates, *columns
    )


def test_retraining_uses_corrected_labels(spark, tables, scored, tmp_path):
    retrained = models.retrain_with_reviews(
        spark, tables, f"{tmp_path}/model"
    ).toPandas()
    joined = retrained.merge(scored.drop(columns=PROBABILITY), validate="1:1")
    assert len(joined) == len(scored)
    assert set(joined.label_source[joined.label != joined[LABEL]]) == {"review"}
    assert_valid_model(joined, label="label")
    assert (tmp_path / "model" / "version=0" / "metadata").exists()


def test_behavioral_review_covers_last_three_days(spark, tables, tmp_path):
    reviewed = models.behavioral_review(spark, tables, output=str(tmp_path))
    recent_hits_sql = "(FROM shop WHERE ts >= TIMESTAMPTZ '2024-01-28 00:00:00+00')"
    reference_sql = f"""
        WITH {HITS}, {sessions(recent_hits_sql)}, {KNOWN_BOTS}, {LABELS} FROM sessions NATURAL JOIN labels"""
    assert_matches_sql(reviewed.select(reviewed.columns[:-4]), reference_sql, tables)
    assert_valid_model(reviewed.toPandas())
    assert_outliers_equal_brute_force(reviewed.toPandas())
    assert_review_file_matches_flagged(reviewed.toPandas(), tmp_path)


def test_behavioral_review_covers_all_sites(spark, tables, tmp_path):
    reviewed = models.behavioral_review_all_sites(
        spark, tables, str(tmp_path)
    ).toPandas()
    features = run_sql(sessions_sql.EXTENDED_FEATURES, tables).to_pandas()
    joined = reviewed.merge(features)
    assert len(joined) == len(reviewed) == len(features)
    assert_valid_model(joined, EXTENDED_FEATURES)
    assert_outliers_equal_brute_force(joined)
    assert_review_file_matches_flagged(reviewed, tmp_path)
