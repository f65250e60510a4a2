"""Training, evaluation and review queries for the classifier trained on registered bots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.jobs.review import review_sessions, run_review, write_feature_table
from trafficsift.operators import anomaly, learning, quality
from trafficsift.operators.anomaly import IS_ANOMALY, SCORE
from trafficsift.operators.features import FEATURES, LABEL, correct_labels
from trafficsift.operators.learning import IS_FLAGGED, PROBABILITY, BotModel
from trafficsift.operators.signals import EXTENDED_FEATURES
from trafficsift.plans.common import (
    RUN_DATE,
    WarehouseSource,
    load_labelled_sessions,
    open_warehouse,
    resolve_output_folder,
    train_and_save_main_model,
    load_training_sessions,
)
from trafficsift.sources.scratch import materialize
from trafficsift.sources.warehouse import REVIEWS_TABLE


def stratified_split(spark: SparkSession, data: WarehouseSource) -> DataFrame:
    """Return a deterministic, stratified train/test split of sessions with class weights."""
    split = _load_split(spark, data, columns=())
    return split.select("session_id", LABEL, "is_test", "class_weight")


def train_pu_model(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Train and save the classifier, then return each session's bot probability."""
    split = _load_split(spark, data)
    model = learning.train(split)
    model.save(spark, resolve_output_folder(spark, output))
    return model.score(split).select("session_id", LABEL, "is_test", PROBABILITY)


def feature_importance(
    spark: SparkSession, data: WarehouseSource, model: str | None = None
) -> DataFrame:
    """Rank features by their share of total gain. ``model`` is an optional saved model path."""
    classifier = (
        BotModel.load(model) if model else learning.train(_load_split(spark, data))
    )
    ranked_features = [
        (*item, rank) for rank, item in enumerate(classifier.importances().items(), 1)
    ]
    return spark.createDataFrame(
        ranked_features, "feature string, importance double, row_rank int"
    )


def holdout_quality(
    spark: SparkSession, data: WarehouseSource, model: str | None = None
) -> DataFrame:
    """Compare the classifier's ranking performance on the holdout and training sets."""
    return quality.evaluate_holdout(_score_split(_load_split(spark, data), model))


def threshold_sweep(
    spark: SparkSession,
    data: WarehouseSource,
    percents: Sequence[int] = range(10, 100, 10),
    model: str | None = None,
) -> DataFrame:
    """Report known-bot recall and the number of review candidates at each probability threshold."""
    return quality.sweep_thresholds(
        _score_split(_load_split(spark, data), model), percents
    )


def disguised_candidates(
    spark: SparkSession, data: WarehouseSource, model: str | None = None
) -> DataFrame:
    """Rank sessions that have an unregistered user agent but are classified as bots."""
    split = _load_split(spark, data, [*FEATURES, "useragent"])
    scored = _score_split(materialize(anomaly.compute_ecod_scores(split)), model)
    return learning.rank_bot_candidates(scored).select(
        "session_id",
        F.col("row_rank").cast("int"),
        "n_hits",
        "duration_seconds",
        "interaction_ratio",
        "pages_per_hit",
        PROBABILITY,
        SCORE,
        "useragent",
    )


def score_other_sites(
    spark: SparkSession, data: WarehouseSource, model: str | None = None
) -> DataFrame:
    """Score sessions from the other sites with the main site's saved model."""
    warehouse = open_warehouse(spark, data)
    site_sessions = [
        load_labelled_sessions(warehouse, dataset).withColumn("dataset", F.lit(dataset))
        for dataset in warehouse.datasets
        if dataset != warehouse.main_site
    ]
    classifier = BotModel.load(model or train_and_save_main_model(warehouse))
    scored = classifier.score(reduce(DataFrame.unionByName, site_sessions))
    return scored.select("dataset", "session_id", "n_hits", LABEL, PROBABILITY)


def retrain_with_reviews(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Retrain and save the classifier using labels corrected by manual review."""
    warehouse = open_warehouse(spark, data)
    corrected = correct_labels(
        load_labelled_sessions(warehouse), warehouse.table(REVIEWS_TABLE)
    )
    sessions = materialize(
        corrected.select("session_id", "label", "label_source", *FEATURES)
    )
    model = learning.train(learning.stratified_split(sessions, "label"), label="label")
    model.save(spark, resolve_output_folder(spark, output))
    return model.score(sessions).drop(*FEATURES)


def review_accuracy(
    spark: SparkSession, data: WarehouseSource, model: str | None = None
) -> DataFrame:
    """Report the review's precision and recall against manual labels, and each score's contribution.

    The manual labels are not used for training or threshold selection.
    """
    split = _load_split(spark, data, [*FEATURES, "visitor_id"])
    scored = materialize(
        _score_split(materialize(anomaly.compute_ecod_scores(split)), model).drop(
            *FEATURES
        )
    )
    return quality.evaluate_against_reviews(
        scored, open_warehouse(spark, data).table(REVIEWS_TABLE)
    )


def behavioral_review(
    spark: SparkSession,
    data: WarehouseSource,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Return the main site's recent sessions with anomaly scores and bot probabilities.

    Flagged sessions are written to a review file.
    """
    return run_review(
        open_warehouse(spark, data), resolve_output_folder(spark, output), run_date
    ).sessions


def behavioral_review_all_sites(
    spark: SparkSession, data: WarehouseSource, output: str | None = None
) -> DataFrame:
    """Run the review on the full history of all sites, adding timing, path and network features."""
    output = resolve_output_folder(spark, output)
    feature_table = write_feature_table(
        open_warehouse(spark, data), f"{output}/features"
    )
    report = review_sessions(
        feature_table, f"{output}/review", model_features=EXTENDED_FEATURES
    )
    return report.sessions.select(
        "session_id",
        "visitor_id",
        "n_hits",
        LABEL,
        SCORE,
        IS_ANOMALY,
        PROBABILITY,
        IS_FLAGGED,
    )


def _load_split(
    spark: SparkSession, data: WarehouseSource, columns: Sequence[str] = FEATURES
) -> DataFrame:
    return load_training_sessions(open_warehouse(spark, data), columns)


def _score_split(split: DataFrame, model: str | None) -> DataFrame:
    return (BotModel.load(model) if model else learning.train(split)).score(split)
