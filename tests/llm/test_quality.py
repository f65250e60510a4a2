import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, random_words, collect_results
from trafficsift.llm.quality import Training, featurise, train_quality_model
from trafficsift.llm.queries import quality_scores, read_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, tables, tmp_path
):
    labels_df = read_table(spark, tables, "labels")
    scores_df = quality_scores(spark, tables)
    predictions = rows(
        scores_df.where("held_out").join(labels_df, "doc_id"), "quality", "predicted"
    )
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean(
                [y_pred == label for y_true, y_pred in predictions if y_true == label]
            )
            >= min_recall
        )

    flipped_labels_df = labels_df.join(scores_df, "doc_id").selectExpr(
        "doc_id", "quality ^ int(held_out) quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_table(spark, tables, "documents").select("doc_id", "text")
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(quality_scores(spark, str(tmp_path))) == rows(scores_df)


def test_weight_updates_match_ftrl_reference(spark):
    config = Training(hash_bits=8, n_epochs=2, n_passes=2, l1=0.2)
    text = "a b a A! a a"
    features, values, _ = featurise(pa.array([text]), config)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else (math.copysign(config.l1, z[i]) - z[i]) / denominator
        )

    for _ in range(4):
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * x for i, x in zip(features, values))
                )
            )
            - 1
        )
        for i, x in zip(features, values):
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / config.alpha
            z[i], n[i] = (
                z[i] + error * x - sigma * compute_weight(i),
                n[i] + (error * x) ** 2,
            )

    labels_df = make_df(
        spark, [(1, 1), (1, 1), (1, None), (2, 0), (None, 0)], LABELS_SCHEMA
    )
    model = train_quality_model(
        documents(spark, [(1, text)] * 2 + EDGE_CASE_DOCS), labels_df, config
    )
    assert model.weights == pytest.approx([compute_weight(i) for i in range(257)])


def test_sharded_training_caps_examples_and_scoring_uses_full_text(spark):
    rng = random.Random(6)

    def make_clean_text(n_words):
        return " ".join(random_words(rng, n_words))

    def make_low_quality_text(n_words):
        return "!! ".join(random_words(rng, n_words)).upper()

    docs = [
        (i, (make_clean_text if i % 3 else make_low_quality_text)(50))
        for i in range(400)
    ]
    labels_df = make_df(spark, [(i, int(i % 3 > 0)) for i in range(400)], LABELS_SCHEMA)
    config = Training(max_examples=300, shard_bytes=30_000)
    model = train_quality_model(documents(spark, docs), labels_df, config)
    assert model.n_examples == 300

    unseen_docs = [
        (1, make_clean_text(100_000)),
        (2, f"{make_clean_text(5000)} {make_low_quality_text(95_000)}"),
        *EDGE_CASE_DOCS,
    ]
    scores = collect_results(
        documents(spark, unseen_docs).withColumn("p", model.score()), "doc_id", "p"
    )
    assert len(scores) == len(unseen_docs) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores = dict(scores)
    assert scores[1] > 0.9 and scores[2] < 0.1 and scores[9001] == scores[9002]
