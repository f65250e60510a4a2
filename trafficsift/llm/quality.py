"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features come from both words and *word shapes*, which encode case, digits and punctuation and flag
consecutive repeated words. Shape features generalise to out-of-vocabulary words.
Training follows McMahan et al. (2013) within shards, whose states are averaged after each epoch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    flatten_bytes,
    hash_strings,
    parent_indices,
    list_sums,
    ngram_hashes,
    iter_chunks,
    mix64,
    split_words,
)
from trafficsift.llm.columns import document_text
from trafficsift.llm.workspace import workspace
from trafficsift.sources.scratch import materialize

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Training:
    """Training hyperparameters. ``max_examples`` caps the labelled documents by seeded sampling.

    Each of the ``n_epochs`` makes ``n_passes`` over every shard of about ``shard_bytes`` of text.
    ``alpha`` and ``beta`` set the learning rate, ``l1`` and ``l2`` the regularisation.
    """

    max_examples: int = 50_000
    hash_bits: int = 18
    max_ngram: int = 2
    n_epochs: int = 2
    n_passes: int = 3
    shard_bytes: int = 8 << 20
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A model trained on ``n_examples`` documents: one weight per hashed feature, then the bias."""

    weights: np.ndarray
    training: Training
    n_examples: int

    def score(self) -> Column:
        """Return the probability that a document's label is 1, based only on its full text.

        Null or empty texts are scored by the bias alone. A model trained on no examples returns 0.5.
        """
        weights, training = self.weights, self.training

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            vectors = (
                featurise(chunk, training) for chunk in iter_chunks(texts, _CHUNK_BYTES)
            )
            margins = [
                list_sums(weights[idx] * values, bounds)
                for idx, values, bounds in vectors
            ]
            return pa.array(_sigmoid(np.concatenate(margins)))

        return predict_proba(document_text())


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> QualityModel:
    """Train on the documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Other labels and null ids are ignored, conflicting labels are averaged, and examples are
    deduplicated. The result is deterministic regardless of input partitioning.
    """
    sample_hash = F.xxhash64(F.lit(training.seed), "doc_id")
    labels = labels.where(F.col("quality").cast("double").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.avg(F.col("quality").cast("double")).alias("label"))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")

    state = np.zeros((2, (1 << training.hash_bits) + 1))
    with workspace(docs.sparkSession):
        sample = _bottom_k_sample(
            materialize(labels), sample_hash, training.max_examples
        )
        examples = docs.select("doc_id", document_text().alias("text"))
        examples = examples.join(F.broadcast(sample), "doc_id").distinct()
        examples = materialize(
            examples.withColumn("n_bytes", F.octet_length("text") + 1)
        )
        n_examples, n_bytes = examples.agg(F.count("*"), F.sum("n_bytes")).first()
        n_shards = math.ceil((n_bytes or 1) / training.shard_bytes)
        examples = examples.select(
            "text", "label", F.xxhash64(sample_hash, "text").alias("draw")
        )
        for _ in range(training.n_epochs):
            state = (
                state
                + _sum_shard_updates(examples, n_shards, state, training) / n_shards
            )
    return QualityModel(_weights(*state, training), training, n_examples)


def featurise(
    texts: pa.Array, training: Training
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's square-root term frequencies in CSR form: indices, values, row offsets."""
    words = split_words(texts)
    is_repeat = ~changes(words.codes)
    is_repeat[words.bounds[words.bounds < len(is_repeat)]] = False
    token_streams = [
        hash_strings(words.vocabulary)[words.codes],
        np.where(
            is_repeat, GOLDEN_RATIO_64, _hash_word_shapes(words.vocabulary)[words.codes]
        ),
    ]
    bias_idx = 1 << training.hash_bits
    keys = [np.arange(len(texts)) << 32 | bias_idx]
    for tokens in token_streams:
        for n in range(1, training.max_ngram + 1):
            hashes, bounds = ngram_hashes(tokens, words.bounds, n)
            keys.append(
                parent_indices(bounds) << 32 | hashes.view(np.int64) & (bias_idx - 1)
            )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_idx = keys >> 32
    features = keys.astype(np.int32)
    values = np.sqrt(counts / np.maximum(np.diff(words.bounds), 1)[text_idx])
    values[features == bias_idx] = 1
    return features, values, np.searchsorted(text_idx, np.arange(len(texts) + 1))


def _bottom_k_sample(df: DataFrame, sample_hash: Column, k: int) -> DataFrame:
    """Return the ``k`` rows with the smallest hashes.

    Hashes are uniform, so a threshold prefilters to about ``2 * k`` rows before the sort.
    """
    fraction = (2 * k + 100) / max(df.count(), 1)
    return (
        df.where(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash, "doc_id")
        .limit(k)
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash the classes of each word's first, middle and last byte; each symbol is its own class."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09"):
        char_classes[first : last + 1] = first
    char_classes[128:] = ord("a")
    data, bounds = flatten_bytes(words)
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    first, middle, last = (
        char_classes[data[idx]]
        for idx in (first_idx, (first_idx + last_idx) // 2, last_idx)
    )
    return mix64(first << 16 | middle << 8 | last)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _weights(z: np.ndarray, n: np.ndarray, training: Training) -> np.ndarray:
    """Compute the closed-form FTRL-Proximal weights from the accumulators ``z`` and ``n``."""
    thresholded = np.copysign(np.maximum(np.abs(z) - training.l1, 0), -z)
    return thresholded / ((training.beta + np.sqrt(n)) / training.alpha + training.l2)


def _sum_shard_updates(
    examples: DataFrame, n_shards: int, state: np.ndarray, training: Training
) -> np.ndarray:
    """Train every shard from the same initial state and return the sum of their state deltas."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        vectors = []
        for chunk in iter_chunks(shard["text"].combine_chunks(), _CHUNK_BYTES):
            features, values, bounds = featurise(chunk, training)
            vectors += zip(
                np.split(features, bounds[1:-1]), np.split(values, bounds[1:-1])
            )
        z, n = state.copy()
        for (idx, values), label in [
            *zip(vectors, shard["label"].to_pylist())
        ] * training.n_passes:
            prev_z, prev_n = z[idx], n[idx]
            weights = _weights(prev_z, prev_n, training)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            n[idx] = new_n = prev_n + gradient**2
            z[idx] = (
                prev_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(prev_n)) / training.alpha * weights
            )
        idx = np.flatnonzero(z != state[0])
        return pa.table(
            {"feature": idx, "z": z[idx] - state[0, idx], "n": n[idx] - state[1, idx]}
        )

    shards = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards))).groupBy(
        "shard"
    )
    updates = shards.applyInArrow(train_shard, "feature long, z double, n double")
    # Sum as decimals so the result does not depend on aggregation order.
    sums = [F.sum(F.col(name).cast("decimal(18, 10)")).cast("double") for name in "zn"]
    totals = updates.groupBy("feature").agg(*sums).toArrow()
    features, *deltas = (column.to_numpy() for column in totals.columns)
    total_delta = np.zeros_like(state)
    total_delta[:, features] = deltas
    return total_delta
