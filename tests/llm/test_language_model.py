import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, random_words, tokenize
from trafficsift.llm.columns import in_fold
from trafficsift.llm.language_model import fit_language_model, score_likelihood
from trafficsift.llm.lattice import Lattice, PieceTrie
from trafficsift.llm.queries import lattice_likelihood, read_table
from trafficsift.llm.vocabularies import read_sentencepiece_vocab, vocabulary_path

PIECES = {
    b" ": 0.1,
    b"a": 0.2,
    b"b": 0.1,
    b"ab": 0.2,
    b" a": 0.2,
    b"bab": 0.1,
    b" abab": 0.1,
}


def segmentations(data, pieces):
    if not data:
        yield []
    for n in range(1, len(data) + 1):
        if data[:n] in pieces:
            yield from ([data[:n], *rest] for rest in segmentations(data[n:], pieces))


def marginal_probability(word, pieces):
    return sum(
        math.prod(map(pieces.get, segmentation))
        for segmentation in segmentations(b" " + word, pieces)
    )


def make_lattice(words):
    return Lattice(
        pa.array(words), PieceTrie(list(PIECES)), np.log(list(PIECES.values()))
    )


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"abab", b"bababbab", b"b"]
    counts = np.array([3, 1, 2, 5])
    lattice = make_lattice(words)
    expected_counts = dict.fromkeys(PIECES, 0)
    assert np.exp(lattice.log_marginals()) == pytest.approx(
        [marginal_probability(w, PIECES) for w in words]
    )
    for word, count in zip(words, counts):
        for segmentation in segmentations(b" " + word, PIECES):
            for piece in segmentation:
                expected_counts[piece] += (
                    count
                    * math.prod(map(PIECES.get, segmentation))
                    / marginal_probability(word, PIECES)
                )
    assert lattice.expected_counts(counts) == pytest.approx(
        list(expected_counts.values())
    )


def test_very_long_word_does_not_underflow():
    assert make_lattice([b"b" * 70_000]).log_marginals() == pytest.approx(
        [70_001 * math.log(0.1)]
    )


@pytest.mark.parametrize(("n_training", "n_common"), [(40, 5), (0, 1000)])
def test_scores_and_baseline_match_brute_force(spark, n_training, n_common):
    rng = random.Random(8)
    words = [*random_words(rng, 300), "ABab", "abab", "x" * 40]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 20)))) for i in range(60)]
    docs = [*EDGE_CASE_DOCS, *docs, (99, " ".join(rng.choices(words, k=100_000)))]
    model = fit_language_model(documents(spark, docs[:n_training]), PIECES)

    pieces = dict(zip(model.pieces, np.exp(model.log_probabilities)))
    assert sum(pieces.values()) + math.exp(model.log_end) == pytest.approx(1)
    train_counts = Counter(
        token for _, text in docs[:n_training] for token in [*tokenize(text), " "]
    )
    assert (model.n_tokens, model.n_distinct) == (
        train_counts.total(),
        len(train_counts),
    )

    def build_expected_row(doc_id, text):
        word_counts = Counter(tokenize(text))
        tokens = [*word_counts.elements(), " "]
        baseline = sum(
            math.log10((train_counts[t] + 1) / (model.n_tokens + len(train_counts) + 1))
            for t in tokens
        )
        score = sum(
            n * math.log10(marginal_probability(word.encode(), pieces))
            for word, n in word_counts.items()
        )
        score += model.log_end / math.log(10)
        return (
            doc_id or 0,
            len(tokens),
            sum(t in train_counts for t in tokens),
            baseline,
            score,
        )

    scored_df = score_likelihood(documents(spark, docs), model, n_common).fillna(0)
    assert np.array(rows(scored_df)) == pytest.approx(
        np.array(sorted(build_expected_row(*d) for d in docs))
    )


def test_training_improves_held_out_likelihood(spark, small_tables):
    held_out_df = read_table(spark, small_tables, "documents").where(in_fold(2, 7))
    vocabulary = read_sentencepiece_vocab(vocabulary_path("piece_bpe_32k.model"))
    untrained_df = score_likelihood(
        held_out_df, fit_language_model(held_out_df, vocabulary, n_passes=0)
    )
    trained_df = lattice_likelihood(spark, small_tables).where("held_out")
    untrained_score, trained_score = (
        sum(score for (score,) in rows(df, "score"))
        for df in (untrained_df, trained_df)
    )
    assert 0.85 * untrained_score < trained_score < 0
