"""Score documents by their likelihood under a unigram model of subword pieces.

The model samples pieces from an existing vocabulary until it emits an end-of-sequence (EOS) token.
A text's probability is the sum over all of its segmentations (Kudo, 2018), computed with the
forward algorithm. Pieces never cross word boundaries, so the sum factorizes over words and a
repeated word is scored only once. Texts are normalized by lowercasing ASCII letters and collapsing
whitespace to single spaces.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    to_list_array,
    list_sums,
    iter_chunks,
    split_words,
)
from trafficsift.llm.columns import document_text
from trafficsift.llm.lattice import Lattice, PieceTrie
from trafficsift.llm.workspace import workspace
from trafficsift.operators.joins import lookup
from trafficsift.sources.scratch import materialize

_TEXT_BYTES, _LATTICE_BYTES = 8 << 20, 64 << 10
_COMMON_WORD_BYTES = 32
_VALID_PIECE = re.compile(rb" ?[^\sA-Z]+")
_PARTIAL_SCORE_SCHEMA = (
    "n_words long, n_common long, common_sum double, score double, rare array<binary>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Natural log probabilities of the ``pieces`` and the EOS token, plus the training counts."""

    pieces: list[bytes]
    log_probabilities: np.ndarray
    log_end: float
    word_counts: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    vocabulary: Mapping[bytes, float],
    n_passes: int = 2,
    prior_weight: float = 1000,
) -> LanguageModel:
    """Fit a vocabulary's piece probabilities to all of the given documents.

    The pieces are fixed, with every single byte added as a fallback so that any text can be
    segmented. Each expectation-maximization pass scans the table of distinct words. The initial
    probabilities act as a prior with a total pseudo-count of ``prior_weight``, and are used as is
    if there are no passes or no documents.
    """
    with workspace(docs.sparkSession) as persist_result:
        texts = docs.select(document_text().alias("text"))
        word_counts = texts.mapInArrow(_count_words, "word binary, n long")
        word_counts = persist_result(
            word_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
    n_documents = docs.count()
    n_words, n_distinct = word_counts.agg(
        F.zeroifnull(F.sum("n")), F.count("*")
    ).first()

    initial_probs = {
        piece: p for piece, p in vocabulary.items() if _VALID_PIECE.fullmatch(piece)
    }
    initial_probs = {
        bytes([byte]): min(initial_probs.values(), default=1.0) for byte in range(256)
    } | initial_probs
    pieces = list(initial_probs)
    trie = PieceTrie(list(initial_probs))
    prior = (
        np.array(list(initial_probs.values()))
        * prior_weight
        / sum(initial_probs.values())
    )
    piece_counts, n_eos = prior, 1
    for _ in range(n_passes):
        piece_counts = prior + _expected_piece_counts(
            word_counts, trie, np.log(piece_counts / (piece_counts.sum() + n_eos))
        )
        n_eos = n_documents + 1
    total = piece_counts.sum() + n_eos
    return LanguageModel(
        pieces=pieces,
        log_probabilities=np.log(piece_counts / total),
        log_end=math.log(n_eos / total),
        word_counts=word_counts,
        n_documents=n_documents,
        n_tokens=n_words + n_documents,
        n_distinct=n_distinct + (n_documents > 0),
    )


def score_likelihood(
    docs: DataFrame, model: LanguageModel, n_common: int = 200_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the log10 probability of its text) and a baseline.

    The baseline's tokens are the words plus one EOS token. ``n_tokens`` counts them, ``n_known``
    counts those seen in training, and ``base_score`` is their unigram log10 probability with
    add-one smoothing. Counts for up to ``n_common`` of the most frequent words are broadcast,
    which also keeps those words out of the join that looks up the rest.

    A null or empty text consists of only the EOS token. Rows are scored independently, and other
    columns are dropped.
    """
    spark = docs.sparkSession
    common_words = spark.sparkContext.broadcast(
        _most_frequent_words(model.word_counts, n_common).toArrow()
    )
    trie = PieceTrie(model.pieces)
    log_probabilities = model.log_probabilities

    @F.arrow_udf(_PARTIAL_SCORE_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_partial_scores(words, common_words.value, trie, log_probabilities)
            for words in _words(texts)
        ]
        return pa.concat_arrays(chunks)

    with workspace(spark) as persist_result:
        partial_scores = docs.select(
            "doc_id", score_texts(document_text()).alias("reading")
        )
        partial_scores = partial_scores.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "reading.*"
        )
        partial_scores = materialize(partial_scores)
        rare_words = partial_scores.select("row", F.explode("rare").alias("word"))
        rare_words = lookup(rare_words, model.word_counts, "word", how="inner").groupBy(
            "row"
        )
        rare_words = rare_words.agg(F.count("*"), F.sum(F.log10(F.col("n") + 1)))
        partial_scores = partial_scores.join(
            rare_words.toDF("row", "n_rare", "rare_sum"), "row", "left"
        )

        n_tokens = F.col("n_words") + 1
        n_known = (
            F.col("n_common") + F.zeroifnull("n_rare") + int(model.n_documents > 0)
        )
        log_count_sum = (
            F.col("common_sum")
            + F.zeroifnull("rare_sum")
            + math.log10(model.n_documents + 1)
        )
        base_score = log_count_sum - n_tokens * math.log10(
            model.n_tokens + model.n_distinct + 1
        )
        score = (F.col("score") + model.log_end) / math.log(10)
        scored = partial_scores.select("doc_id", n_tokens, n_known, base_score, score)
        return persist_result(
            scored.toDF("doc_id", "n_tokens", "n_known", "base_score", "score")
        )


def _most_frequent_words(word_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short words.

    The cutoff comes from a histogram of counts, because a top-k would be merged in a single task.
    """
    short_words = word_counts.where(F.octet_length("word") <= _COMMON_WORD_BYTES)
    count_bin = F.floor(8 * F.log2("n"))
    for bin_id, n_words in sorted(
        short_words.groupBy(count_bin).count().collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            return short_words.where(count_bin > bin_id)
    return short_words


def _words(texts: pa.Array) -> Iterator[TokenizedTexts]:
    return (
        split_words(pc.ascii_lower(chunk)) for chunk in iter_chunks(texts, _TEXT_BYTES)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.concat_tables(
            pa.table({"word": words.vocabulary, "n": np.bincount(words.codes)})
            for words in _words(batch["text"])
        )
        totals = counts.group_by("word", use_threads=False).aggregate([("n", "sum")])
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()


def _expected_piece_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probabilities))
        for batch in batches:
            counts = batch["n"].to_numpy()
            for words in iter_chunks(batch["word"], _LATTICE_BYTES):
                piece_counts += Lattice(words, trie, log_probabilities).expected_counts(
                    counts[: len(words)]
                )
                counts = counts[len(words) :]
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    totals = (
        word_counts.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_ids, piece_counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(piece_ids, piece_counts, len(log_probabilities))


def _compute_partial_scores(
    words: TokenizedTexts,
    common_words: pa.Table,
    trie: PieceTrie,
    log_probabilities: np.ndarray,
) -> pa.StructArray:
    chunks = iter_chunks(words.vocabulary, _LATTICE_BYTES)
    marginals = np.concatenate(
        [Lattice(chunk, trie, log_probabilities).log_marginals() for chunk in chunks]
    )
    counts = (
        common_words["n"]
        .take(pc.index_in(words.vocabulary, common_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[words.codes]
    n_words = np.diff(words.bounds)
    n_rare = list_sums(is_rare, words.bounds)
    partial_scores = {
        "n_words": n_words,
        "n_common": n_words - n_rare,
        "common_sum": list_sums(np.log10(counts + 1)[words.codes], words.bounds),
        "score": list_sums(marginals[words.codes], words.bounds),
        "rare": to_list_array(
            words.vocabulary.take(words.codes[is_rare]), sizes_to_offsets(n_rare)
        ),
    }
    return pa.record_batch(partial_scores).to_struct_array()
