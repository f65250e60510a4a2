"""Predefined corpus queries: each applies one operator to a full table in a data directory."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.llm.columns import in_fold
from trafficsift.llm.decontamination import find_contamination
from trafficsift.llm.jaccard import SimilarityConfig, near_duplicate_groups
from trafficsift.llm.language_model import fit_language_model, score_likelihood
from trafficsift.llm.line_dedup import dedup_lines
from trafficsift.llm.mixing import Source, mix_sources
from trafficsift.llm.pii import detect_pii
from trafficsift.llm.quality import QualityModel, train_quality_model
from trafficsift.llm.substring_dedup import remove_repeated_passages
from trafficsift.llm.token_counts import SENTENCE_END, count_tokens
from trafficsift.llm.vector_search import build_index, search
from trafficsift.llm.vocabularies import (
    read_sentencepiece_vocab,
    read_bpe_ranks,
    vocabulary_path,
)

MIN_QUALITY = 0.7
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cycling_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2, 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels table, holding out one of four folds."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(2, 4))
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a same-size corpus mixed with cycling weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixture = mix_sources(docs, cycling_weights)
    quotas = mixture.quotas.withColumnRenamed("source", "quota_source")
    same_source = F.col("source").cast("string").eqNullSafe(F.col("quota_source"))
    n_copies = F.size("copies")
    return mixture.documents.join(F.broadcast(quotas), same_source).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * n_copies).alias("taken"),
        "source",
        n_copies.alias("n_copies"),
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "n_lines", "n_lines_removed", "text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's subword likelihood and word baseline, holding out one of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = read_sentencepiece_vocab(
        vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    held_out = in_fold(2, 7)
    model = fit_language_model(docs.where(~held_out), vocabulary)
    return score_likelihood(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five embeddings by inner product for each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors, scale=256), vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4, threshold=0.85)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets :data:`MIN_QUALITY`."""
    score = quality_model(spark, data_dir).score().alias("score")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", in_fold(2, 4).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for :data:`COUNTED_PII_TYPES`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and per sentence."""
    ranks = read_bpe_ranks(vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    counts = count_tokens(read_table(spark, data_dir, "documents"), ranks, SENTENCE_END)
    return counts.select("doc_id", "n_tokens", "n_crossing", "n_outside", "sections")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in an earlier document."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), length=50
    )
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    return deduped.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
