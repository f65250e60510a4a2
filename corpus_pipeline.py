"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its
input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficsift.llm.columns import WORD
from trafficsift.llm.decontamination import find_contamination
from trafficsift.llm.jaccard import SimilarityConfig, near_duplicate_groups
from trafficsift.llm.line_dedup import dedup_lines
from trafficsift.llm.mixing import mix_sources
from trafficsift.llm.queries import (
    MIN_QUALITY,
    cycling_weights,
    quality_model,
    read_table,
)
from trafficsift.llm.workspace import workspace
from trafficsift.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Keep all if there are no training labels."""
    model = quality_model(spark, sf_dir)
    return docs.where(model.score() >= MIN_QUALITY) if model.n_examples else docs


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents left blank as a result, and update ``n_chars``."""
    is_unchanged = F.col("n_lines_removed") == 0
    deduped_df = dedup_lines(_alias_passthrough_columns(docs)).where(
        is_unchanged | F.col("text").rlike(WORD)
    )
    deduped_df = _restore_input_columns(deduped_df, docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group and drop exact duplicate rows."""
    groups_df = near_duplicate_groups(
        _alias_passthrough_columns(docs),
        SimilarityConfig(shingle_words=5, threshold=0.8),
    )
    return _restore_input_columns(
        groups_df.where("is_first").dropDuplicates(["doc_id", "text"]), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    contamination_df = find_contamination(
        _alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(contamination_df.where(F.col("n_hit") == 0), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, with ``size``, ``copy_no`` and ``counts_for``."""
    return mix_sources(docs, cycling_weights).rows()


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as persist_result:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def _safe_column_names(docs: DataFrame) -> list[str]:
    return [
        c if c in ("doc_id", "text") else f"given_{i}"
        for i, c in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*_safe_column_names(docs))


def _restore_input_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_safe_column_names(docs)).toDF(*docs.columns)
