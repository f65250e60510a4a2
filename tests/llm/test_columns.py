import random

import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    random_words,
    collect_results,
)
from trafficsift.llm import columns
from trafficsift.llm.columns import enrich_by_digest, document_text, text_digest
from trafficsift.llm.jaccard import near_duplicate_groups
from trafficsift.llm.substring_dedup import remove_repeated_passages
from trafficsift.session import configured
from trafficsift.sources.scratch import materialize

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize(("copies_per_salt", "most_texts"), [(20, 1000), (1, 150)])
def test_salting_distributes_skewed_text_across_partitions(
    spark, monkeypatch, copies_per_salt, most_texts
):
    monkeypatch.setattr(columns, "COPIES_PER_SALT", copies_per_salt)
    monkeypatch.setattr(columns, "MAX_SALTED_TEXTS", most_texts)
    docs = [
        (i, "page not found" if i % 3 else f"text {i}") for i in range(3000)
    ] + EDGE_CASE_DOCS
    docs_df = documents(spark, docs).withColumn("salt", F.lit("mine"))
    text_stats = docs_df.groupBy(
        text_digest().alias("key"), F.length(document_text()).alias("n")
    )
    text_stats = materialize(text_stats.agg(F.count("*").alias("n_copies")))

    with configured(spark, SHUFFLE_JOIN_CONF):
        enriched_df = enrich_by_digest(
            docs_df, text_stats, lambda stats: {"n": stats["n"]}
        )
        partition_counts = [
            n
            for _, n in rows(
                enriched_df.groupBy(F.spark_partition_id()).agg(F.count("n"))
            )
        ]
        assert collect_results(enriched_df, "doc_id", "salt", "n") == sort_rows(
            (doc_id, "mine", len(text or "")) for doc_id, text in docs
        )
    assert len(partition_counts) == 8 and max(partition_counts) < len(docs) / 4


def test_salted_duplicates_resolve_to_first_occurrence(spark, monkeypatch):
    monkeypatch.setattr(columns, "COPIES_PER_SALT", 3)
    rng = random.Random(2)
    text, other_text = (" ".join(random_words(rng, 60)) for _ in range(2))
    texts = [text, other_text, f"{text}!", *[text] * 20, *[None] * 10]
    docs_df = documents(spark, enumerate(texts))

    expected_groups = [0, 1, *[0] * 21, *range(23, 33)]
    result = collect_results(
        near_duplicate_groups(docs_df), "doc_id", "component_id", "is_first"
    )
    assert result == sort_rows(
        (i, group, i == group) for i, group in enumerate(expected_groups)
    )
    expected_bytes = [text.encode(), other_text.encode(), b"!", *[b""] * 30]
    assert collect_results(
        remove_repeated_passages(docs_df), "doc_id", "kept"
    ) == sort_rows(enumerate(expected_bytes))
