import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.builders import rows
from tests.compare import LARGE_SCALE_CONF
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    brute_force_components,
    doc_sort_key,
    sort_rows,
    random_words,
    collect_results,
    tokenize,
)
from trafficsift.llm import blocks
from trafficsift.llm.jaccard import (
    SimilarityConfig,
    near_duplicate_groups,
    similar_pairs,
)
from trafficsift.llm.linking import cluster_candidates, build_shared_buckets
from trafficsift.session import configured


def shingles(text, n):
    words = tokenize(text)
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def jaccard(a, b):
    return Fraction(len(a & b), len(a | b)) if a and b else 0


def make_near_duplicate_docs(seed):
    """Chain random edits so many document pairs fall near the threshold. Some share a passage."""
    rng = random.Random(seed)
    shared_passage, texts = random_words(rng, 30), []
    for _ in range(12):
        variants = [
            random_words(rng, rng.choice([2, 8, 40, 120]))
            + shared_passage * rng.randint(0, 1)
        ]
        for _ in range(20):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("n_words", "threshold", "settings"),
    [(4, "0.85", {}), (2, "0.6", LARGE_SCALE_CONF)],
)
def test_near_duplicate_groups_match_brute_force(spark, n_words, threshold, settings):
    long_doc = random_words(random.Random(0), 60_000)
    docs = (
        make_near_duplicate_docs(n_words)
        + EDGE_CASE_DOCS
        + [(800, " ".join(long_doc)), (801, "\n".join(long_doc[900:]))]
    )
    docs += [
        (802, "Two WORDS"),
        (803, " two\twords "),
        (804, "two words É"),
        (805, "two words é"),
    ]
    shingle_sets = {doc: shingles(doc[1], n_words) for doc in docs}
    is_similar = lambda a, b: len(a) <= 2 * len(b) <= 4 * len(a) and jaccard(
        a, b
    ) >= Fraction(threshold)
    groups = brute_force_components(
        shingle_sets, lambda a, b: is_similar(shingle_sets[a], shingle_sets[b])
    )
    canonical_docs = {
        doc: min(groups[doc], key=lambda member: doc_sort_key(member[0]))
        for doc in docs
    }

    with configured(spark, settings):
        config = SimilarityConfig(n_words, float(threshold), block_bytes=100_000)
        result = near_duplicate_groups(documents(spark, docs), config)
        result = collect_results(
            result, "doc_id", "text", "n_shingles", "component_id", "is_first"
        )
    assert result == sort_rows(
        (*d, len(shingle_sets[d]), canonical_docs[d][0], canonical_docs[d] == d)
        for d in docs
    )


@pytest.mark.parametrize("max_direct", [1, blocks.MAX_DIRECT_BLOCKS])
def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch, max_direct):
    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", max_direct)
    boundary_docs = [
        (900, "a b c d e f g h"),
        (901, "a b c d e f g h i"),
        (902, "a b c d e f g"),
    ]
    docs = make_near_duplicate_docs(7) + boundary_docs
    shingle_sets = sorted(
        {text: (i, shingles(text, 5)) for i, text in reversed(docs)}.values()
    )
    pairs = [
        (a, b, jaccard(left, right))
        for (a, left), (b, right) in combinations(shingle_sets, 2)
    ]
    expected = [
        (a, b, float(score)) for a, b, score in pairs if score >= Fraction(4, 5)
    ]
    assert (900, 901, 0.8) in expected
    config = SimilarityConfig(n_orders=6, block_bytes=5000)
    assert rows(similar_pairs(documents(spark, docs), config)) == expected


@pytest.mark.parametrize("first_pivot", [2999, 0])
def test_cluster_in_single_bucket_avoids_all_pairs_comparison(spark, first_pivot):
    comparison_counts = []

    def verify_pairs(pairs_df):
        comparison_counts.append(pairs_df.count())
        return pairs_df.where((F.col("a") < 2) == (F.col("b") < 2))

    members_df = spark.range(3000).select(
        F.lit(0).alias("bucket"), F.col("id").alias("node")
    )
    pivot_priority = (F.col("node") == first_pivot).cast("int")
    groups_df = cluster_candidates(
        build_shared_buckets(members_df, pivot_priority), verify_pairs
    )
    assert rows(groups_df) == [(node, 0 if node < 2 else 2) for node in range(3000)]
    assert sum(comparison_counts) < (3 if first_pivot > 1 else 4) * 3000
