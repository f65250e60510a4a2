"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

When all sets are sorted by the same global ordering, two sets with similarity at least ``t`` must
share one of their first ``n - ceil(t * n) + 1`` shingles, the *prefix*. This holds for any
ordering, so candidates are generated from the first ordering's prefixes and must pass the other
orderings' prefix filters before their full sets are compared. All orderings put rare shingles
first, by corpus-wide frequency, which keeps common passages out of the prefixes; they differ in
how they rank shingles of similar frequency.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.llm.arrays import (
    sizes_to_offsets,
    distinct_per_list,
    hash_strings,
    list_sums,
    ngram_hashes,
    concat_ranges,
    mix64,
    split_words,
)
from trafficsift.llm.blocks import BLOCK_BYTES, FrequencyLookup, TextBlocks
from trafficsift.llm.columns import LAST_ID, enrich_by_digest, document_order
from trafficsift.llm.linking import (
    cluster_candidates,
    pairs_in_buckets,
    build_shared_buckets,
)
from trafficsift.llm.workspace import workspace
from trafficsift.operators.joins import lookup
from trafficsift.sources.scratch import materialize

_SETS_SCHEMA = (
    "node long, digest binary, first_id long, n_copies long, n_shingles long, typicality double, "
    "shared array<long>, prefix array<long>, other_prefixes array<array<long>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. ``n_orders`` and ``block_bytes`` affect only performance.

    Each text is represented by the set of 64-bit hashes of its ``shingle_words``-word shingles,
    after lowercasing ASCII letters and splitting on whitespace. A shorter text forms a single
    shingle; a text with no words has none.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.n_orders) < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and the counts must be positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and ``is_first``.

    ``component_id`` is the minimum id in the document's connected component, and is null only if
    all of its ids are null. ``is_first`` flags one representative per group: the document with the
    minimum id, with ties broken by the minimum digest. Duplicate rows get the same flag. Texts
    with no words, including null texts, never match.
    """
    with workspace(docs.sparkSession) as persist_result:
        sets, members = _build_prefix_index(docs, similarity)
        groups = cluster_candidates(
            members,
            lambda pairs: _verify_pairs(pairs, sets, similarity),
            _positional_filter(similarity),
        )
        texts = sets.withColumn("own", F.struct("first_id", "digest"))
        representatives = (
            texts.join(groups, "node").groupBy("root").agg(F.min("own").alias("first"))
        )
        representative = F.nvl("first", "own")
        texts = texts.join(
            lookup(groups, representatives, "root"), "node", "left"
        ).select(
            F.col("digest").alias("key"),
            "n_copies",
            "n_shingles",
            representative["first_id"].alias("least_id"),
            (representative["digest"] == F.col("digest")).alias("leads"),
        )
        texts = persist_result(texts)

    def build_columns(row: Column) -> dict[str, Column]:
        min_id = F.when(row["n_shingles"] == 0, document_order()).otherwise(
            row["least_id"]
        )
        return {
            "n_shingles": row["n_shingles"],
            "component_id": F.when(min_id < LAST_ID, min_id).otherwise(F.col("doc_id")),
            "is_first": (min_id == document_order()) & row["leads"],
        }

    return enrich_by_digest(docs, texts, build_columns)


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct texts as ``id_a <= id_b`` with their ``jaccard``.

    Exact duplicates are represented by their minimum id. A cluster of near-duplicates produces a
    row for almost every pair of members; :func:`near_duplicate_groups` avoids enumerating them.
    """
    with workspace(docs.sparkSession) as persist_result:
        sets, members = _build_prefix_index(docs, similarity)
        join_condition = (F.col("a.node") < F.col("b.node")) & _positional_filter(
            similarity
        )
        pairs = pairs_in_buckets(members, members, join_condition).select(
            F.col("a.node").alias("a"),
            F.col("b.node").alias("b"),
            F.least("a.first_id", "b.first_id").alias("id_a"),
            F.greatest("a.first_id", "b.first_id").alias("id_b"),
        )
        return persist_result(
            _verify_pairs(pairs.distinct(), sets, similarity).select(
                "id_a", "id_b", "jaccard"
            )
        )


def _build_prefix_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts' shingle sets and an inverted index of their primary prefixes."""
    sets = TextBlocks.of(docs, similarity.block_bytes).with_frequencies(
        lambda block: _shingle_sets(block, similarity.shingle_words)[0],
        lambda block, lookup_counts: _build_set_records(
            block, lookup_counts, similarity
        ),
        _SETS_SCHEMA,
    )
    sets = materialize(sets)
    members = sets.select("*", F.posexplode("prefix").alias("position", "bucket"))
    n_remaining = (F.size("shared") - F.col("position")).cast("long").alias("n_rest")
    members = members.select(
        "bucket", "node", "first_id", "n_shingles", "typicality", n_remaining
    )
    return sets, build_shared_buckets(members, F.floor(F.col("typicality") * 1000))


def _shingle_sets(block: pa.Table, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(block["text"].combine_chunks()))
    sizes = np.diff(words.bounds)
    offsets = sizes_to_offsets(np.where(sizes > 0, np.maximum(sizes, n_words), 0))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], sizes)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    return distinct_per_list(*ngram_hashes(padded, offsets, n_words))


def _build_set_records(
    block: pa.Table, lookup_counts: FrequencyLookup, similarity: SimilarityConfig
) -> pa.Table:
    """Compute each set's size, its prefixes and the shingles it shares with other sets.

    Shingles unique to one text sort first in every ordering and cannot match, so they are only
    counted. Most prefixes contain only unique shingles, and those texts need no further work.
    """
    shingles, offsets = _shingle_sets(block, similarity.shingle_words)
    counts = lookup_counts(shingles)
    sizes = np.diff(offsets)
    numerator, denominator = similarity.ratio
    prefix_sizes = (
        sizes * (denominator - numerator) // denominator
        + 1
        - list_sums(counts == 1, offsets)
    )

    shared, prefix, other_prefixes = ([None] * len(block) for _ in range(3))
    typicality = np.zeros(len(block))
    for i in np.flatnonzero((prefix_sizes > 0) & (sizes > 0)):
        indices = offsets[i] + np.flatnonzero(counts[offsets[i] : offsets[i + 1]] > 1)
        hashes, log_counts = shingles[indices], np.log2(counts[indices])
        sort_keys = [(hashes, counts[indices])]
        sort_keys += [
            (mix64(hashes + n), np.floor(log_counts))
            for n in range(1, similarity.n_orders)
        ]
        shared[i] = hashes.view(np.int64)
        prefix[i], *other_prefixes[i] = (
            shared[i][np.lexsort(keys)[: prefix_sizes[i]]] for keys in sort_keys
        )
        typicality[i] = log_counts.sum() / sizes[i]

    int64_list = pa.list_(pa.int64())
    return pa.table(
        {
            "node": block["block"].to_numpy() << 32 | np.arange(len(block)),
            "digest": block["digest"],
            "first_id": block["first_id"],
            "n_copies": block["n_copies"],
            "n_shingles": sizes,
            "typicality": typicality,
            "shared": pa.array(shared, int64_list),
            "prefix": pa.array(prefix, int64_list),
            "other_prefixes": pa.array(other_prefixes, pa.list_(int64_list)),
        }
    )


def _meets_threshold(
    overlap: Column, size_a: str, size_b: str, similarity: SimilarityConfig
) -> Column:
    numerator, denominator = similarity.ratio
    return (
        overlap * (numerator + denominator)
        >= (F.col(size_a) + F.col(size_b)) * numerator
    )


def _positional_filter(similarity: SimilarityConfig) -> Column:
    """Check that enough shingles remain in both sets, counting from their first shared shingle."""
    return _meets_threshold(
        F.least("a.n_rest", "b.n_rest"), "a.n_shingles", "b.n_shingles", similarity
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold.

    A full set is shuffled with a pair only if that pair passes every ordering's prefix filter.
    """
    sets = sets.where(F.col("typicality") > 0)

    def join_set_columns(df: DataFrame, side: str, *columns: str) -> DataFrame:
        side_df = sets.select("node", *columns).toDF(
            side, *(f"{name}_{side}" for name in columns)
        )
        return lookup(df, side_df, side, how="inner")

    size_cols = ("n_shingles_a", "n_shingles_b")
    pairs = join_set_columns(pairs, "a", "n_shingles", "other_prefixes")
    pairs = join_set_columns(pairs, "b", "n_shingles", "other_prefixes", "shared")
    intersections = F.zip_with(
        "other_prefixes_a", "other_prefixes_b", F.array_intersect
    )
    all_prefixes_overlap = F.forall(intersections, lambda common: F.size(common) > 0)
    candidates = pairs.where(
        _meets_threshold(F.least(*size_cols), *size_cols, similarity)
        & all_prefixes_overlap
    )

    overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
    matches = join_set_columns(candidates, "a", "shared").where(
        _meets_threshold(overlap, *size_cols, similarity)
    )
    return matches.withColumn(
        "jaccard", overlap / (F.col(size_cols[0]) + F.col(size_cols[1]) - overlap)
    )
