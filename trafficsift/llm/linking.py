"""Compute exact connected components from candidate buckets without comparing all pairs.

Each member is first compared only with its bucket's *pivot*, which connects a cluster of near
duplicates in linear time. Edges within a component are redundant, so the only pairs left to compare
are those that share a bucket but are still in different components. A bucket with many such pairs
per member is *oversized*. It is retried with new pivots while they keep reducing the pair count, in
case the first pivot was an outlier, and can then be subdivided.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficsift.operators.components import connected_components
from trafficsift.operators.joins import lookup
from trafficsift.sources.scratch import materialize

# A bucket is oversized if more than this many members are outside its largest component.
MAX_OUTSIDERS = 64

_TILE_MEMBERS = 256

Transform = Callable[[DataFrame], DataFrame]


def build_shared_buckets(members: DataFrame, pivot_priority: Column) -> DataFrame:
    """Materialise the ``bucket, node`` rows of multi-member buckets, with ``pivot`` and ``n_members``.

    The pivot is the member with the highest ``pivot_priority``, ideally the most representative
    one. Priority is an integer, capped at about a million. Ties are broken by hash, so a retried
    task picks the same pivot.
    """
    pivot_score = F.shiftleft(F.least(pivot_priority, F.lit(1 << 20)).cast("long"), 42)
    pivot_score += F.shiftrightunsigned(F.xxhash64("node"), 22)
    buckets = members.groupBy("bucket").agg(
        F.max_by("node", pivot_score).alias("pivot"), F.count("*").alias("n_members")
    )
    shared_buckets = buckets.where(F.col("n_members") > 1)
    return materialize(lookup(members, shared_buckets, "bucket", how="inner"))


def cluster_candidates(
    members: DataFrame,
    verify: Transform,
    may_link: Column | None = None,
    subdivide: Transform | None = None,
) -> DataFrame:
    """Cluster the output of :func:`build_shared_buckets`, returning ``node, root`` per matched node.

    ``root`` is the minimum node ID in the component. ``verify`` filters a DataFrame to the rows
    whose nodes ``a`` and ``b`` match. ``may_link`` is a cheap prefilter on member rows ``a`` and
    ``b`` that every match must pass in at least one bucket. ``subdivide`` assigns the members of
    oversized buckets to sub-buckets, and any two matching members must share at least one.
    """
    components = connected_components(_link_to_pivots(members, verify)).toDF(
        "node", "part"
    )
    non_pivots = members.where(
        (F.col("node") != F.col("pivot")) & (F.col("n_members") > 2)
    )
    unresolved = _multi_component_buckets(_assign_components(non_pivots, components))

    prev_n_pairs = math.inf
    while 0 < (n_pairs := _estimate_oversized_pairs(unresolved)) <= prev_n_pairs / 2:
        retry_members = unresolved.where(
            _is_oversized_bucket() & (F.col("part") != F.col("largest"))
        )
        pivot_priority = F.shiftrightunsigned(
            F.xxhash64(F.lit(float(n_pairs)), "node"), 44
        )
        edges = _link_to_pivots(
            build_shared_buckets(
                retry_members.select("bucket", "node"), pivot_priority
            ),
            verify,
        )
        components = connected_components(components.union(edges)).toDF("node", "part")
        unresolved = _multi_component_buckets(
            _assign_components(unresolved, components)
        )
        prev_n_pairs = n_pairs
    if n_pairs and subdivide:
        sub_buckets = _multi_component_buckets(
            materialize(subdivide(unresolved.where(_is_oversized_bucket())))
        )
        unresolved = unresolved.where(~_is_oversized_bucket()).unionByName(sub_buckets)

    candidate_pairs = materialize(_cross_component_pairs(unresolved, may_link))
    merged = connected_components(verify(candidate_pairs).select("part_a", "part_b"))
    relabelled = lookup(components, merged.toDF("part", "root"), "part")
    clusters = relabelled.select(
        "node", F.coalesce("root", "part").alias("root")
    ).unionByName(merged)
    with_roots = clusters.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    )
    return materialize(with_roots.distinct())


def pairs_in_buckets(
    probes: DataFrame, members: DataFrame, condition: Column
) -> DataFrame:
    """Join probes (``a``) to their bucket's members (``b``), salting the join key to limit skew."""
    n_salts = F.ceil(F.col("n_members") / _TILE_MEMBERS)
    probes = probes.withColumn("tile", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    members = members.withColumn("tile", F.pmod(F.xxhash64("node"), n_salts))
    same_salted_key = (F.col("a.bucket") == F.col("b.bucket")) & (
        F.col("a.tile") == F.col("b.tile")
    )
    return probes.alias("a").join(members.alias("b"), same_salted_key & condition)


def _link_to_pivots(members: DataFrame, verify: Transform) -> DataFrame:
    pivot_pairs = members.select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    return verify(pivot_pairs.where(F.col("a") != F.col("b")).distinct()).select(
        "a", "b"
    )


def _assign_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``part`` to each member's current component ID, defaulting to its own node ID."""
    return lookup(members.drop("part"), components, "node").withColumn(
        "part", F.nvl("part", "node")
    )


def _is_oversized_bucket() -> Column:
    return F.col("n_outsiders") > MAX_OUTSIDERS


def _estimate_oversized_pairs(members: DataFrame) -> int:
    """Estimate the number of candidate pairs in oversized buckets, to within a factor of two."""
    total = F.sum(F.col("n_outsiders").cast("decimal(20, 0)"))
    return int(members.where(_is_oversized_bucket()).agg(total).first()[0] or 0)


def _multi_component_buckets(members: DataFrame) -> DataFrame:
    """Materialise the members of multi-component buckets, adding the ``largest`` component's ID."""
    component_sizes = members.groupBy("bucket", "part").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max_by("part", F.struct("count", "part")).alias("largest"),
        F.sum("count").alias("n_members"),
        (F.sum("count") - F.max("count")).alias("n_outsiders"),
    )
    multi_component = buckets.where(F.col("n_outsiders") > 0)
    return materialize(
        lookup(
            members.drop(*buckets.columns[1:]), multi_component, "bucket", how="inner"
        )
    )


def _cross_component_pairs(members: DataFrame, may_link: Column | None) -> DataFrame:
    """Pair members across components. To limit the join, a bucket's largest component never probes."""
    pair_filter = (F.col("b.part") == F.col("b.largest")) | (
        F.col("a.part") < F.col("b.part")
    )
    probes = members.where(F.col("part") != F.col("largest"))
    pairs = pairs_in_buckets(
        probes, members, pair_filter if may_link is None else pair_filter & may_link
    )
    endpoints = pairs.select("a.node", "b.node", "a.part", "b.part")
    return endpoints.toDF("a", "b", "part_a", "part_b").distinct()
