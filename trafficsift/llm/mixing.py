"""Mix overlapping sources to target weights.

Documents that belong to the same set of sources form a *pattern*. A min-cost flow allocates each
pattern's tokens to source quotas, so that each token counts towards only one quota and repetition
is minimised. Each pattern is then sampled in seeded hash order, for as many passes as its
allocation requires. Source boundaries are hash thresholds, so selection shuffles no documents.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficsift.llm.columns import enrich_documents, document_key, word_count
from trafficsift.llm.workspace import workspace
from trafficsift.sources.scratch import materialize

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float]

COST_STEPS = 8

_DRAW_BITS, _STRATUM_BITS = 62, 14
_QUOTAS_SCHEMA = (
    "source string, weight double, source_size long, target double, routed long"
)
_SHARES_SCHEMA = (
    "key string, shares array<struct<source: string, passes: long, below: long>>"
)


@dataclass(frozen=True)
class Mixture:
    """The result of :func:`mix_sources`.

    ``documents`` has ``size`` and ``copies``, which lists the source of each sampled copy.
    ``quotas`` has each source's ``weight``, ``source_size``, ``target`` and allocated tokens
    (``routed``), which fall short only when sources compete for the same documents.
    """

    documents: DataFrame
    quotas: DataFrame

    def rows(self) -> DataFrame:
        """Return one row per sampled copy, with a zero-based ``copy_no`` and ``counts_for`` source."""
        docs = self.documents.drop("copy_no", "counts_for")
        copies = docs.select("*", F.posexplode("copies").alias("copy_no", "counts_for"))
        return copies.drop("copies")


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    sources: Column | None = None,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> Mixture:
    """Sample whole documents, splitting a budget of ``share`` of all tokens by source weight.

    ``sources`` is the array of a document's sources (default: just ``source``) and ``size`` is its
    token count (default: word count). ``weights`` may be a function of the sorted sources. Each
    allocation is met to within half a document at either boundary, and no document is sampled more
    than ``max_repeats`` times. The flow is solved on one row per pattern, and only those rows are
    broadcast. Raises ``ValueError`` if there are more than ``max_patterns`` patterns.

    Null is treated as a regular source and sorts last. Documents without tokens, sources or a
    weight are never sampled. Duplicate rows all count, and are included or excluded together.
    """
    spark = docs.sparkSession
    sources = F.array("source") if sources is None else sources
    source_names = F.coalesce(sources.cast("array<string>"), F.array())
    pattern_key = F.to_json(F.array_sort(F.array_distinct(source_names)))
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), document_key()), 64 - _DRAW_BITS
    )

    with workspace(spark):
        doc_stats = materialize(
            docs.select(pattern_key, sample_hash, size).toDF("key", "draw", "size")
        )
        totals = dict(doc_stats.groupBy("key").sum("size").head(max_patterns + 1))
        if len(totals) > max_patterns:
            raise ValueError(
                f"There are over {max_patterns} sets of sources; use coarser ones"
            )
        patterns = {key: tuple(json.loads(key)) for key in sorted(totals)}
        supply = {patterns[key]: totals[key] for key in patterns}
        sizes = _source_sizes(supply)
        raw_weights = weights(list(sizes)) if callable(weights) else weights
        source_weights = {source: float(raw_weights.get(source, 0)) for source in sizes}
        limits = {source: max_repeats * n for source, n in sizes.items()}
        targets = capped_targets(source_weights, limits, share * sum(supply.values()))
        flow = allocate_tokens(
            supply, {s: round(n) for s, n in targets.items()}, max_repeats
        )
        shares = _compute_source_shares(
            doc_stats, totals, {key: flow[patterns[key]] for key in patterns}
        )

    def build_output_columns(allocation: Column) -> dict[str, Column]:
        return {
            "size": size,
            "copies": _assign_copies(allocation["shares"], sample_hash),
        }

    enriched_docs = enrich_documents(
        docs, pattern_key, F.broadcast(shares), build_output_columns
    )
    copies = F.when(F.col("size") > 0, F.col("copies")).otherwise(F.array())
    allocated_tokens = Counter()
    for pattern_flow in flow.values():
        allocated_tokens.update(pattern_flow)
    quotas = [
        (s, source_weights[s], sizes[s], targets[s], allocated_tokens[s]) for s in sizes
    ]
    return Mixture(
        enriched_docs.withColumn("copies", copies),
        spark.createDataFrame(quotas, _QUOTAS_SCHEMA),
    )


def capped_targets(
    weights: Weights, limits: Weights, budget: float
) -> dict[Source, float]:
    """Split the budget by weight, redistributing any excess over a source's limit to the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    targets = dict.fromkeys(weights, 0.0)
    sorted_sources = sorted(
        (s for s in weights if weights[s] > 0), key=lambda s: limits[s] / weights[s]
    )
    remaining_weights = list(
        accumulate(weights[source] for source in reversed(sorted_sources))
    )
    for source in sorted_sources:
        targets[source] = float(
            min(limits[source], budget * weights[source] / remaining_weights.pop())
        )
        budget -= targets[source]
    return targets


def allocate_tokens(
    supply: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Compute the min-cost max-flow from patterns to quotas, where the cost is repetition.

    Each pattern supplies its tokens over :data:`COST_STEPS` arcs per pass, with increasing costs.
    All other arcs have zero cost, so the shortest augmenting paths start on the cheapest
    unsaturated arc, and successive shortest paths reduces to filling each cost level in turn.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in supply}
    patterns_by_source = defaultdict(list)
    for pattern in supply:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    remaining_quota = dict(quotas)

    def augment(start: Pattern, capacity: int) -> int:
        """Push tokens along an augmenting path to an unmet quota, rerouting other flow if needed."""
        paths = {source: [(start, None, source)] for source in start}
        queue = deque(start)
        while queue:
            source = queue.popleft()
            if remaining_quota[source]:
                path = paths[source]
                amount = min(
                    capacity,
                    remaining_quota[source],
                    *(flow[p][old] for p, old, _ in path[1:]),
                )
                for pattern, _, new in path:
                    flow[pattern][new] += amount
                for pattern, old, _ in path[1:]:
                    flow[pattern][old] -= amount
                remaining_quota[source] -= amount
                return amount
            for pattern in (p for p in patterns_by_source[source] if flow[p][source]):
                for neighbour in (s for s in pattern if s not in paths):
                    paths[neighbour] = [*paths[source], (pattern, source, neighbour)]
                    queue.append(neighbour)
        return 0

    for cost_level in range(1, COST_STEPS * max_repeats + 1):
        for pattern, n_tokens in supply.items():
            capacity = n_tokens * cost_level // COST_STEPS - sum(flow[pattern].values())
            while capacity and (pushed := augment(pattern, capacity)):
                capacity -= pushed
    return flow


def _source_sizes(supply: Mapping[Pattern, int]) -> dict[Source, int]:
    sizes = Counter()
    for pattern, n_tokens in supply.items():
        sizes.update(dict.fromkeys(pattern, n_tokens))
    return {
        source: sizes[source] for source in sorted(sizes, key=lambda s: (s is None, s))
    }


def _compute_source_shares(
    doc_stats: DataFrame,
    totals: Mapping[str, int],
    flow: Mapping[str, Mapping[Source, int]],
) -> DataFrame:
    """Return each source's upper bound per pattern: full ``passes`` and a hash threshold, ``below``."""
    boundaries = {
        key: [
            divmod(end, totals[key] or 1) for end in accumulate(pattern_flow.values())
        ]
        for key, pattern_flow in flow.items()
    }
    thresholds = _sampling_thresholds(
        doc_stats,
        {
            (key, offset)
            for key in boundaries
            for _, offset in boundaries[key]
            if offset
        },
    )
    rows = [
        (
            key,
            [
                (s, n, thresholds.get((key, offset), 0))
                for s, (n, offset) in zip(flow[key], boundaries[key])
            ],
        )
        for key in boundaries
    ]
    return doc_stats.sparkSession.createDataFrame(rows, _SHARES_SCHEMA)


def _sampling_thresholds(
    doc_stats: DataFrame, targets: set[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """For each pattern and target token count, find the hash threshold that best approximates it.

    Cumulative sums over hash ranges (strata) locate the threshold, so only that stratum is sorted.
    """
    targets = doc_stats.sparkSession.createDataFrame(
        sorted(targets), "key string, amount long"
    )
    doc_stats = doc_stats.withColumn(
        "stratum", F.shiftright("draw", _DRAW_BITS - _STRATUM_BITS)
    )
    size = F.col("size")

    strata = doc_stats.groupBy("key", "stratum").agg(F.sum(size).alias("size"))
    preceding_tokens = (
        F.sum(size).over(Window.partitionBy("key").orderBy("stratum")) - size
    )
    boundary_strata = strata.withColumn("before", preceding_tokens).join(
        F.broadcast(targets), "key"
    )
    remaining_tokens = F.col("amount") - F.col("before")
    boundary_strata = boundary_strata.where(remaining_tokens.between(1, size))
    boundary_strata = boundary_strata.select(
        "key", "stratum", "amount", remaining_tokens.alias("missing")
    )

    boundary_docs = doc_stats.join(F.broadcast(boundary_strata), ["key", "stratum"])
    boundary_docs = boundary_docs.groupBy("key", "amount", "missing", "draw").agg(
        F.sum(size).alias("size")
    )
    midpoint = (
        F.sum(size).over(Window.partitionBy("key", "amount").orderBy("draw")) - size / 2
    )
    first_excluded_hash = F.min(
        F.when(F.col("middle") >= F.col("missing"), F.col("draw"))
    )
    thresholds = boundary_docs.withColumn("middle", midpoint).groupBy("key", "amount")
    thresholds = thresholds.agg(F.coalesce(first_excluded_hash, F.max("draw") + 1))
    return {(key, amount): threshold for key, amount, threshold in thresholds.collect()}


def _assign_copies(shares: Column, sample_hash: Column) -> Column:
    def count_cumulative_copies(share: Column) -> Column:
        return F.zeroifnull(
            share["passes"] + (sample_hash < share["below"]).cast("long")
        ).cast("int")

    def repeat_source(share: Column, i: Column) -> Column:
        return F.array_repeat(
            share["source"],
            count_cumulative_copies(share)
            - count_cumulative_copies(F.get(shares, i - 1)),
        )

    return F.flatten(F.transform(shares, repeat_source))
